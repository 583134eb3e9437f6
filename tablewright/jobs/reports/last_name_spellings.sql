SELECT min(employee_id) AS first_employee_id,
       arg_min(e.last_name, employee_id) AS last_name,
       count(*) AS headcount,
       count(DISTINCT e.last_name) AS spellings
FROM employees e
GROUP BY rtrim(lower(upper(strip_accents(e.last_name))), ' ')
