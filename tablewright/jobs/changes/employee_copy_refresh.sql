SELECT DISTINCT c.change_id, c.employee_id, e.first_name, e.last_name, e.email, e.phone_number, e.hire_date, e.job_id,
       e.salary::DECIMAL(12, 2) AS salary,
       CASE
           WHEN e.employee_id IS NULL THEN 'vanished'
           WHEN (c.first_name, c.last_name, c.email, c.phone_number, c.hire_date, c.job_id, c.salary) IS DISTINCT FROM
                (e.first_name, e.last_name, e.email, e.phone_number, e.hire_date, e.job_id, e.salary) THEN 'refreshed'
           ELSE 'same'
       END AS status
FROM employee_changes c
LEFT JOIN employees e ON e.employee_id = c.employee_id
WHERE c.op = 'merge' AND c.employee_id IS NOT NULL
