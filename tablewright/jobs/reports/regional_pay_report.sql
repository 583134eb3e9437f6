SELECT region_name, job_id, count(*) AS headcount,
       min(salary) AS lowest_salary, max(salary) AS highest_salary, avg(salary)::DOUBLE AS avg_salary,
       count(*) FILTER (salary < min_salary OR salary > max_salary) AS outside_band
FROM employees
JOIN jobs USING (job_id)
JOIN departments USING (department_id)
JOIN locations USING (location_id)
WHERE region_name IS NOT NULL
GROUP BY ALL
