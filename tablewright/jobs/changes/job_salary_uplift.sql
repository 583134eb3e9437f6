SELECT employee_id, job_id,
       IF(job_id = 'SW_DEV', round(salary * 1.5, 2), salary)::DECIMAL(12, 2) AS salary,
       job_id = 'SW_DEV' AS updated
FROM employees
