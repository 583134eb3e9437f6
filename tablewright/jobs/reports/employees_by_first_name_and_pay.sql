SELECT employee_id, first_name, last_name, job_id, salary
FROM employees
WHERE first_name = 'Roskan' AND (job_id != 'WH_PICK' OR salary >= 4000)
