WITH ids AS (SELECT employee_id AS old_id, row_number() OVER (ORDER BY hire_date, employee_id) AS new_id FROM employees)
SELECT 'employees' AS table_name, employee_id AS old_row_id,
       (SELECT new_id FROM ids WHERE old_id = employee_id) AS new_row_id,
       (SELECT new_id FROM ids WHERE old_id = manager_id) AS new_manager_id
FROM employees
UNION ALL
SELECT 'departments', department_id, department_id, (SELECT new_id FROM ids WHERE old_id = manager_id) FROM departments
UNION ALL
SELECT 'job_history', employee_id, (SELECT new_id FROM ids WHERE old_id = employee_id), NULL FROM job_history
