WITH closed AS (SELECT location_id FROM locations WHERE region_name = 'Sudmarch'),
dissolved AS (SELECT department_id FROM departments SEMI JOIN closed USING (location_id)),
dismissed AS (SELECT employee_id FROM employees SEMI JOIN dissolved USING (department_id))
SELECT 'locations' AS table_name, location_id AS row_id, 'deleted' AS action FROM closed
UNION ALL
SELECT 'departments', department_id, 'deleted' FROM dissolved
UNION ALL
SELECT 'employees', employee_id, 'deleted' FROM dismissed
UNION ALL
SELECT 'job_history', employee_id, 'deleted'
FROM job_history
WHERE employee_id IN (SELECT * FROM dismissed) OR department_id IN (SELECT * FROM dissolved)
UNION ALL
SELECT 'employees', employee_id, 'manager_cleared'
FROM employees ANTI JOIN dismissed USING (employee_id)
WHERE manager_id IN (SELECT * FROM dismissed)
UNION ALL
SELECT 'departments', department_id, 'manager_cleared'
FROM departments ANTI JOIN dissolved USING (department_id)
WHERE manager_id IN (SELECT * FROM dismissed)
