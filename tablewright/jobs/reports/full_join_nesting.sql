WITH sites AS (SELECT department_id, location_id FROM departments),
members AS (SELECT employee_id, department_id FROM employees),
seats AS (SELECT manager_id AS employee_id, location_id FROM departments),
first_two AS (SELECT * FROM sites FULL JOIN members USING (department_id)),
last_two AS (SELECT * FROM members FULL JOIN seats USING (employee_id))
SELECT 'left' AS nesting, employee_id, department_id, location_id
FROM first_two FULL JOIN seats USING (employee_id, location_id)
UNION ALL
SELECT 'right', employee_id, department_id, location_id
FROM sites FULL JOIN last_two USING (department_id, location_id)
