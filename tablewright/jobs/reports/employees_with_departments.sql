SELECT e.*, d.department_name, d.manager_id AS department_manager_id, d.location_id
FROM employees e
JOIN departments d USING (department_id)
