SELECT e.*, d.department_name, d.location_id
FROM employees e
JOIN departments d USING (department_id, manager_id)
