SELECT d.department_id, d.department_name, m.first_name, m.last_name
FROM departments d
LEFT JOIN employees m ON m.employee_id = d.manager_id
