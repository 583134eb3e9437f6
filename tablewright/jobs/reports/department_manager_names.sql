SELECT d.department_name, m.first_name, m.last_name
FROM departments d
JOIN employees m ON m.employee_id = d.manager_id
UNION
SELECT d.department_name, NULL, NULL
FROM departments d
ANTI JOIN employees m ON m.employee_id = d.manager_id
