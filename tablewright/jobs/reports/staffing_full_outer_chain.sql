SELECT employee_id, last_name, department_id, department_name, location_id, city
FROM employees
FULL JOIN departments USING (department_id)
FULL JOIN locations USING (location_id)
