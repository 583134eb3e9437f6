SELECT employee_id, first_name, last_name, department_id, department_name,
       location_id, street_address, postal_code, city, country_id
FROM employees
JOIN departments USING (department_id)
JOIN locations USING (location_id)
