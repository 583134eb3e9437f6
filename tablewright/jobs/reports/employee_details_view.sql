SELECT e.employee_id, e.job_id, e.manager_id, e.department_id, d.location_id, l.country_id,
       e.first_name, e.last_name, e.salary, e.commission_pct,
       d.department_name, j.job_title, l.city, l.state_province, l.country_name, l.region_name
FROM employees e
JOIN jobs j USING (job_id)
JOIN departments d USING (department_id)
JOIN locations l USING (location_id)
WHERE l.country_id IS NOT NULL AND l.region_name IS NOT NULL
