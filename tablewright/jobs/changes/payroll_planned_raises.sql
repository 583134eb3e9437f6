WITH raises AS (SELECT DISTINCT change_id, employee_id, salary_delta FROM employee_changes WHERE op = 'raise')
SELECT employee_id, salary AS old_salary, count(salary_delta) AS raises,
       (salary + coalesce(sum(salary_delta), 0))::DECIMAL(18, 2) AS new_salary
FROM employees LEFT JOIN raises USING (employee_id)
GROUP BY employee_id, salary
