SELECT department_id, department_name, max(salary) AS max_salary,
       rank() OVER (ORDER BY max(salary) DESC NULLS LAST) AS pay_rank
FROM departments LEFT JOIN employees USING (department_id)
GROUP BY department_id, department_name
