SELECT department_name, min(salary) AS min_salary, max(salary) AS max_salary
FROM departments JOIN employees USING (department_id)
GROUP BY ALL
