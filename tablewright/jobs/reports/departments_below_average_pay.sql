SELECT department_id, department_name, max(salary) AS max_salary
FROM departments JOIN employees USING (department_id)
GROUP BY ALL
HAVING max_salary * (SELECT count(salary) FROM employees) < (SELECT sum(salary) FROM employees)
