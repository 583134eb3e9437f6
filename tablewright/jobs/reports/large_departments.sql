SELECT department_id, department_name, count(*) AS headcount
FROM departments JOIN employees USING (department_id)
GROUP BY ALL
HAVING headcount > 20
