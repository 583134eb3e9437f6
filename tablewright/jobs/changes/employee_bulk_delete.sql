SELECT *
FROM employees ANTI JOIN (SELECT employee_id FROM employee_changes WHERE op = 'remove') USING (employee_id)
WHERE (job_id = 'BK_AUDIT' OR commission_pct > 0.30) IS NOT TRUE
