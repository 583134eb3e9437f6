SELECT * FROM employees SEMI JOIN employee_changes USING (employee_id)
