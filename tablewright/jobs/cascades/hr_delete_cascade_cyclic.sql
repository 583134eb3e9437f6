WITH RECURSIVE links (parent_table, parent_id, table_name, row_id) AS MATERIALIZED (
    SELECT 'employees', manager_id, 'employees', employee_id FROM employees
    UNION ALL SELECT 'employees', manager_id, 'departments', department_id FROM departments
    UNION ALL SELECT 'departments', department_id, 'employees', employee_id FROM employees
),
deleted (table_name, row_id, depth) USING KEY (table_name, row_id) AS (
    SELECT 'employees', employee_id, 0
    FROM employees SEMI JOIN (SELECT employee_id FROM employee_changes WHERE op = 'remove') USING (employee_id)
    UNION ALL
    SELECT DISTINCT l.table_name, l.row_id, d.depth + 1
    FROM deleted d
    JOIN links l ON l.parent_table = d.table_name AND l.parent_id = d.row_id
    ANTI JOIN recurring.deleted seen ON seen.table_name = l.table_name AND seen.row_id = l.row_id
)
SELECT * FROM deleted
