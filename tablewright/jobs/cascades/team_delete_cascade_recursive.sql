WITH RECURSIVE named AS (
    SELECT employee_id, department_id
    FROM employees SEMI JOIN (SELECT employee_id FROM employee_changes WHERE op = 'remove') USING (employee_id)
),
unnamed AS MATERIALIZED (SELECT * FROM employees ANTI JOIN named USING (employee_id)),
deleted AS (
    SELECT employee_id, department_id, 0 AS depth FROM named
    UNION ALL
    SELECT e.employee_id, e.department_id, d.depth + 1
    FROM deleted d
    JOIN unnamed e ON e.manager_id = d.employee_id AND e.department_id = d.department_id
)
SELECT employee_id, depth FROM deleted
