WITH deciding AS (
    SELECT *
    FROM employee_changes
    WHERE op IN ('persist', 'merge', 'remove') AND employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1
)
SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_id, salary, change_id AS last_change_id
FROM deciding
WHERE op != 'remove'
UNION ALL
SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_id, salary, NULL
FROM employees ANTI JOIN deciding USING (employee_id)
