WITH versions AS (
    SELECT * FROM employee_changes WHERE op IN ('persist', 'merge', 'remove') AND employee_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'stored' AS op FROM employees
)
SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_id, salary, change_id AS last_change_id
FROM versions
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC NULLS LAST) = 1 AND op != 'remove'
