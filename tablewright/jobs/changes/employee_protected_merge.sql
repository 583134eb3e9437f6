WITH edits AS (
    SELECT DISTINCT *, bool_or(read_only) OVER (PARTITION BY unit_id, employee_id) IS TRUE AS is_skipped
    FROM employee_changes
    QUALIFY op = 'merge'
),
versions AS (
    SELECT * FROM edits SEMI JOIN employees USING (employee_id)
    UNION ALL BY NAME
    SELECT *, false AS is_skipped FROM employees
)
SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_id, salary,
       count(*) FILTER (is_skipped) OVER (PARTITION BY employee_id) AS skipped
FROM versions
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY is_skipped, change_id DESC NULLS LAST) = 1
