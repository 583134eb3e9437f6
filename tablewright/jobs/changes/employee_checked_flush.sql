WITH deciding AS (
    SELECT *
    FROM employee_changes
    WHERE op IN ('persist', 'merge', 'remove') AND employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1
),
states AS (
    SELECT 'before' AS state, * FROM employees
    UNION ALL BY NAME
    SELECT 'after' AS state, * FROM employees ANTI JOIN deciding USING (employee_id)
    UNION ALL BY NAME
    SELECT 'after' AS state, c.*, e.manager_id, e.department_id
    FROM deciding c
    LEFT JOIN employees e ON e.employee_id = c.employee_id
    WHERE op != 'remove'
),
checked AS (
    SELECT state, employee_id, list_distinct([
        IF(last_name IS NULL OR email IS NULL OR hire_date IS NULL OR job_id IS NULL, 'required', NULL),
        IF(length(first_name) > 20, 'first_name_length', NULL),
        IF(length(last_name) > 25, 'last_name_length', NULL),
        IF(length(email) > 25, 'email_length', NULL),
        IF(length(phone_number) > 20, 'phone_number_length', NULL),
        IF(length(job_id) > 10, 'job_id_length', NULL),
        IF(abs(salary) >= 1000000, 'salary_fits', NULL),
        IF(salary <= 0, 'salary_positive', NULL),
        IF(count(email) OVER (PARTITION BY state, email) > 1, 'email_unique', NULL),
        IF(job_id NOT IN (SELECT job_id FROM jobs), 'job_id', NULL),
        IF(department_id NOT IN (SELECT department_id FROM departments), 'department_id', NULL),
        IF(manager_id NOT IN (SELECT employee_id FROM states m WHERE m.state = s.state), 'manager_id', NULL)
    ]) AS broken
    FROM states s
)
SELECT employee_id, unnest(broken) AS rule_name FROM checked WHERE state = 'after'
EXCEPT
SELECT employee_id, unnest(broken) FROM checked WHERE state = 'before'
