WITH requests AS (
    SELECT DISTINCT *
    FROM employee_changes SEMI JOIN jobs USING (job_id)
    WHERE op = 'persist' AND employee_id IS NULL AND last_name IS NOT NULL AND (salary <= 0) IS NOT TRUE
),
numbered AS (
    SELECT *, (SELECT coalesce(max(employee_id), 0) FROM employees) + row_number() OVER (ORDER BY change_id) AS new_id
    FROM requests
)
SELECT new_id AS employee_id, change_id, first_name, last_name, coalesce(email, 'emp' || new_id) AS email, phone_number,
       coalesce(hire_date, DATE '2024-04-01') AS hire_date, job_id, salary, 0::SMALLINT AS version
FROM numbered
