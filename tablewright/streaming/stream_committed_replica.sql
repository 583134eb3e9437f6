WITH committed AS (
    SELECT *, row_number() OVER (ORDER BY ended_at, unit_id, change_id) AS turn
    FROM (SELECT DISTINCT * FROM employee_changes) JOIN unit_endings USING (unit_id)
    WHERE ending = 'commit' AND employee_id IS NOT NULL
),
latest AS (
    FROM (FROM committed WHERE op IN ('persist', 'merge', 'remove') UNION ALL BY NAME SELECT *, 0 AS turn FROM employees)
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY turn DESC) = 1
),
raises AS (
    SELECT employee_id, sum(c.salary_delta) AS total, arg_max(c.unit_id, c.turn) AS raised_in
    FROM committed c JOIN latest l USING (employee_id)
    WHERE c.op = 'raise' AND c.salary_delta IS NOT NULL AND c.turn > l.turn AND l.salary IS NOT NULL
    GROUP BY employee_id
)
SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_id,
       (salary + coalesce(total, 0))::DECIMAL(28, 2) AS salary, coalesce(raised_in, unit_id) AS last_unit_id
FROM latest LEFT JOIN raises USING (employee_id)
WHERE op IS DISTINCT FROM 'remove'
