WITH RECURSIVE raises AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY change_id) AS turn
    FROM (SELECT DISTINCT change_id, employee_id, salary_delta FROM employee_changes WHERE op = 'raise')
),
steps (employee_id, turn, change_id, applied, salary) AS (
    SELECT employee_id, 0::BIGINT, NULL::BIGINT, false, salary::DECIMAL(18, 2) FROM employees
    UNION ALL
    SELECT r.employee_id, r.turn, r.change_id,
           (r.salary_delta >= 0 AND 100 * trunc(r.salary_delta) / nullif(trunc(s.salary), 0) < 10) IS TRUE AS passes,
           s.salary + IF(passes, r.salary_delta, 0)
    FROM steps s
    JOIN raises r ON r.employee_id = s.employee_id AND r.turn = s.turn + 1
)
SELECT change_id, r.employee_id,
       CASE s.applied WHEN true THEN 'applied' WHEN false THEN 'refused' ELSE 'unknown_employee' END AS status,
       s.salary AS salary_after
FROM raises r LEFT JOIN steps s USING (change_id)
