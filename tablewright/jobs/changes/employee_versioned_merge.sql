WITH RECURSIVE edits AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY change_id) AS turn
    FROM (SELECT DISTINCT change_id, employee_id, version, salary FROM employee_changes WHERE op = 'merge')
),
steps (employee_id, turn, change_id, applied, version, salary) AS (
    SELECT employee_id, 0::BIGINT, NULL::BIGINT, false, version::INTEGER, salary::DECIMAL(12, 2) FROM employees
    UNION ALL
    SELECT e.employee_id, e.turn, e.change_id, (e.version = s.version) IS TRUE AS is_current,
           s.version + is_current::INTEGER, IF(is_current, e.salary, s.salary)
    FROM steps s
    JOIN edits e ON e.employee_id = s.employee_id AND e.turn = s.turn + 1
)
SELECT change_id, e.employee_id,
       CASE s.applied WHEN true THEN 'applied' WHEN false THEN 'stale' ELSE 'missing' END AS status,
       s.version AS version_after, s.salary AS salary_after
FROM edits e LEFT JOIN steps s USING (change_id)
