WITH edits AS (
    SELECT DISTINCT change_id, unit_id, c.employee_id, c.version,
           (change_id = min(change_id) FILTER (c.version = e.version) OVER (PARTITION BY c.employee_id)) IS TRUE AS wins
    FROM employee_changes c
    LEFT JOIN employees e ON e.employee_id = c.employee_id
    WHERE op = 'merge'
),
units AS (SELECT unit_id, bool_and(wins) AS commits FROM edits GROUP BY unit_id)
SELECT change_id, unit_id, employee_id,
       CASE WHEN commits THEN 'committed' WHEN wins THEN 'rolled_back' ELSE 'conflict' END AS status,
       IF(commits, version::INTEGER + 1, NULL) AS version_after
FROM edits JOIN units USING (unit_id)
