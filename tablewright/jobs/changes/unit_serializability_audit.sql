WITH RECURSIVE writes AS (
    SELECT unit_id, lag(unit_id) OVER (PARTITION BY employee_id ORDER BY change_id) AS previous_id
    FROM employee_changes JOIN unit_endings USING (unit_id)
    WHERE ending = 'commit' AND employee_id IS NOT NULL AND op IN ('persist', 'merge', 'raise', 'remove')
),
reached AS (
    SELECT DISTINCT unit_id, unit_id AS other_id FROM writes
    UNION
    SELECT reached.unit_id, writes.unit_id FROM reached JOIN writes ON previous_id = other_id
),
groups AS (
    SELECT unit_id, min(other_id) AS group_id, count(*) AS group_size
    FROM (FROM reached INTERSECT SELECT other_id, unit_id FROM reached)
    GROUP BY unit_id
)
SELECT unit_id, count(DISTINCT nullif(previous_id, unit_id)) AS follows, group_id, group_size,
       group_size = 1 AS serializable
FROM writes JOIN groups USING (unit_id)
GROUP BY ALL
