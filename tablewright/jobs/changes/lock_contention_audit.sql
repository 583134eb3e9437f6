WITH requests AS (
    SELECT DISTINCT change_id, unit_id, employee_id, changed_at, ended_at, IF(read_only, 'shared', 'exclusive') AS lock_mode
    FROM employee_changes LEFT JOIN unit_endings USING (unit_id)
)
SELECT r.change_id, r.unit_id, r.employee_id, r.lock_mode,
       count(DISTINCT h.unit_id) AS blockers,
       first(h.unit_id ORDER BY h.ended_at DESC NULLS FIRST, h.unit_id) AS last_blocker_id,
       first((epoch_us(h.ended_at) - epoch_us(r.changed_at)) // 1000000 ORDER BY h.ended_at DESC NULLS FIRST) AS wait_seconds
FROM requests r JOIN requests h
  ON h.employee_id = r.employee_id AND h.unit_id != r.unit_id
 AND (h.changed_at, h.change_id) < (r.changed_at, r.change_id)
 AND coalesce(h.ended_at > r.changed_at, true)
 AND 'exclusive' IN (h.lock_mode, r.lock_mode)
GROUP BY ALL
