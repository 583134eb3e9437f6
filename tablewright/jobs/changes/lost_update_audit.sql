WITH saves AS (
    SELECT DISTINCT change_id, unit_id, employee_id, changed_at,
           min(changed_at) OVER (PARTITION BY unit_id) AS opened_at
    FROM employee_changes
    QUALIFY op = 'merge'
)
SELECT own.change_id, own.unit_id, employee_id, count(*) AS overwritten, max(other.changed_at) AS last_overwritten_at
FROM saves own JOIN saves other USING (employee_id)
WHERE other.unit_id != own.unit_id AND other.changed_at >= own.opened_at AND other.changed_at < own.changed_at
GROUP BY ALL
