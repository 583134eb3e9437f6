WITH units AS (
    SELECT unit_id, ending, min(changed_at)::DATE AS opened, greatest(max(changed_at), max(ended_at))::DATE AS last_day
    FROM employee_changes LEFT JOIN unit_endings USING (unit_id)
    GROUP BY ALL
),
days AS (SELECT unnest(generate_series(min(opened), max(last_day), INTERVAL 1 DAY))::DATE AS day FROM units),
readings AS (SELECT unnest(['read_uncommitted', 'read_committed']) AS isolation, day FROM days),
visible AS (
    SELECT isolation, day, employee_id, change_id, op, salary
    FROM readings, employee_changes JOIN units USING (unit_id)
    WHERE op IN ('persist', 'merge', 'remove') AND employee_id IS NOT NULL AND changed_at::DATE <= day
      AND IF(isolation = 'read_committed', ending = 'commit' AND last_day <= day,
             ending IS DISTINCT FROM 'rollback' OR last_day > day)
    UNION ALL
    SELECT isolation, day, employee_id, NULL, 'stored', salary FROM readings, employees
),
latest AS (
    FROM visible
    QUALIFY row_number() OVER (PARTITION BY isolation, day, employee_id ORDER BY change_id DESC NULLS LAST) = 1
        AND op != 'remove'
)
SELECT isolation, day, count(op) AS headcount, avg(salary)::DOUBLE AS avg_salary,
       (SELECT count(*) FROM units WHERE opened <= day AND (ending IS NULL OR last_day > day)) AS open_units
FROM readings LEFT JOIN latest USING (isolation, day)
GROUP BY isolation, day
