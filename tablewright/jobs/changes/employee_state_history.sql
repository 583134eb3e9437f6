WITH events AS (
    SELECT DISTINCT employee_id, changed_at, change_id, op != 'remove' AS present,
           IF(present, job_id, NULL) AS job, IF(present, salary, NULL) AS pay
    FROM employee_changes
    WHERE op IN ('persist', 'merge', 'remove') AND employee_id IS NOT NULL
    UNION ALL
    SELECT employee_id, NULL, NULL, true, job_id, salary FROM employees
),
turns AS (
    SELECT *
    FROM events
    WINDOW timeline AS (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY (present, job, pay) IS DISTINCT FROM lag((present, job, pay)) OVER timeline
)
SELECT employee_id, (count(*) FILTER (present) OVER timeline)::INTEGER AS period_no, job AS job_id, pay AS salary,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM turns
WINDOW timeline AS (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY present
