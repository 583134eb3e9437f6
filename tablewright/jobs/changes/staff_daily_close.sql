WITH RECURSIVE changes AS (
    SELECT DISTINCT *, changed_at::DATE AS close_day, dense_rank() OVER (ORDER BY changed_at::DATE) AS day_no
    FROM employee_changes
),
batches AS (
    SELECT day_no, employee_id, sum(salary_delta) FILTER (op = 'raise') AS raised,
           arg_max({op: op, salary: salary}, change_id) FILTER (op IN ('persist', 'merge', 'remove')) AS deciding
    FROM changes
    WHERE employee_id IS NOT NULL
    GROUP BY ALL
),
states AS (
    SELECT 0 AS day_no, employee_id, email IS NOT NULL AS present, false AS was_present, department_id,
           salary::DECIMAL(28, 2) AS salary
    FROM employees FULL JOIN (SELECT DISTINCT employee_id FROM batches) USING (employee_id)
    UNION ALL
    SELECT s.day_no + 1, s.employee_id, coalesce(deciding.op != 'remove', present), present,
           IF(present, department_id, NULL), IF(deciding IS NULL, s.salary, deciding.salary) + coalesce(raised, 0)
    FROM states s LEFT JOIN batches b ON b.day_no = s.day_no + 1 AND b.employee_id = s.employee_id
    WHERE s.day_no < (SELECT max(day_no) FROM changes)
)
SELECT close_day, department_id, count(*) FILTER (present) AS headcount,
       coalesce(sum(salary) FILTER (present), 0)::DECIMAL(28, 2) AS payroll,
       count(*) FILTER (NOT was_present) AS joiners, count(*) FILTER (NOT present) AS leavers
FROM states JOIN (SELECT DISTINCT day_no, close_day FROM changes) USING (day_no)
WHERE present OR was_present
GROUP BY ALL
