WITH raised AS (SELECT employee_id, job_id, salary + IF(job_id = 'SW_DEV', 1000, 0) AS salary FROM employees),
trimmed AS (SELECT employee_id, job_id FROM raised WHERE (salary > 9000) IS NOT TRUE),
added AS (
    SELECT employee_id, job_id
    FROM employee_changes ANTI JOIN trimmed USING (employee_id)
    WHERE op = 'persist' AND employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1
),
grown AS (SELECT * FROM trimmed UNION ALL SELECT * FROM added)
SELECT 1 AS statement_no, count(*) FILTER (job_id = 'SW_DEV') AS affected_rows, count(*) AS rows_after FROM employees
UNION ALL SELECT 2, count(*) FILTER (salary > 9000), (SELECT count(*) FROM trimmed) FROM raised
UNION ALL SELECT 3, (SELECT count(*) FROM added), count(*) FROM grown
UNION ALL SELECT 4, count(*) FILTER (job_id = 'TX_OPER'), count(*) FROM grown
UNION ALL SELECT 5, count(*), count(*) FROM grown
UNION ALL SELECT 6, count(*) FILTER (job_id = 'BK_AUDIT') AS auditors, count(*) - auditors FROM grown
