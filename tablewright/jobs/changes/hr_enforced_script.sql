-- j, d, e and h are the four tables, each numbered by the statement that it follows.
WITH v1 AS (SELECT IF(count(*) = 2, 2, 0) AS clashes, count(*) = 1 AND bool_or(job_id = 'SW_DEV') AS renames
            FROM jobs WHERE job_id IN ('SW_DEV', 'SW_ENG')),
j1 AS (SELECT renames AND job_id = 'SW_DEV' AS hit, job_id AS old_id FROM jobs, v1),
e1 AS (SELECT employee_id, manager_id, department_id, salary, job_id, renames AND job_id = 'SW_DEV' AS hit FROM employees, v1),
h1 AS (SELECT employee_id, department_id, job_id, renames AND job_id = 'SW_DEV' AS hit FROM job_history, v1),
gone2 AS (SELECT department_id FROM departments WHERE manager_id IS NULL),
d2 AS (FROM departments WHERE manager_id IS NOT NULL),
v3 AS (SELECT count(*) FILTER (salary <= 2000) AS too_low, count(salary) AS cut FROM e1 WHERE job_id = 'WH_PICK'),
gone4 AS (SELECT employee_id FROM e1 WHERE department_id IS NULL OR department_id IN (FROM gone2)),
e4 AS (FROM e1 ANTI JOIN gone4 USING (employee_id)),
h4 AS (FROM h1 ANTI JOIN gone4 USING (employee_id)),
gone7 AS (SELECT department_id FROM d2 WHERE manager_id IN (FROM gone4)),
v5 AS (SELECT count(*) AS testers, EXISTS (FROM j1 WHERE old_id = 'SW_DEV' AND NOT hit) AS known
       FROM e4 WHERE job_id = 'SW_TEST'),
v6 AS (SELECT count(*) AS listed,
              count(*) * (SELECT count(*) FROM e4 WHERE job_id = 'BK_AUDIT') AS holders,
              count(*) * (SELECT count(*) FROM h4 WHERE job_id = 'BK_AUDIT') AS former
       FROM jobs WHERE job_id = 'BK_AUDIT'),
effects (statement_no, table_name, violations, updated, deleted) AS (
    SELECT 1, 'jobs', clashes, renames::INT, 0 FROM v1
    UNION ALL SELECT 1, 'employees', 0, count(*), 0 FROM e1 WHERE hit
    UNION ALL SELECT 1, 'job_history', 0, count(*), 0 FROM h1 WHERE hit
    UNION ALL SELECT 2, 'departments', 0, 0, count(*) FROM gone2
    UNION ALL SELECT 2, 'employees', 0, count(*), 0 FROM e1 WHERE department_id IN (FROM gone2)
    UNION ALL SELECT 2, 'job_history', 0, count(*), 0 FROM h1 WHERE department_id IN (FROM gone2)
    UNION ALL SELECT 3, 'employees', too_low, IF(too_low = 0, cut, 0), 0 FROM v3
    UNION ALL SELECT 4, 'employees', 0, count(*), (SELECT count(*) FROM gone4) FROM e4 WHERE manager_id IN (FROM gone4)
    UNION ALL SELECT 4, 'departments', 0, count(*), 0 FROM gone7
    UNION ALL SELECT 4, 'job_history', 0, 0, count(*) FROM h1 WHERE employee_id IN (FROM gone4)
    UNION ALL SELECT 5, 'employees', IF(known, 0, testers), IF(known, testers, 0), 0 FROM v5
    UNION ALL SELECT 6, 'jobs', 0, 0, IF(holders + former = 0, listed, 0) FROM v6
    UNION ALL SELECT 6, 'employees', holders, 0, 0 FROM v6
    UNION ALL SELECT 6, 'job_history', former, 0, 0 FROM v6
    UNION ALL SELECT 7, 'departments', 0, 0, count(*) FROM gone7
    UNION ALL SELECT 7, 'employees', 0, count(*), 0 FROM e4 WHERE department_id IN (FROM gone7)
    UNION ALL SELECT 7, 'job_history', 0, count(*), 0 FROM h4 WHERE department_id IN (FROM gone7)
),
sizes (table_name, size) AS (
    SELECT 'jobs', count(*) FROM jobs
    UNION ALL SELECT 'departments', count(*) FROM departments
    UNION ALL SELECT 'employees', count(*) FROM employees
    UNION ALL SELECT 'job_history', count(*) FROM job_history
)
SELECT statement_no, table_name,
       sum(violations) OVER (PARTITION BY statement_no) = 0 AS applied,
       coalesce(violations, 0) AS violations, coalesce(updated, 0) AS updated, coalesce(deleted, 0) AS deleted,
       (size - sum(coalesce(deleted, 0)) OVER (PARTITION BY table_name ORDER BY statement_no))::BIGINT AS rows_after
FROM (SELECT *, unnest(range(1, 8))::INT AS statement_no FROM sizes)
LEFT JOIN effects USING (statement_no, table_name)
