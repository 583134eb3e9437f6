WITH parsed AS (
    SELECT *,
           try_strptime(regexp_extract(start_date, '^\d\d-[A-Za-z]{3}-\d{4}$'), '%d-%b-%Y')::DATE AS start_day,
           try_strptime(regexp_extract(end_date, '^\d\d-[A-Za-z]{3}-\d{4}$'), '%d-%b-%Y')::DATE AS end_day
    FROM job_history
),
tested AS (
    SELECT *, CASE
        WHEN employee_id IS NULL OR start_date IS NULL OR end_date IS NULL OR job_id IS NULL THEN 'missing'
        WHEN start_day IS NULL OR end_day IS NULL THEN 'bad_date'
        WHEN end_day <= start_day THEN 'bad_interval'
        WHEN employee_id NOT IN (SELECT employee_id FROM employees)
          OR job_id NOT IN (SELECT job_id FROM jobs)
          OR (department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments))
          THEN 'unknown_reference'
    END AS fault
    FROM parsed
)
SELECT employee_id, start_day AS start_date, end_day AS end_date, job_id, department_id,
       coalesce(fault, IF(row_number() OVER same_key = 1, 'loaded', 'duplicate_key')) AS status
FROM tested
WINDOW same_key AS (PARTITION BY fault, employee_id, start_day ORDER BY end_day DESC, job_id, department_id NULLS FIRST)
