WITH history AS (
    SELECT *,
           try_strptime(regexp_extract(start_date, '^\d\d-[A-Za-z]{3}-\d{4}$'), '%d-%b-%Y') AS start_day,
           try_strptime(regexp_extract(end_date, '^\d\d-[A-Za-z]{3}-\d{4}$'), '%d-%b-%Y') AS end_day
    FROM job_history
),
staff AS (SELECT *, min(employee_id) OVER (PARTITION BY email) AS email_owner FROM employees),
counts (table_name, rows_read, rows_rejected) AS (
    SELECT 'jobs', count(*), count(*) FILTER (length(job_id) > 10 OR length(job_title) > 35)
    FROM jobs
    UNION ALL
    SELECT 'locations', count(*), count(*) FILTER (
        length(street_address) > 40 OR length(postal_code) > 12 OR length(city) > 30 OR length(state_province) > 25
    )
    FROM locations
    UNION ALL
    SELECT 'departments', count(*), count(*) FILTER (length(department_name) > 30)
    FROM departments
    UNION ALL
    SELECT 'employees', count(*), count(*) FILTER (
        length(job_id) > 10 OR length(first_name) > 20 OR length(last_name) > 25 OR length(email) > 25
        OR length(phone_number) > 20 OR salary <= 0 OR email_owner < employee_id
    )
    FROM staff
    UNION ALL
    SELECT 'job_history', count(*), count(*) - count(DISTINCT (employee_id, start_day)) FILTER (
        employee_id IS NOT NULL AND length(job_id) <= 10 AND end_day > start_day
    )
    FROM history
)
SELECT table_name, rows_read, rows_read - rows_rejected AS rows_loaded, rows_rejected FROM counts
