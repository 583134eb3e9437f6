WITH matched AS (
    SELECT employee_id, last_name,
           (SELECT min(j.job_id) FROM jobs j
            WHERE rtrim(lower(upper(strip_accents(j.job_id))), ' ') = rtrim(lower(upper(strip_accents(e.job_id))), ' ')
           ) AS matched_job_id,
           min(employee_id) OVER (PARTITION BY rtrim(lower(upper(strip_accents(email))), ' ')) AS email_holder_id
    FROM employees e
)
SELECT employee_id, matched_job_id, email_holder_id,
       CASE WHEN matched_job_id IS NULL THEN 'unknown_job'
            WHEN email_holder_id != employee_id THEN 'duplicate_email'
            ELSE 'loaded' END AS status,
       status = 'loaded' AND rtrim(lower(upper(strip_accents(last_name))), ' ') = 'vespawick' AS found
FROM matched
