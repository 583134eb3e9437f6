WITH listed (job_id, new_job_id) AS (
    VALUES ('WH_PICK', 'WH_DRIVE'), ('WH_DRIVE', 'WH_PICK'), ('SW_DEV', 'SW_ENG'),
           ('CS_LEAD', 'CS_LEAD'), ('TR_AIDE', NULL)
),
renames AS (SELECT * FROM listed SEMI JOIN jobs USING (job_id) WHERE new_job_id != job_id),
holders (table_name, employee_id, job_id) AS (
    SELECT 'jobs', NULL, job_id FROM jobs
    UNION ALL SELECT 'employees', employee_id, job_id FROM employees
    UNION ALL SELECT 'job_history', employee_id, job_id FROM job_history
)
SELECT table_name, employee_id, job_id AS old_job_id, new_job_id
FROM holders JOIN renames USING (job_id)
WHERE (SELECT count(DISTINCT coalesce(new_job_id, job_id)) = count(*) FROM jobs LEFT JOIN renames USING (job_id))
