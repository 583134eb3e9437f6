WITH latest AS (
    SELECT *
    FROM employee_changes
    WHERE op IN ('merge', 'remove')
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1
),
referred_to AS (
    SELECT manager_id FROM departments
    UNION SELECT manager_id FROM employees WHERE manager_id != employee_id
    UNION SELECT employee_id FROM job_history
),
judged AS (
    SELECT employee_id, change_id, e.version::INTEGER AS stored_version, e.salary AS stored_salary, c.salary, CASE
        WHEN op = 'merge'
         AND (c.first_name, c.last_name, c.email, c.phone_number, c.hire_date, c.job_id, c.salary) IS NOT DISTINCT FROM
             (e.first_name, e.last_name, e.email, e.phone_number, e.hire_date, e.job_id, e.salary) THEN 'unchanged'
        WHEN (c.version = e.version) IS NOT TRUE THEN 'stale'
        WHEN op = 'merge' AND (
            c.last_name IS NULL OR c.email IS NULL OR c.hire_date IS NULL OR c.job_id IS NULL
            OR c.job_id NOT IN (SELECT job_id FROM jobs) OR c.salary <= 0
        ) THEN 'invalid'
        WHEN op = 'remove' AND employee_id IN (SELECT * FROM referred_to) THEN 'blocked'
        WHEN op = 'merge' THEN 'updated'
        ELSE 'deleted'
    END AS outcome
    FROM latest c JOIN employees e USING (employee_id)
)
SELECT employee_id, change_id, outcome,
       CASE outcome WHEN 'updated' THEN stored_version + 1 WHEN 'deleted' THEN NULL ELSE stored_version END
           AS version_after,
       CASE outcome WHEN 'updated' THEN salary WHEN 'deleted' THEN NULL ELSE stored_salary END AS salary_after
FROM judged
