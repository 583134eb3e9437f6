WITH moved_jobs AS (SELECT job_id FROM jobs WHERE (min_salary < 0 OR max_salary < 0) IS NOT TRUE),
moved_locations AS (SELECT location_id FROM locations WHERE country_id IS NOT NULL),
moved_departments AS (SELECT department_id FROM departments),
moved_employees AS (
    SELECT employee_id
    FROM employees
    WHERE salary IS NOT NULL AND (version < 0) IS NOT TRUE AND job_id IN (FROM moved_jobs)
),
judged (table_name, row_key, unfit, orphaned, cleared, ids) AS (
    SELECT 'jobs', job_id, min_salary < 0 OR max_salary < 0, false, false, []::BIGINT[] FROM jobs
    UNION ALL
    SELECT 'locations', location_id::VARCHAR, country_id IS NULL, false, false, [location_id] FROM locations
    UNION ALL
    SELECT 'departments', department_id::VARCHAR, false, false,
           manager_id IS NOT NULL AND manager_id NOT IN (FROM moved_employees)
               OR location_id IS NOT NULL AND location_id NOT IN (FROM moved_locations),
           [department_id, manager_id, location_id]
    FROM departments
    UNION ALL
    SELECT 'employees', employee_id::VARCHAR, salary IS NULL OR version < 0, job_id NOT IN (FROM moved_jobs),
           manager_id IS NOT NULL AND manager_id NOT IN (FROM moved_employees)
               OR department_id IS NOT NULL AND department_id NOT IN (FROM moved_departments),
           [employee_id, manager_id, department_id]
    FROM employees
    UNION ALL
    SELECT 'job_history', employee_id::VARCHAR,
           employee_id || start_date || end_date || job_id || department_id IS NULL,
           employee_id NOT IN (FROM moved_employees) OR job_id NOT IN (FROM moved_jobs)
               OR department_id NOT IN (FROM moved_departments),
           false, [employee_id, department_id]
    FROM job_history
)
SELECT table_name, row_key,
       CASE WHEN unfit THEN 'unfit' WHEN orphaned THEN 'orphaned' WHEN cleared THEN 'cleared' ELSE 'intact'
       END AS status,
       (list_min(ids) < 0 OR list_max(ids) > 4294967295) IS TRUE AS wide_id
FROM judged
