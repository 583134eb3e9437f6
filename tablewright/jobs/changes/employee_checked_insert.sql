WITH candidates AS (SELECT DISTINCT * FROM employee_changes WHERE op = 'persist' AND employee_id IS NOT NULL),
checked AS (
    SELECT unit_id, list_distinct([
        IF(email IN (SELECT email FROM employees) OR count(email) OVER (PARTITION BY email) > 1, 'email', NULL),
        IF(job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM jobs), 'job', NULL),
        IF(employee_id IN (SELECT employee_id FROM employees), 'key', NULL),
        IF(count(*) OVER (PARTITION BY employee_id) > 1, 'key', NULL),
        IF(last_name IS NULL OR email IS NULL OR hire_date IS NULL OR job_id IS NULL, 'required', NULL),
        IF(salary <= 0, 'salary', NULL)
    ]) AS broken
    FROM candidates
)
SELECT unit_id, count(*) AS candidates, count(*) FILTER (len(broken) > 0) AS bad_rows,
       nullif(array_to_string(list_sort(list_distinct(flatten(list(broken)))), ','), '') AS reasons,
       bad_rows = 0 AS committed
FROM checked
GROUP BY unit_id
