WITH nulls (table_name, column_name, null_rows) AS (
    SELECT 'employees', 'email', count(*) - count(email) FROM employees
    UNION ALL SELECT 'employees', 'job_id', count(*) - count(job_id) FROM employees
    UNION ALL SELECT 'employees', 'salary', count(*) - count(salary) FROM employees
    UNION ALL SELECT 'employees', 'department_id', count(*) - count(department_id) FROM employees
    UNION ALL SELECT 'ratings', 'stars', count(*) - count(stars) FROM ratings
    UNION ALL SELECT 'ratings', 'rating_date', count(*) - count(rating_date) FROM ratings
    UNION ALL SELECT 'student_links', 'kind', count(*) - count(kind) FROM student_links
)
SELECT *, CASE
    WHEN column_name IN ('job_id', 'department_id') THEN 'set_null_target'
    WHEN null_rows > 0 THEN 'has_nulls'
    ELSE 'allowed'
END AS verdict
FROM nulls
