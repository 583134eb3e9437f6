WITH keys (table_name, key_text, has_null) AS (
    SELECT 'movies', concat(movie_id), movie_id IS NULL FROM movies
    UNION ALL
    SELECT 'students', concat(student_id), student_id IS NULL FROM students
    UNION ALL
    SELECT 'ratings', concat(reviewer_id, '|', movie_id), reviewer_id IS NULL OR movie_id IS NULL FROM ratings
    UNION ALL
    SELECT 'employees', email, false FROM employees
    UNION ALL
    SELECT 'departments', concat(manager_id), false FROM departments WHERE manager_id IS NOT NULL
)
SELECT table_name, key_text, IF(has_null, 'null_key', 'duplicate') AS problem, count(*) AS row_count
FROM keys
GROUP BY table_name, key_text, has_null
HAVING has_null OR row_count > 1
