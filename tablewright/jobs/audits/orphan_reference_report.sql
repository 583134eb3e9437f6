WITH orphans (reference_name, missing_key) AS (
    SELECT 'rating_movie', movie_id::VARCHAR FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL
    SELECT 'rating_reviewer', reviewer_id::VARCHAR FROM ratings ANTI JOIN students ON student_id = reviewer_id
    UNION ALL
    SELECT 'transfer_from', from_iban FROM transfers ANTI JOIN accounts ON iban = from_iban
    UNION ALL
    SELECT 'transfer_to', to_iban FROM transfers ANTI JOIN accounts ON iban = to_iban
    UNION ALL
    SELECT 'employee_manager', e.manager_id::VARCHAR
    FROM employees e ANTI JOIN employees m ON m.employee_id = e.manager_id
    UNION ALL
    SELECT 'department_head', d.manager_id || '|' || d.department_id
    FROM departments d ANTI JOIN employees m ON m.employee_id = d.manager_id AND m.department_id = d.department_id
)
SELECT reference_name, missing_key, count(*) AS child_rows
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
