WITH rows AS (
    SELECT 1 AS load_order, 'locations' AS table_name, [1] AS numbers, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts
    FROM locations
    UNION ALL
    SELECT 2, 'departments', [1, 3, 4], [UNPACK(COLUMNS(*)::VARCHAR)] FROM departments
    UNION ALL
    SELECT 3, 'jobs', [3, 4], [UNPACK(COLUMNS(*)::VARCHAR)] FROM jobs
    UNION ALL
    SELECT 4, 'employees', [1, 8, 9, 10, 11, 12], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (
        SELECT * REPLACE (
            upper(strftime(hire_date, '%d-%b-%Y')) AS hire_date, commission_pct::DECIMAL(3, 2) AS commission_pct
        )
        FROM employees
    )
    UNION ALL
    SELECT 5, 'job_history', [1, 5], [UNPACK(COLUMNS(*)::VARCHAR)] FROM job_history
),
spelled AS (
    SELECT *, list_transform(texts, lambda text, place:
        coalesce(IF(list_contains(numbers, place), text, '''' || replace(text, '''', '''''') || ''''), 'NULL')
    ) AS literals
    FROM rows
)
SELECT load_order, table_name,
       'INSERT INTO ' || table_name || ' VALUES (' || array_to_string(literals, ', ') || ');' AS statement
FROM spelled
