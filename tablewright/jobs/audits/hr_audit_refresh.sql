WITH deciding AS (
    SELECT *
    FROM employee_changes
    WHERE op IN ('persist', 'merge', 'remove') AND employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1
),
staff AS (
    SELECT 'before' AS state, * FROM employees
    UNION ALL BY NAME
    SELECT 'after' AS state, * FROM employees ANTI JOIN deciding USING (employee_id)
    UNION ALL BY NAME
    SELECT 'after' AS state, c.*, e.manager_id, e.department_id
    FROM deciding c
    LEFT JOIN employees e ON e.employee_id = c.employee_id
    WHERE op != 'remove'
),
states (state) AS (VALUES ('before'), ('after')),
posts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, count(start_day) OVER (PARTITION BY employee_id, start_day) AS holders
    FROM (
        SELECT *,
               try_strptime(regexp_extract(start_date, '^\d\d-[A-Za-z]{3}-\d{4}$'), '%d-%b-%Y') AS start_day,
               try_strptime(regexp_extract(end_date, '^\d\d-[A-Za-z]{3}-\d{4}$'), '%d-%b-%Y') AS end_day
        FROM job_history
    )
),
checked (table_name, state, row_id, by_rule) AS (
    SELECT 'employees', state, employee_id, MAP {
        'job_id': job_id NOT IN (SELECT job_id FROM jobs),
        'manager_id': manager_id NOT IN (SELECT employee_id FROM staff WHERE state = e.state),
        'department_id': department_id NOT IN (SELECT department_id FROM departments),
        'salary_positive': salary <= 0,
        'email_unique': count(email) OVER (PARTITION BY state, email) > 1
    }
    FROM staff e
    UNION ALL
    SELECT 'departments', state, department_id, MAP {
        'manager_id': manager_id NOT IN (SELECT employee_id FROM staff WHERE state = s.state),
        'location_id': location_id NOT IN (SELECT location_id FROM locations)
    }
    FROM departments, states s
    UNION ALL
    SELECT 'job_history', state, row_id, MAP {
        'employee_id': employee_id NOT IN (SELECT employee_id FROM staff WHERE state = s.state),
        'job_id': job_id NOT IN (SELECT job_id FROM jobs),
        'department_id': department_id NOT IN (SELECT department_id FROM departments),
        'required': employee_id IS NULL OR start_date IS NULL OR end_date IS NULL OR job_id IS NULL,
        'date_format': (start_date IS NOT NULL AND start_day IS NULL) OR (end_date IS NOT NULL AND end_day IS NULL),
        'date_order': end_day <= start_day,
        'primary_key': employee_id IS NOT NULL AND holders > 1
    }
    FROM posts, states s
),
compared AS (
    SELECT table_name, rule_name,
           bool_or(state = 'before' AND broken IS TRUE) AS was_broken,
           bool_or(state = 'after' AND broken IS TRUE) AS is_broken
    FROM (SELECT *, unnest(map_keys(by_rule)) AS rule_name, unnest(map_values(by_rule)) AS broken FROM checked)
    GROUP BY table_name, rule_name, row_id
)
SELECT table_name, rule_name,
       count(*) FILTER (was_broken) AS violations_before,
       count(*) FILTER (is_broken AND NOT was_broken) AS added,
       count(*) FILTER (was_broken AND NOT is_broken) AS resolved,
       count(*) FILTER (is_broken) AS violations_after
FROM compared
GROUP BY table_name, rule_name
