WITH incoming AS (SELECT DISTINCT * FROM employee_changes WHERE op IN ('persist', 'merge'))
SELECT change_id, column_name, rule_name
FROM incoming c
LEFT JOIN jobs j ON j.job_id = c.job_id,
LATERAL (VALUES
    ('last_name', 'required', last_name IS NULL),
    ('email', 'required', email IS NULL),
    ('hire_date', 'required', hire_date IS NULL),
    ('job_id', 'required', c.job_id IS NULL),
    ('first_name', 'too_long', length(first_name) > 20),
    ('phone_number', 'too_long', length(phone_number) > 20),
    ('last_name', 'too_long', length(last_name) > 25),
    ('email', 'too_long', length(email) > 25),
    ('job_id', 'too_long', length(c.job_id) > 10),
    ('job_id', 'not_allowed', c.job_id IS NOT NULL AND j.job_id IS NULL),
    ('salary', 'out_of_range', salary <= 0 OR salary >= 1000000),
    ('employee_id', 'out_of_range', employee_id < 0),
    ('version', 'out_of_range', version < 0),
    ('salary', 'job_floor', c.job_id = 'SW_DEV' AND salary <= 5000)
) AS rules (column_name, rule_name, broken)
WHERE broken
