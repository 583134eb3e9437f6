WITH parsed AS (
    SELECT *,
           try_strptime(regexp_extract(start_date, '^\d\d-[A-Za-z]{3}-\d{4}$'), '%d-%b-%Y') AS start_day,
           try_strptime(regexp_extract(end_date, '^\d\d-[A-Za-z]{3}-\d{4}$'), '%d-%b-%Y') AS end_day
    FROM job_history
),
counts (table_name, by_rule) AS (
    SELECT 'employees', MAP {
        'job_id': count(job_id) FILTER (job_id NOT IN (SELECT job_id FROM jobs)),
        'manager_id': count(manager_id) FILTER (manager_id NOT IN (SELECT employee_id FROM employees)),
        'department_id': count(department_id) FILTER (department_id NOT IN (SELECT department_id FROM departments)),
        'salary_positive': count(*) FILTER (salary <= 0),
        'email_unique': count(*) FILTER (holders > 1)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY email) AS holders FROM employees)
    UNION ALL
    SELECT 'departments', MAP {
        'manager_id': count(manager_id) FILTER (manager_id NOT IN (SELECT employee_id FROM employees)),
        'location_id': count(location_id) FILTER (location_id NOT IN (SELECT location_id FROM locations))
    }
    FROM departments
    UNION ALL
    SELECT 'job_history', MAP {
        'employee_id': count(employee_id) FILTER (employee_id NOT IN (SELECT employee_id FROM employees)),
        'job_id': count(job_id) FILTER (job_id NOT IN (SELECT job_id FROM jobs)),
        'department_id': count(department_id) FILTER (department_id NOT IN (SELECT department_id FROM departments)),
        'required': count(*) FILTER (employee_id IS NULL OR start_date IS NULL OR end_date IS NULL OR job_id IS NULL),
        'date_format': count(*) FILTER (
            (start_date IS NOT NULL AND start_day IS NULL) OR (end_date IS NOT NULL AND end_day IS NULL)
        ),
        'date_order': count(*) FILTER (end_day <= start_day),
        'primary_key': count(employee_id) FILTER (holders > 1)
    }
    FROM (SELECT *, count(start_day) OVER (PARTITION BY employee_id, start_day) AS holders FROM parsed)
)
SELECT table_name, unnest(map_keys(by_rule)) AS rule_name, unnest(map_values(by_rule)) AS violations FROM counts
