WITH source AS (
    SELECT *
    FROM employee_changes
    WHERE op = 'merge' AND employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1
)
SELECT s.employee_id, s.first_name, s.last_name, s.email, s.phone_number, s.hire_date, s.job_id, s.salary,
       e.department_id, IF(e.employee_id IS NULL, 'inserted', 'updated') AS action
FROM source s LEFT JOIN employees e ON e.employee_id = s.employee_id
UNION ALL
SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_id, salary, department_id, 'kept'
FROM employees ANTI JOIN source USING (employee_id)
