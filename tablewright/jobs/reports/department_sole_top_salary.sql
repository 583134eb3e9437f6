WITH unrivalled AS (
    SELECT department_id, salary AS top_salary
    FROM employees e
    WHERE NOT EXISTS (
        SELECT 1
        FROM employees rival
        WHERE rival.department_id = e.department_id
          AND rival.employee_id != e.employee_id
          AND (e.salary > rival.salary) IS NOT TRUE
    )
)
SELECT department_id, department_name, top_salary, rank() OVER (ORDER BY top_salary DESC NULLS LAST) AS pay_rank
FROM departments LEFT JOIN unrivalled USING (department_id)
