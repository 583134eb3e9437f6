WITH raises AS (
    SELECT DISTINCT change_id, employee_id, salary_delta
    FROM employee_changes
    WHERE op = 'raise' AND salary_delta IS NOT NULL
),
judged AS (
    SELECT employee_id, salary, sum(salary_delta)::DECIMAL(18, 2) AS total_delta,
           (total_delta >= 0 AND 100 * trunc(total_delta) / nullif(trunc(salary), 0) < 10) IS TRUE AS allowed
    FROM employees JOIN raises USING (employee_id)
    GROUP BY employee_id, salary
)
SELECT employee_id, total_delta, allowed, (salary + IF(allowed, total_delta, 0))::DECIMAL(18, 2) AS new_salary
FROM judged
