SELECT 'no_staff' AS test_name, department_id, department_name
FROM departments ANTI JOIN employees USING (department_id)
UNION ALL
SELECT 'no_staff_strict', department_id, department_name
FROM departments
WHERE department_id NOT IN (SELECT department_id FROM employees)
UNION ALL
SELECT 'manager_unknown', department_id, department_name
FROM departments
WHERE manager_id NOT IN (SELECT employee_id FROM employees)
