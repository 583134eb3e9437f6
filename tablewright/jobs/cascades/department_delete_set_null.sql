WITH dissolved AS (
    SELECT department_id FROM departments JOIN locations USING (location_id) WHERE region_name = 'Ostrellia'
)
SELECT employee_id, IF(d.department_id IS NULL, e.department_id, NULL) AS department_id,
       d.department_id IS NOT NULL AS cleared
FROM employees e
LEFT JOIN dissolved d ON d.department_id = e.department_id
