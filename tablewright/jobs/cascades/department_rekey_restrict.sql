WITH counted AS (
    SELECT department_id,
           (SELECT count(*) FROM employees e WHERE e.department_id = d.department_id) AS employee_refs,
           (SELECT count(*) FROM job_history h WHERE h.department_id = d.department_id) AS history_refs
    FROM departments d JOIN locations USING (location_id)
    WHERE region_name = 'Sudmarch'
)
SELECT *, employee_refs + history_refs > 0 AS refused FROM counted
