WITH requested AS (
    SELECT employee_id
    FROM employees SEMI JOIN (SELECT employee_id FROM employee_changes WHERE op = 'remove') USING (employee_id)
),
staying AS (SELECT manager_id FROM employees ANTI JOIN requested USING (employee_id)),
counted AS (
    SELECT employee_id,
           (SELECT count(*) FROM staying WHERE manager_id = r.employee_id) AS reports,
           (SELECT count(*) FROM departments WHERE manager_id = r.employee_id) AS departments_managed,
           (SELECT count(*) FROM job_history h WHERE h.employee_id = r.employee_id) AS history_rows
    FROM requested r
)
SELECT *, reports + departments_managed + history_rows > 0 AS blocked FROM counted
