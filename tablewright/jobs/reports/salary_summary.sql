SELECT count(*) AS headcount, count(salary) AS with_salary, avg(salary)::DOUBLE AS avg_salary,
       max(salary) AS max_salary, max(employee_id) AS max_employee_id
FROM employees
