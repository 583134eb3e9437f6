SELECT DISTINCT first_name, last_name, hire_date
FROM employees
WHERE year(hire_date) IN (1996, 1997)
