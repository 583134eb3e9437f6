SELECT *
FROM employees
WHERE salary IS NOT NULL
QUALIFY count(*) OVER (ORDER BY salary) = 1
