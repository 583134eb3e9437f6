SELECT * FROM employees WHERE first_name = 'Orlena' AND last_name = 'Vespawick'
