SELECT count(*) AS student_rows, count(DISTINCT name) AS distinct_names, student_rows - distinct_names AS surplus
FROM students
