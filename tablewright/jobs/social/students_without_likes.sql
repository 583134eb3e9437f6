WITH likes AS (SELECT from_id, to_id FROM student_links WHERE kind = 'like')
SELECT *
FROM students
ANTI JOIN likes given ON given.from_id = student_id
ANTI JOIN likes received ON received.to_id = student_id
