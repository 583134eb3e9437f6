WITH likes AS (SELECT from_id, to_id FROM student_links WHERE kind = 'like')
SELECT * FROM students LEFT JOIN likes ON student_id IN (from_id, to_id)
