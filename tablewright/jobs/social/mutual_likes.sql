WITH likes AS (SELECT from_id, to_id FROM student_links WHERE kind = 'like')
SELECT a.*, b.*
FROM likes given
SEMI JOIN likes returned ON returned.from_id = given.to_id AND returned.to_id = given.from_id
JOIN students a (a_id, a_name, a_grade) ON a_id = given.from_id
JOIN students b (b_id, b_name, b_grade) ON b_id = given.to_id
WHERE a_name < b_name
