SELECT from_id AS low_id, to_id AS high_id FROM student_links WHERE kind = 'like' AND from_id < to_id
INTERSECT
SELECT to_id, from_id FROM student_links WHERE kind = 'like'
