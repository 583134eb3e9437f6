SELECT from_id, to_id FROM student_links WHERE kind = 'friend'
UNION ALL
SELECT to_id, from_id FROM student_links WHERE kind = 'friend'
