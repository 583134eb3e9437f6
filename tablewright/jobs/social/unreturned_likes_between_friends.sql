WITH likes AS (SELECT from_id, to_id FROM student_links WHERE kind = 'like'),
friends AS (
    SELECT from_id, to_id FROM student_links WHERE kind = 'friend'
    UNION
    SELECT to_id, from_id FROM student_links WHERE kind = 'friend'
)
SELECT *
FROM likes given
SEMI JOIN friends USING (from_id, to_id)
ANTI JOIN likes returned ON returned.from_id = given.to_id AND returned.to_id = given.from_id
