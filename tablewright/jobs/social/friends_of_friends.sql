WITH recorded AS (
    SELECT from_id, to_id
    FROM student_links
    WHERE kind = 'friend'
      AND from_id IN (SELECT student_id FROM students)
      AND to_id IN (SELECT student_id FROM students)
),
friends AS (SELECT from_id, to_id FROM recorded UNION SELECT to_id, from_id FROM recorded)
SELECT one.to_id AS student_id, other.to_id AS other_id
FROM friends one JOIN friends other USING (from_id)
WHERE one.to_id != other.to_id
EXCEPT
SELECT from_id, to_id FROM friends
