WITH mixers AS (
    SELECT unnest([from_id, to_id]) AS student_id
    FROM student_links
    JOIN students one ON one.student_id = from_id
    JOIN students other ON other.student_id = to_id
    WHERE kind = 'friend' AND one.grade != other.grade
)
SELECT * FROM students WHERE student_id NOT IN (SELECT student_id FROM mixers)
