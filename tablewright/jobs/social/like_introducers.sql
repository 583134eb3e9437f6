WITH friends AS (
    SELECT from_id, to_id FROM student_links WHERE kind = 'friend'
    UNION ALL
    SELECT to_id, from_id FROM student_links WHERE kind = 'friend'
),
crushes AS (SELECT from_id, to_id FROM student_links ANTI JOIN friends USING (from_id, to_id) WHERE kind = 'like')
SELECT a.*, b.*, c.*
FROM crushes
JOIN friends of_a ON of_a.from_id = crushes.from_id
JOIN friends of_b ON of_b.from_id = crushes.to_id AND of_b.to_id = of_a.to_id
JOIN students a (a_id, a_name, a_grade) ON a_id = crushes.from_id
JOIN students b (b_id, b_name, b_grade) ON b_id = crushes.to_id
JOIN students c (c_id, c_name, c_grade) ON c_id = of_a.to_id
