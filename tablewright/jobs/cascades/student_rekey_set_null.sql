SELECT IF(student_id IS NULL, reviewer_id, NULL) AS reviewer_id, movie_id, stars, rating_date,
       student_id IS NOT NULL AS cleared
FROM ratings
LEFT JOIN (SELECT DISTINCT student_id FROM students WHERE grade = 12) ON student_id = reviewer_id
