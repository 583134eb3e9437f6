SELECT student_id, name, grade, count(*) AS likes_received
FROM (SELECT DISTINCT * FROM students)
JOIN student_links ON to_id = student_id AND kind = 'like'
GROUP BY ALL
HAVING likes_received > 1
