SELECT row_number() OVER (ORDER BY name NULLS FIRST, title NULLS FIRST, rating_date NULLS FIRST, stars NULLS FIRST)
           AS position,
       name, title, stars, rating_date
FROM ratings
JOIN movies USING (movie_id)
JOIN students ON student_id = reviewer_id
