WITH averages AS (SELECT movie_id, avg(stars) AS average FROM ratings GROUP BY movie_id)
SELECT movie_id, title, release_year + IF(average >= 4, 25, 0) AS release_year, director,
       coalesce(average >= 4, false) AS updated
FROM movies LEFT JOIN averages USING (movie_id)
