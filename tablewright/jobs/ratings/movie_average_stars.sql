SELECT movie_id, title, release_year, director, count(*) AS rating_count, avg(stars) AS avg_stars
FROM (SELECT DISTINCT * FROM movies) JOIN ratings USING (movie_id)
GROUP BY ALL
