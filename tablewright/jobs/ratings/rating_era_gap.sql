WITH averages AS (
    SELECT movie_id, release_year, avg(stars) AS stars
    FROM (SELECT DISTINCT movie_id, release_year FROM movies) JOIN ratings USING (movie_id)
    GROUP BY ALL
)
SELECT avg(stars) FILTER (release_year > 1980) AS avg_after,
       avg(stars) FILTER (release_year < 1980) AS avg_before,
       avg_after - avg_before AS gap
FROM averages
