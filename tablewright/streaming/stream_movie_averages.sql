SELECT movie_id, count(*) AS rating_count, avg(stars) AS avg_stars, max(rating_date) AS last_rating_date
FROM ratings
WHERE movie_id IS NOT NULL
GROUP BY movie_id
