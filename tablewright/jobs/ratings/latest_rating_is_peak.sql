WITH peaks AS (
    SELECT *
    FROM ratings
    WINDOW pair AS (PARTITION BY reviewer_id, movie_id)
    QUALIFY count(*) OVER pair > 1 AND stars = max(stars) OVER pair AND rating_date = max(rating_date) OVER pair
)
SELECT reviewer_id, movie_id, name, title, stars, rating_date
FROM peaks
JOIN movies USING (movie_id)
JOIN students ON student_id = reviewer_id
