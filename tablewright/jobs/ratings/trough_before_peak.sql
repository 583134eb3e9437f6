WITH troughs AS (
    SELECT reviewer_id, movie_id, stars AS min_stars, rating_date AS low_date
    FROM ratings
    QUALIFY stars = min(stars) OVER (PARTITION BY reviewer_id, movie_id)
),
peaks AS (
    SELECT reviewer_id, movie_id, stars AS max_stars, rating_date AS high_date
    FROM ratings
    QUALIFY stars = max(stars) OVER (PARTITION BY reviewer_id, movie_id)
)
SELECT reviewer_id, movie_id, name, title, min_stars, max_stars, low_date, high_date
FROM troughs
JOIN peaks USING (reviewer_id, movie_id)
JOIN movies USING (movie_id)
JOIN students ON student_id = reviewer_id
WHERE low_date < high_date
