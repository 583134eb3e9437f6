WITH gone AS (
    SELECT movie_id FROM movies WHERE release_year < 1970
    EXCEPT
    SELECT movie_id FROM movies WHERE release_year >= 1970 OR release_year IS NULL
)
SELECT * FROM ratings ANTI JOIN gone USING (movie_id)
