SELECT reviewer_id, movie_id, name, title,
       earlier.rating_date AS earlier_date, earlier.stars AS earlier_stars,
       later.rating_date AS later_date, later.stars AS later_stars
FROM ratings earlier
JOIN ratings later USING (reviewer_id, movie_id)
JOIN movies USING (movie_id)
JOIN students ON student_id = reviewer_id
WHERE later_date > earlier_date AND later_stars > earlier_stars
