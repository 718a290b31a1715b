-- Final per-film count and mean of the streamed ratings.
SELECT movie_id, COUNT(rating) AS numRatings, CAST(SUM(rating) AS DOUBLE) / COUNT(rating) AS rating
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
