-- Titles carried by more than one film id.
SELECT title, COUNT(DISTINCT movie_id) AS ids, MIN(movie_id) AS smallest_id
FROM films GROUP BY title HAVING COUNT(DISTINCT movie_id) > 1
