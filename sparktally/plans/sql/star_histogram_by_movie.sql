-- Ratings per star value 1 to 5 for every film.
SELECT movie_id,
       COUNT(*) FILTER (WHERE rating = 1) AS stars_1,
       COUNT(*) FILTER (WHERE rating = 2) AS stars_2,
       COUNT(*) FILTER (WHERE rating = 3) AS stars_3,
       COUNT(*) FILTER (WHERE rating = 4) AS stars_4,
       COUNT(*) FILTER (WHERE rating = 5) AS stars_5
FROM movie_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id
