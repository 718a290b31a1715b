-- Count, mean and population deviation of each film's scores.
SELECT movie_id, COUNT(rating) AS numRatings, CAST(SUM(rating) AS DOUBLE) / COUNT(rating) AS rating, sqrt(CAST(CAST(COUNT(rating) AS HUGEINT) * SUM(CAST(rating AS HUGEINT) * rating) - SUM(CAST(rating AS HUGEINT)) * SUM(CAST(rating AS HUGEINT)) AS DOUBLE) / CAST(CAST(COUNT(rating) AS HUGEINT) * COUNT(rating) AS DOUBLE)) AS devRating
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
