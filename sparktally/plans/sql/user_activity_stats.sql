-- Per-user rating count, films, mean, deviation and time span.
SELECT user_id, COUNT(rating) AS numRatings, COUNT(DISTINCT movie_id) AS films,
       CAST(SUM(rating) AS DOUBLE) / COUNT(rating) AS rating, sqrt(CAST(CAST(COUNT(rating) AS HUGEINT) * SUM(CAST(rating AS HUGEINT) * rating) - SUM(CAST(rating AS HUGEINT)) * SUM(CAST(rating AS HUGEINT)) AS DOUBLE) / CAST(CAST(COUNT(rating) AS HUGEINT) * COUNT(rating) AS DOUBLE)) AS devRating, MIN(rated_at) AS first_at, MAX(rated_at) AS last_at
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id
