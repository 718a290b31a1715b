-- Final per-UTC-day rating counts and means of the streamed ratings.
SELECT make_timestamp(CAST(floor(rated_at / 86400) AS BIGINT) * CAST(86400000000 AS BIGINT)) AS day_start,
       COUNT(*) AS numRatings, CAST(SUM(rating) AS DOUBLE) / COUNT(rating) AS rating
FROM movie_ratings WHERE rated_at IS NOT NULL GROUP BY 1
