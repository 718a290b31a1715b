-- Counts of the dirty rating rows by kind of check.
WITH flagged AS (
    SELECT r.*,
           NOT EXISTS (SELECT 1 FROM raters u WHERE u.user_id = r.user_id) AS unknown_user,
           NOT EXISTS (SELECT 1 FROM films f WHERE f.movie_id = r.movie_id) AS unknown_film
    FROM movie_ratings r
),
t AS (SELECT COUNT(*) AS n FROM movie_ratings)
SELECT 'total' AS "check", n AS "rows" FROM t
UNION ALL SELECT 'null_rating', COUNT(*) FROM flagged WHERE rating IS NULL
UNION ALL SELECT 'rating_out_of_range', COUNT(*) FROM flagged WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
UNION ALL SELECT 'null_rated_at', COUNT(*) FROM flagged WHERE rated_at IS NULL
UNION ALL SELECT 'unknown_user', COUNT(*) FROM flagged WHERE unknown_user
UNION ALL SELECT 'unknown_film', COUNT(*) FROM flagged WHERE unknown_film
UNION ALL SELECT 'repeated_row', (SELECT n FROM t) - COUNT(*)
          FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM movie_ratings)
UNION ALL SELECT 're_rated', (SELECT n FROM t) - COUNT(*)
          FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings)
