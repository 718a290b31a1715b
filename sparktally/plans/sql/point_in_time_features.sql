-- Every rating with the number and mean of all earlier ratings of its film and by its user.
WITH valid AS (
    SELECT DISTINCT user_id, movie_id, rating, rated_at FROM movie_ratings
    WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL
)
SELECT user_id, movie_id, rating, rated_at, count(*) OVER film AS film_ratings, avg(rating) OVER film AS film_mean,
       count(*) OVER person AS user_ratings, avg(rating) OVER person AS user_mean
FROM valid
WINDOW film AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       person AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
