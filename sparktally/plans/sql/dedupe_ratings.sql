-- The distinct rows of the ratings table.
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM movie_ratings
