-- The ratings file read back equals the ratings table.
SELECT user_id, movie_id, rating, rated_at FROM movie_ratings
