-- Rating rows per film id in the raw ratings table.
SELECT movie_id, COUNT(*) AS "rows" FROM movie_ratings GROUP BY movie_id
