-- Pairs of genres listed together: film listings and their ratings.
WITH listed AS (
    SELECT row_number() OVER () AS rid, movie_id, genres FROM films WHERE genres IS NOT NULL
),
split AS (
    SELECT rid, movie_id, unnest(CASE WHEN genres = '' THEN ['']
                                      WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
                                      ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre
    FROM listed
),
genres AS (SELECT DISTINCT rid, movie_id, genre FROM split WHERE genre <> ''),
pairs AS (
    SELECT a.movie_id, a.genre AS genre_a, b.genre AS genre_b
    FROM genres a JOIN genres b ON a.rid = b.rid AND a.genre < b.genre
),
per_film AS (
    SELECT movie_id, COUNT(*) AS n FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
)
SELECT genre_a, genre_b, COUNT(*) AS films, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS numRatings
FROM pairs LEFT JOIN per_film USING (movie_id)
GROUP BY genre_a, genre_b
