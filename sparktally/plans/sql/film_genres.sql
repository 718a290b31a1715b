-- One row per piece of each film listing's genre list.
WITH pieces AS (
    SELECT *, unnest(CASE WHEN genres = '' THEN ['']
                          WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre
    FROM films WHERE genres IS NOT NULL
)
SELECT movie_id, title, genre FROM pieces
