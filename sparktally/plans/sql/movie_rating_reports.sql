-- Data rows of each of the five reports written from the '::' files,
-- where an empty text field reads back as null.
WITH joined AS (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
           u.gender, u.age, u.occupation, u.zip, f.title, f.genres
    FROM movie_ratings r
    JOIN (SELECT user_id, NULLIF(gender, '') AS gender, age, occupation,
                 NULLIF(zip, '') AS zip FROM raters) u ON r.user_id = u.user_id
    JOIN (SELECT movie_id, NULLIF(title, '') AS title, NULLIF(genres, '') AS genres
                 FROM films) f ON r.movie_id = f.movie_id
    WHERE r.rating IS NOT NULL
),
counted AS (
    SELECT *, COUNT(*) OVER (PARTITION BY movie_id) AS numRatings FROM joined
),
active AS (SELECT * FROM counted WHERE numRatings >= 100),
by_gender AS (
    SELECT title, CAST(SUM(rating) FILTER (WHERE gender = 'M') AS DOUBLE) / COUNT(rating) FILTER (WHERE gender = 'M') AS M, CAST(SUM(rating) FILTER (WHERE gender = 'F') AS DOUBLE) / COUNT(rating) FILTER (WHERE gender = 'F') AS F
    FROM active GROUP BY title
),
pieces AS (
    SELECT *, unnest(CASE WHEN genres = '' THEN ['']
                          WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre
    FROM active WHERE genres IS NOT NULL
),
stats AS (
    SELECT genre, title, COUNT(rating) AS numRatings, CAST(SUM(rating) AS DOUBLE) / COUNT(rating) AS rating, sqrt(CAST(CAST(COUNT(rating) AS HUGEINT) * SUM(CAST(rating AS HUGEINT) * rating) - SUM(CAST(rating AS HUGEINT)) * SUM(CAST(rating AS HUGEINT)) AS DOUBLE) / CAST(CAST(COUNT(rating) AS HUGEINT) * COUNT(rating) AS DOUBLE)) AS devRating
    FROM pieces GROUP BY genre, title
)
SELECT 'ratingsByGender' AS report, COUNT(*) AS "rows" FROM by_gender
UNION ALL SELECT 'topFemale', LEAST(COUNT(*), 10) FROM by_gender
UNION ALL SELECT 'genderDisagreements', COUNT(*) FROM by_gender
UNION ALL SELECT 'topRatedByGenre', SUM(LEAST(n, 10)) FROM (SELECT genre, COUNT(*) AS n FROM stats GROUP BY genre)
UNION ALL SELECT 'mostDiverseByGenre', SUM(LEAST(n, 5)) FROM (SELECT genre, COUNT(*) AS n FROM stats GROUP BY genre)
