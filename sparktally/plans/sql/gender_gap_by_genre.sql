-- Mean rating per genre for M and F raters and the F - M gap.
WITH joined AS (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
           u.gender, u.age, u.occupation, u.zip, f.title, f.genres
    FROM movie_ratings r
    JOIN raters u ON r.user_id = u.user_id
    JOIN films f ON r.movie_id = f.movie_id
    WHERE r.rating IS NOT NULL
),
counted AS (
    SELECT *, COUNT(*) OVER (PARTITION BY movie_id) AS numRatings FROM joined
),
active AS (SELECT * FROM counted WHERE numRatings >= 100),
pieces AS (
    SELECT *, unnest(CASE WHEN genres = '' THEN ['']
                          WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre
    FROM active WHERE genres IS NOT NULL
)
SELECT genre, M, F, F - M AS diff FROM (
    SELECT genre, CAST(SUM(rating) FILTER (WHERE gender = 'M') AS DOUBLE) / COUNT(rating) FILTER (WHERE gender = 'M') AS M, CAST(SUM(rating) FILTER (WHERE gender = 'F') AS DOUBLE) / COUNT(rating) FILTER (WHERE gender = 'F') AS F
    FROM pieces GROUP BY genre
)
