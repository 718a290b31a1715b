-- Each user's most rated genre, its count and its share.
WITH joined AS (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
           u.gender, u.age, u.occupation, u.zip, f.title, f.genres
    FROM movie_ratings r
    JOIN raters u ON r.user_id = u.user_id
    JOIN films f ON r.movie_id = f.movie_id
    WHERE r.rating IS NOT NULL
),
pieces AS (
    SELECT *, unnest(CASE WHEN genres = '' THEN ['']
                          WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre
    FROM joined WHERE genres IS NOT NULL
),
per_genre AS (
    SELECT user_id, genre, COUNT(*) AS n FROM pieces GROUP BY user_id, genre
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) AS rn,
           SUM(n) OVER (PARTITION BY user_id) AS total
    FROM per_genre
)
SELECT user_id, genre, n AS numRatings, n / total AS share FROM ranked WHERE rn = 1
