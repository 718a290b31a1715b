-- Ratings and mean rating per UTC calendar month and genre.
WITH joined AS (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
           u.gender, u.age, u.occupation, u.zip, f.title, f.genres
    FROM movie_ratings r
    JOIN raters u ON r.user_id = u.user_id
    JOIN films f ON r.movie_id = f.movie_id
    WHERE r.rating IS NOT NULL
),
dated AS (
    SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER)) AS DATE)
           AS month, genres, rating
    FROM joined WHERE rated_at IS NOT NULL
),
pieces AS (
    SELECT *, unnest(CASE WHEN genres = '' THEN ['']
                          WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre
    FROM dated WHERE genres IS NOT NULL
)
SELECT month, genre, COUNT(*) AS numRatings, CAST(SUM(rating) AS DOUBLE) / COUNT(rating) AS rating FROM pieces GROUP BY month, genre
