-- Count, mean and population deviation per genre piece and title.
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
),
stats AS (
    SELECT genre, title, COUNT(rating) AS numRatings, CAST(SUM(rating) AS DOUBLE) / COUNT(rating) AS rating, sqrt(CAST(CAST(COUNT(rating) AS HUGEINT) * SUM(CAST(rating AS HUGEINT) * rating) - SUM(CAST(rating AS HUGEINT)) * SUM(CAST(rating AS HUGEINT)) AS DOUBLE) / CAST(CAST(COUNT(rating) AS HUGEINT) * COUNT(rating) AS DOUBLE)) AS devRating
    FROM pieces GROUP BY genre, title
)
SELECT * FROM stats
