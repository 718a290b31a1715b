-- Rating statistics by the release year ending the title.
WITH joined AS (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
           u.gender, u.age, u.occupation, u.zip, f.title, f.genres
    FROM movie_ratings r
    JOIN raters u ON r.user_id = u.user_id
    JOIN films f ON r.movie_id = f.movie_id
    WHERE r.rating IS NOT NULL
),
dated AS (
    SELECT CAST(NULLIF(regexp_extract(regexp_replace(title, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'),
                                      '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS year,
           movie_id, rating
    FROM joined
)
SELECT year, COUNT(rating) AS numRatings, COUNT(DISTINCT movie_id) AS films,
       CAST(SUM(rating) AS DOUBLE) / COUNT(rating) AS rating, sqrt(CAST(CAST(COUNT(rating) AS HUGEINT) * SUM(CAST(rating AS HUGEINT) * rating) - SUM(CAST(rating AS HUGEINT)) * SUM(CAST(rating AS HUGEINT)) AS DOUBLE) / CAST(CAST(COUNT(rating) AS HUGEINT) * COUNT(rating) AS DOUBLE)) AS devRating
FROM dated GROUP BY year
