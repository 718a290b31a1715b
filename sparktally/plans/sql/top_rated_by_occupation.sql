-- The ten best-rated titles among the raters of each occupation.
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
groups AS (
    SELECT occupation, title, COUNT(*) AS numRatings, CAST(SUM(rating) AS DOUBLE) / COUNT(rating) AS rating
    FROM active WHERE occupation IS NOT NULL GROUP BY occupation, title
)
SELECT occupation, CAST(rn AS INTEGER) AS rank, title, numRatings, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY occupation ORDER BY rating DESC, title) AS rn FROM groups
) WHERE rn <= 10
