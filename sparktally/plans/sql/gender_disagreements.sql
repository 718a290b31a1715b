-- Titles by signed female-minus-male mean, missing sides as 0.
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
by_gender AS (
    SELECT title, CAST(SUM(rating) FILTER (WHERE gender = 'M') AS DOUBLE) / COUNT(rating) FILTER (WHERE gender = 'M') AS M, CAST(SUM(rating) FILTER (WHERE gender = 'F') AS DOUBLE) / COUNT(rating) FILTER (WHERE gender = 'F') AS F
    FROM active GROUP BY title
)
SELECT title, M, F, COALESCE(F, 0.0) - COALESCE(M, 0.0) AS diff FROM by_gender
ORDER BY diff, title
