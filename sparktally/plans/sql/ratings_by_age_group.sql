-- Mean rating per actively rated title and age bracket.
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
active AS (SELECT * FROM counted WHERE numRatings >= 100)
SELECT title,
       CAST(SUM(rating) FILTER (WHERE age = 1) AS DOUBLE) / COUNT(rating) FILTER (WHERE age = 1) AS age_1,
       CAST(SUM(rating) FILTER (WHERE age = 18) AS DOUBLE) / COUNT(rating) FILTER (WHERE age = 18) AS age_18,
       CAST(SUM(rating) FILTER (WHERE age = 25) AS DOUBLE) / COUNT(rating) FILTER (WHERE age = 25) AS age_25,
       CAST(SUM(rating) FILTER (WHERE age = 35) AS DOUBLE) / COUNT(rating) FILTER (WHERE age = 35) AS age_35,
       CAST(SUM(rating) FILTER (WHERE age = 45) AS DOUBLE) / COUNT(rating) FILTER (WHERE age = 45) AS age_45,
       CAST(SUM(rating) FILTER (WHERE age = 50) AS DOUBLE) / COUNT(rating) FILTER (WHERE age = 50) AS age_50,
       CAST(SUM(rating) FILTER (WHERE age = 56) AS DOUBLE) / COUNT(rating) FILTER (WHERE age = 56) AS age_56
FROM active GROUP BY title
