-- The ten films with the most joined ratings, with their smallest title.
WITH joined AS (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
           u.gender, u.age, u.occupation, u.zip, f.title, f.genres
    FROM movie_ratings r
    JOIN raters u ON r.user_id = u.user_id
    JOIN films f ON r.movie_id = f.movie_id
    WHERE r.rating IS NOT NULL
),
counts AS (SELECT movie_id, COUNT(*) AS numRatings FROM joined GROUP BY movie_id),
best AS (
    SELECT *, row_number() OVER (ORDER BY numRatings DESC, movie_id) AS rn FROM counts
),
titles AS (SELECT movie_id, MIN(title) AS title FROM films GROUP BY movie_id)
SELECT CAST(rn AS INTEGER) AS rank, movie_id, title, numRatings
FROM best JOIN titles USING (movie_id) WHERE rn <= 10
