-- Ratings, distinct raters, distinct films and mean rating per genre.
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
)
SELECT genre, COUNT(*) AS numRatings, COUNT(DISTINCT user_id) AS raters,
       COUNT(DISTINCT movie_id) AS films, CAST(SUM(rating) AS DOUBLE) / COUNT(rating) AS rating
FROM pieces GROUP BY genre
