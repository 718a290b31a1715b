-- Rating rows whose user or film is unknown, flagged per lookup.
SELECT * FROM (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
           NOT EXISTS (SELECT 1 FROM raters u WHERE u.user_id = r.user_id) AS unknown_user,
           NOT EXISTS (SELECT 1 FROM films f WHERE f.movie_id = r.movie_id) AS unknown_film
    FROM movie_ratings r
) WHERE unknown_user OR unknown_film
