-- Each user's ratings in sessions: a new one starts after more than half an hour without a rating.
WITH marked AS (
    SELECT *, coalesce(rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > 1800, true) AS starts
    FROM movie_ratings WHERE rated_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY rated_at ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS ratings,
       count(DISTINCT movie_id) AS films
FROM numbered GROUP BY user_id, session
