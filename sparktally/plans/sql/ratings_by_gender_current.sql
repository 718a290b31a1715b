-- The ratings-by-gender report over the current ratings.
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM rating_drops),
cleaned AS (
    SELECT file_name, line_no, line, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS text FROM lines
),
parts AS (
    SELECT *, string_split(text, '::') AS f FROM cleaned
),
typed AS (
    SELECT file_name, line_no, line, text, len(f) AS nf,
           CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id,
           CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS rating,
           CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS rated_at
    FROM parts
),
checked AS (
    SELECT *, CASE WHEN text = '' THEN 'empty'
                   WHEN nf <> 4 THEN 'field_count'
                   WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL
                        THEN 'not_integer'
                   WHEN rating < 1 OR rating > 5 THEN 'rating_range' END AS reason
    FROM typed
),
drops AS (
    SELECT user_id, movie_id, CAST(rating AS INTEGER) AS rating, rated_at, 'drop' AS source,
           file_name, line_no FROM checked WHERE reason IS NULL
),
snap AS (
    SELECT user_id, movie_id, rating, rated_at, 'snapshot' AS source,
           CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no
    FROM movie_ratings WHERE rating IS NOT NULL
),
cands AS (SELECT * FROM snap UNION ALL SELECT * FROM drops),
current AS (
    SELECT user_id, movie_id, rating, rated_at, source FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, movie_id
            ORDER BY (rated_at IS NOT NULL) DESC, COALESCE(rated_at, 0) DESC,
                     (source = 'drop') DESC, COALESCE(file_name, '') DESC,
                     COALESCE(line_no, -1) DESC, rating DESC) AS rn
        FROM cands
    ) WHERE rn = 1
),
joined AS (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
           u.gender, u.age, u.occupation, u.zip, f.title, f.genres
    FROM current r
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
SELECT title, M, F FROM by_gender
