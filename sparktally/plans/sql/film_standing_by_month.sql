-- Every film by the ratings that were current when each month ended.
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
kept AS (
    SELECT * FROM cands QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id, rated_at
        ORDER BY (source = 'drop') DESC, COALESCE(file_name, '') DESC, COALESCE(line_no, -1) DESC, rating DESC) = 1
),
history AS (
    SELECT user_id, movie_id, rating, source, rated_at AS valid_from,
           lead(rated_at) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at NULLS FIRST) AS valid_to
    FROM kept
),
months AS (
    SELECT strftime(m, '%Y-%m') AS month, epoch(m + INTERVAL 1 MONTH)::BIGINT - 1 AS last_second
    FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2025-03-01', INTERVAL 1 MONTH) AS t(m)
)
SELECT month, movie_id, count(DISTINCT user_id) AS raters, avg(rating) AS rating
FROM history JOIN months ON (valid_from IS NULL OR valid_from <= last_second)
                        AND (valid_to IS NULL OR valid_to > last_second)
GROUP BY month, movie_id
