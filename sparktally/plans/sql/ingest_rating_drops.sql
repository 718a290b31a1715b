-- Rows a first delta load appends: the well-formed delivered lines.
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
)
SELECT file_name, line_no, user_id, movie_id, CAST(rating AS INTEGER) AS rating, rated_at
FROM checked WHERE reason IS NULL
