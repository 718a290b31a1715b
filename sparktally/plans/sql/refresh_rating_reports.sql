-- Report rows found only before or only after all delivered ratings are merged.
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
states AS (
    SELECT 'left' AS state, * FROM cands WHERE source = 'snapshot'
    UNION ALL SELECT 'entered', * FROM cands
),
current AS (
    SELECT state, user_id, movie_id, rating FROM (SELECT *, row_number() OVER (
        PARTITION BY state, user_id, movie_id
        ORDER BY (rated_at IS NOT NULL) DESC, COALESCE(rated_at, 0) DESC,
                     (source = 'drop') DESC, COALESCE(file_name, '') DESC,
                     COALESCE(line_no, -1) DESC, rating DESC) AS rn FROM states) WHERE rn = 1
),
active AS (
    SELECT state, rating, gender, title, genres
    FROM current JOIN raters USING (user_id) JOIN films USING (movie_id)
    QUALIFY COUNT(*) OVER (PARTITION BY state, movie_id) >= 100
),
by_gender AS (
    SELECT state, title, avg(rating) FILTER (gender = 'F') AS f FROM active GROUP BY ALL
),
pieces AS (
    SELECT *, unnest(CASE WHEN genres = '' THEN ['']
                          WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre
    FROM active WHERE genres IS NOT NULL
),
stats AS (
    SELECT state, genre, title, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS mean,
           sqrt(CAST(COUNT(*) * SUM(rating * rating) - SUM(rating) * SUM(rating) AS DOUBLE)
                / CAST(COUNT(*) * COUNT(*) AS DOUBLE)) AS dev
    FROM pieces GROUP BY ALL
),
reports AS (
    SELECT state, unnest(['ratingsByGender', 'genderDisagreements']) AS report, NULL AS genre, title FROM by_gender
    UNION ALL
    SELECT state, 'topFemale', NULL, title FROM by_gender
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY COALESCE(f, 0) DESC, title) <= 10
    UNION ALL
    SELECT state, 'topRatedByGenre', genre, title FROM stats
    QUALIFY row_number() OVER (PARTITION BY state, genre ORDER BY mean DESC, title) <= 10
    UNION ALL
    SELECT state, 'mostDiverseByGenre', genre, title FROM stats
    QUALIFY row_number() OVER (PARTITION BY state, genre ORDER BY dev DESC, title) <= 5
)
SELECT report, genre, title, min(state) AS change FROM reports GROUP BY report, genre, title HAVING COUNT(*) = 1
