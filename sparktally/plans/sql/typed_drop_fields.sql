-- The four fields of each delivered line read as integers where possible.
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM rating_drops),
parts AS (SELECT file_name, line_no, string_split(regexp_replace(line, '^\x{FEFF}', ''), '::') AS f FROM lines)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(regexp_replace(f[1], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[1], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(regexp_replace(f[2], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[2], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS BIGINT) END AS movie_id,
       CASE WHEN regexp_full_match(regexp_replace(f[3], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[3], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS INTEGER) END AS rating,
       CASE WHEN regexp_full_match(regexp_replace(f[4], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[4], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS BIGINT) END AS rated_at
FROM parts
