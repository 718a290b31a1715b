-- Pieces of each line between comma, full stop and white-space runs.
SELECT book, line_offset, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT book, line_offset, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[,. \t\n\v\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(line, '[,. \t\n\v\f\r]+$', ''), '[,. \t\n\v\f\r]+') END AS t FROM book_lines)
