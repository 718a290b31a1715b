-- Case-sensitive counts of the split pieces over all lines.
SELECT word, COUNT(*) AS count FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[,. \t\n\v\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(line, '[,. \t\n\v\f\r]+$', ''), '[,. \t\n\v\f\r]+') END) AS word FROM book_lines) GROUP BY word
