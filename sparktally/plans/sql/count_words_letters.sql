-- Letter-token counts over all lines.
SELECT word, COUNT(*) AS count FROM (SELECT unnest(flatten(list_transform(regexp_extract_all(lower(line), '\p{L}+'), lambda r: list_transform(range(0, CAST(ceil(length(r) / 255.0) AS BIGINT)), lambda k: substr(r, 1 + k * 255, 255))))) AS word FROM book_lines) GROUP BY word
