-- Letter-run tokens of each line with their 1-based position.
SELECT book, line_offset, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT book, line_offset, flatten(list_transform(regexp_extract_all(lower(line), '\p{L}+'), lambda r: list_transform(range(0, CAST(ceil(length(r) / 255.0) AS BIGINT)), lambda k: substr(r, 1 + k * 255, 255)))) AS t FROM book_lines)
