-- Where four phrases occur, also across line breaks.
WITH tokens AS (
    SELECT book, line_offset, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word
    FROM (SELECT book, line_offset, flatten(list_transform(regexp_extract_all(lower(line), '\p{L}+'), lambda r: list_transform(range(0, CAST(ceil(length(r) / 255.0) AS BIGINT)), lambda k: substr(r, 1 + k * 255, 255)))) AS t FROM book_lines)
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY book ORDER BY line_offset, position) AS place FROM tokens),
asked AS (
    SELECT phrase, regexp_extract_all(lower(phrase), '\p{L}+') AS words
    FROM (SELECT unnest(['open shelf archive', 'it was the', 'Night-Shift', 'this text archive notice']) AS phrase)
),
hits AS (
    SELECT phrase, len(words) AS n, book, place - i AS start, i, line_offset, position
    FROM (SELECT phrase, words, unnest(range(0, len(words))) AS i FROM asked) a JOIN numbered w ON w.word = a.words[i + 1]
)
SELECT phrase, book, max(line_offset) FILTER (i = 0) AS line_offset, max(position) FILTER (i = 0) AS position
FROM hits GROUP BY phrase, n, book, start HAVING count(*) = n
