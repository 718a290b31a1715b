-- The ten most frequent letter tokens of each book.
SELECT book, CAST(rn AS INTEGER) AS rank, word, count FROM (
    SELECT *, row_number() OVER (PARTITION BY book ORDER BY count DESC, word) AS rn FROM (SELECT book, word, COUNT(*) AS count FROM (SELECT book, unnest(flatten(list_transform(regexp_extract_all(lower(line), '\p{L}+'), lambda r: list_transform(range(0, CAST(ceil(length(r) / 255.0) AS BIGINT)), lambda k: substr(r, 1 + k * 255, 255))))) AS word FROM book_lines) GROUP BY book, word)
) WHERE rn <= 10
