-- The ten words of each book that are frequent in it and found in few other books.
WITH counts AS (SELECT book, word, COUNT(*) AS count FROM (
SELECT book, line_offset, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT book, line_offset, list_filter(regexp_extract_all(lower(line), '_*(?:[^\P{L}\p{Han}\p{Hiragana}](?:[^\P{L}\p{Han}\p{Hiragana}]|[\p{M}\x{00AD}\x{200C}\x{200D}])*(?:[:\x{00B7}\x{0387}\x{05F4}\x{2027}\x{FE13}\x{FE55}\x{FF1A}.\x{2018}\x{2019}\x{2024}\x{FE52}\x{FF07}\x{FF0E}''][^\P{L}\p{Han}\p{Hiragana}](?:[^\P{L}\p{Han}\p{Hiragana}]|[\p{M}\x{00AD}\x{200C}\x{200D}])*)*|\p{Nd}+(?:[,;\x{037E}\x{0589}\x{060C}\x{060D}\x{066C}\x{07F8}\x{2044}\x{FE10}\x{FE14}\x{FE50}\x{FE54}\x{FF0C}\x{FF1B}.\x{2018}\x{2019}\x{2024}\x{FE52}\x{FF07}\x{FF0E}'']\p{Nd}+)*)(?:(?:[^\P{L}\p{Han}\p{Hiragana}](?:[^\P{L}\p{Han}\p{Hiragana}]|[\p{M}\x{00AD}\x{200C}\x{200D}])*(?:[:\x{00B7}\x{0387}\x{05F4}\x{2027}\x{FE13}\x{FE55}\x{FF1A}.\x{2018}\x{2019}\x{2024}\x{FE52}\x{FF07}\x{FF0E}''][^\P{L}\p{Han}\p{Hiragana}](?:[^\P{L}\p{Han}\p{Hiragana}]|[\p{M}\x{00AD}\x{200C}\x{200D}])*)*|\p{Nd}+(?:[,;\x{037E}\x{0589}\x{060C}\x{060D}\x{066C}\x{07F8}\x{2044}\x{FE10}\x{FE14}\x{FE50}\x{FE54}\x{FF0C}\x{FF1B}.\x{2018}\x{2019}\x{2024}\x{FE52}\x{FF07}\x{FF0E}'']\p{Nd}+)*)|_)*|[\p{Han}\p{Hiragana}]'), lambda w: length(w) <= 255 AND NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], w)) AS t FROM book_lines)
) GROUP BY book, word),
scored AS (SELECT *, (1 + ln(count)) * ln((SELECT COUNT(DISTINCT book) FROM counts) / books_with) AS score
           FROM (SELECT *, COUNT(*) OVER (PARTITION BY word) AS books_with FROM counts))
SELECT book, CAST(rn AS INTEGER) AS rank, word, count, books_with, score FROM (
    SELECT *, row_number() OVER (PARTITION BY book ORDER BY round(score, 6) DESC, word) AS rn
    FROM scored WHERE round(score, 6) > 0)
WHERE rn <= 10
