-- Standard-token counts over all lines, stop words removed.
SELECT word, COUNT(*) AS count FROM (SELECT unnest(list_filter(regexp_extract_all(lower(line), '_*(?:[^\P{L}\p{Han}\p{Hiragana}](?:[^\P{L}\p{Han}\p{Hiragana}]|[\p{M}\x{00AD}\x{200C}\x{200D}])*(?:[:\x{00B7}\x{0387}\x{05F4}\x{2027}\x{FE13}\x{FE55}\x{FF1A}.\x{2018}\x{2019}\x{2024}\x{FE52}\x{FF07}\x{FF0E}''][^\P{L}\p{Han}\p{Hiragana}](?:[^\P{L}\p{Han}\p{Hiragana}]|[\p{M}\x{00AD}\x{200C}\x{200D}])*)*|\p{Nd}+(?:[,;\x{037E}\x{0589}\x{060C}\x{060D}\x{066C}\x{07F8}\x{2044}\x{FE10}\x{FE14}\x{FE50}\x{FE54}\x{FF0C}\x{FF1B}.\x{2018}\x{2019}\x{2024}\x{FE52}\x{FF07}\x{FF0E}'']\p{Nd}+)*)(?:(?:[^\P{L}\p{Han}\p{Hiragana}](?:[^\P{L}\p{Han}\p{Hiragana}]|[\p{M}\x{00AD}\x{200C}\x{200D}])*(?:[:\x{00B7}\x{0387}\x{05F4}\x{2027}\x{FE13}\x{FE55}\x{FF1A}.\x{2018}\x{2019}\x{2024}\x{FE52}\x{FF07}\x{FF0E}''][^\P{L}\p{Han}\p{Hiragana}](?:[^\P{L}\p{Han}\p{Hiragana}]|[\p{M}\x{00AD}\x{200C}\x{200D}])*)*|\p{Nd}+(?:[,;\x{037E}\x{0589}\x{060C}\x{060D}\x{066C}\x{07F8}\x{2044}\x{FE10}\x{FE14}\x{FE50}\x{FE54}\x{FF0C}\x{FF1B}.\x{2018}\x{2019}\x{2024}\x{FE52}\x{FF07}\x{FF0E}'']\p{Nd}+)*)|_)*|[\p{Han}\p{Hiragana}]'), lambda w: length(w) <= 255 AND NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], w))) AS word FROM book_lines) GROUP BY word
