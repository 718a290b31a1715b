-- Neighbouring words that stand together far more often than by chance.
WITH tokens AS (
    SELECT book, line_offset, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word
    FROM (SELECT book, line_offset, flatten(list_transform(regexp_extract_all(lower(line), '\p{L}+'), lambda r: list_transform(range(0, CAST(ceil(length(r) / 255.0) AS BIGINT)), lambda k: substr(r, 1 + k * 255, 255)))) AS t FROM book_lines)
),
neighbours AS (
    SELECT word AS first_word, lead(word) OVER (PARTITION BY book ORDER BY line_offset, position) AS second_word FROM tokens
),
pairs AS (SELECT first_word, second_word, count(*) AS count FROM neighbours WHERE second_word IS NOT NULL GROUP BY ALL),
sums AS (
    SELECT first_word, second_word, count, count::DOUBLE AS k, sum(count) OVER ()::DOUBLE AS n,
           sum(count) OVER (PARTITION BY first_word)::DOUBLE AS r, sum(count) OVER (PARTITION BY second_word)::DOUBLE AS c
    FROM pairs
),
scored AS (
    SELECT *, 2 * (k * ln(k * n / (r * c))
                   + CASE WHEN r > k THEN (r - k) * ln((r - k) * n / (r * (n - c))) ELSE 0 END
                   + CASE WHEN c > k THEN (c - k) * ln((c - k) * n / ((n - r) * c)) ELSE 0 END
                   + CASE WHEN n - r - c + k > 0 THEN (n - r - c + k) * ln((n - r - c + k) * n / ((n - r) * (n - c)))
                          ELSE 0 END) AS score
    FROM sums WHERE count >= 5 AND k * n > r * c
)
SELECT first_word, second_word, count, score FROM scored WHERE round(score, 6) >= 10.83
