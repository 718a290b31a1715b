"""File-to-file word-count jobs: an empty file and a small golden text.

The text below is made up for the tests.
"""

from __future__ import annotations

import glob
import os

from sparktally.plans import wordcount as W

GOLDEN_TEXT = ("Rivers carry water – and silt – to the sea.\n"
               "Our well-known river is the longest of 300 rivers;\n"
               "\n"
               "the SEA takes it all.\n")
# Letter tokens, lower-cased: the dash and the number vanish, the
# hyphenated word splits in two, stop words stay (22 tokens, 18 words).
GOLDEN_COUNTS = {"all": 1, "and": 1, "carry": 1, "is": 1, "it": 1, "known": 1, "longest": 1,
                 "of": 1, "our": 1, "river": 1, "rivers": 2, "sea": 2, "silt": 1, "takes": 1,
                 "the": 3, "to": 1, "water": 1, "well": 1}


def _written_lines(folder: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            lines += handle.read().splitlines()
    return lines


def test_empty_input_gives_an_empty_output(spark, scratch):
    source = os.path.join(scratch, "empty.txt")
    open(source, "w", encoding="utf-8").close()
    out = os.path.join(scratch, "counts")
    assert W.count_words_job(spark, source, out).count() == 0
    assert _written_lines(out) == []


def test_golden_text_gives_tab_separated_pairs(spark, scratch):
    source = os.path.join(scratch, "text.txt")
    with open(source, "w", encoding="utf-8") as handle:
        handle.write(GOLDEN_TEXT)
    out = os.path.join(scratch, "counts")
    W.count_words_job(spark, source, out)
    written = _written_lines(out)
    assert len(written) == len(GOLDEN_COUNTS)
    pairs = dict(line.split("\t") for line in written)
    assert {w: int(c) for w, c in pairs.items()} == GOLDEN_COUNTS
    assert sum(GOLDEN_COUNTS.values()) == 22


def test_sorted_listing_of_the_golden_text(spark, scratch):
    source = os.path.join(scratch, "text.txt")
    with open(source, "w", encoding="utf-8") as handle:
        handle.write(GOLDEN_TEXT)
    lines = spark.read.text(source).withColumnRenamed("value", "line")
    rows = [tuple(r) for r in W.word_count_sorted(lines).collect()]
    assert rows == sorted(GOLDEN_COUNTS.items())
