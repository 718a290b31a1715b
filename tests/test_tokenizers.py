"""Tokenizers and word counts on small inputs built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparktally.functions.text import letter_tokens, split_pieces, standard_tokens
from sparktally.plans import wordcount as W


def _tokens(spark, expr, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    return [r[0] for r in df.select(expr(F.col("line"))).collect()]


LETTER_CASES = [
    ("The king's 500 men", ["the", "king", "s", "men"]),
    ("night-shift", ["night", "shift"]),
    ("U.S.A. 3.14 1,000", ["u", "s", "a"]),
    ("foo_bar R2D2", ["foo", "bar", "r", "d"]),
    ("bob@example.com", ["bob", "example", "com"]),
    ("Straße ÉTÉ", ["straße", "été"]),
    ("İSTANBUL ΟΔΟΣ", ["istanbul", "οδοσ"]),
    ("row by row", ["row", "by", "row"]),
    ("", []),
    ("漢字 and 😀 emoji", ["漢字", "and", "emoji"]),
]

STANDARD_CASES = [
    ("The king's 500 men", ["king's", "500", "men"]),
    ("night-shift", ["night", "shift"]),
    ("U.S.A. 3.14 1,000", ["u.s.a", "3.14", "1,000"]),
    ("foo_bar R2D2", ["foo_bar", "r2d2"]),
    ("bob@example.com", ["bob", "example.com"]),
    ("Straße ÉTÉ", ["straße", "été"]),
    ("İSTANBUL ΟΔΟΣ", ["istanbul", "οδοσ"]),
    ("row by row", ["row", "row"]),
    ("", []),
    ("漢字 rocks", ["漢", "字", "rocks"]),
    ("it’s THE end.", ["it’s", "end"]),
]

SPLIT_CASES = [
    ("Rows, rows.", ["Rows", "rows"]),
    (" a", ["", "a"]),
    ("a,,b\n", ["a", "b"]),
    (",.", []),
    ("", [""]),
    ("a b", ["a b"]),
]


@pytest.mark.parametrize("text,expected", LETTER_CASES)
def test_letter_tokens(spark, text, expected):
    assert _tokens(spark, letter_tokens, [text]) == [expected]


@pytest.mark.parametrize("text,expected", STANDARD_CASES)
def test_standard_tokens(spark, text, expected):
    assert _tokens(spark, standard_tokens, [text]) == [expected]


@pytest.mark.parametrize("text,expected", SPLIT_CASES)
def test_split_pieces(spark, text, expected):
    assert _tokens(spark, split_pieces, [text]) == [expected]


def test_long_letter_run_is_cut_in_pieces_of_255(spark):
    run = "a" * 300
    assert [len(t) for t in _tokens(spark, letter_tokens, [run])[0]] == [255, 45]
    assert _tokens(spark, standard_tokens, [run]) == [[]]


def test_very_long_alphanumeric_run_does_not_overflow_the_matcher(spark):
    run = "ab1" * 15000
    assert _tokens(spark, standard_tokens, [run]) == [[]]


def test_null_text_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,), ("x y",)], "line string")
    assert sorted(r.word for r in W.letter_tokens(df).collect()) == ["x", "y"]


def test_word_count_golden(spark):
    lines = ["The quick fox – the QUICK dog.", "Dog-days of 2024 are here", "   ", ""]
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    got = {r.word: r["count"] for r in W.word_count(df).collect()}
    assert got == {"the": 2, "quick": 2, "fox": 1, "dog": 2, "days": 1, "of": 1,
                   "are": 1, "here": 1}
    assert sum(got.values()) == 11


def test_stop_count_is_not_letters_minus_stop_words(spark):
    df = spark.createDataFrame([("The king's 500 men were at sea",)], "line string")
    stop = {r.word: r["count"] for r in W.word_count_stop(df).collect()}
    assert stop == {"king's": 1, "500": 1, "men": 1, "were": 1, "sea": 1}


def test_split_count_is_case_sensitive(spark):
    # A made-up sentence with two spellings of one word.
    text = "Wir gehen, gehen Gehen wir. Wir"
    df = spark.createDataFrame([(text,)], "line string")
    got = {r.word: r["count"] for r in W.word_count_split(df).collect()}
    assert got == {"Wir": 2, "gehen": 2, "Gehen": 1, "wir": 1}


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "line string")
    assert W.word_count(df).count() == 0
    assert W.sorted_word_counts(df).count() == 0


def test_sorted_positions_are_gapless_in_code_point_order(spark):
    words = ["zeta", "Alpha", "alpha", "ärger", "beta", "Zoo", "b"] * 3
    df = spark.createDataFrame([(w,) for w in words], "line string").repartition(3)
    rows = W.sorted_word_counts(df).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [r.word for r in rows] == sorted({w.lower() for w in words})


def test_counts_do_not_depend_on_partitioning(spark):
    lines = [f"word{i % 7} text {'x' * (i % 3)}" for i in range(200)]
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    one = {tuple(r) for r in W.word_count(df.coalesce(1)).collect()}
    many = {tuple(r) for r in W.word_count(df.repartition(7)).collect()}
    assert one == many


def test_merged_partials_equal_the_whole_count(spark):
    lines = [("b1", "one two two"), ("b2", "two three"), ("b3", "three three one")]
    df = spark.createDataFrame(lines, "book string, line string")
    partials = W.word_counts_per_book(df).select("word", "count")
    bad = spark.createDataFrame([(None, 5), ("one", None)], "word string, count bigint")
    merged = {tuple(r) for r in W.merge_word_count_partials(partials.unionByName(bad)).collect()}
    assert merged == {tuple(r) for r in W.word_count(df).collect()}


def test_word_count_sorted_orders_letter_or_standard_counts(spark):
    # Made-up lines; "the" is a stop word, "500" only a standard token.
    df = spark.createDataFrame([("The cat and the dog, 500 dogs",)], "line string").repartition(2)
    letters = [tuple(r) for r in W.word_count_sorted(df).collect()]
    assert letters == [("and", 1), ("cat", 1), ("dog", 1), ("dogs", 1), ("the", 2)]
    standard = [tuple(r) for r in W.word_count_sorted(df, stop=True).collect()]
    assert standard == [("500", 1), ("cat", 1), ("dog", 1), ("dogs", 1)]
