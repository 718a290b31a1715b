"""The reusable operators on small tables made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparktally import operators as O
from sparktally.plans.wordcount import sorted_word_counts
from sparktally.sources import from_rows


@pytest.fixture(scope="module")
def sales(spark):
    return from_rows(spark, [("a", "x", 3, "p|q|"), ("a", "y", 5, ""), ("b", "x", None, "q"), ("b", "z", 7, None)],
                     "shop string, item string, n int, tags string")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_columns_and_rows(sales):
    doubled = O.derive_column(sales, "twice", F.col("n") * 2)
    assert [r.twice for r in O.filter_rows(doubled, F.col("n") >= 5).orderBy("n").collect()] == [10, 14]
    assert O.drop_columns(sales, "n", "tags").columns == ["shop", "item"]
    assert [r.n for r in O.first_rows(O.sort_rows(sales, [F.desc("n")]), 2).collect()] == [7, 5]


def test_lists_become_rows(sales):
    words = F.split("tags", r"\|")
    assert _rows(O.flat_map(sales.where("shop = 'a'"), words, "tag").select("item", "tag")) == [
        ("x", ""), ("x", "p"), ("x", "q"), ("y", "")]
    pairs = F.array(F.struct("item", "n"), F.struct(F.lit("-").alias("item"), F.lit(0).alias("n")))
    assert _rows(O.flat_map_to(sales.where("n = 7"), pairs, ["what", "many"])) == [("-", 0), ("z", 7)]
    assert _rows(O.flat_map_to(sales, F.array("n"), ["only"])) == [(3,), (5,), (7,), (None,)]
    assert _rows(O.explode_delimited(sales, "tags", "tag").select("item", "tag")) == [
        ("x", "p"), ("x", "q"), ("x", "q"), ("y", "")]


def test_unreadable_values_become_null_or_zero(spark):
    text = from_rows(spark, [("12", "1.5"), ("x", None)], "a string, b string")
    assert _rows(O.coerce_columns(text, {"a": "int", "b": "double"})) == [(12, 1.5), (None, None)]
    assert _rows(O.coerce_columns(text, {"a": "int", "b": "double"}, null_as_zero=True)) == [(0, 0.0), (12, 1.5)]


def test_groups(sales):
    assert _rows(O.attach_group_size(sales, "item", "size").select("shop", "item", "size")) == [
        ("a", "x", 2), ("a", "y", 1), ("b", "x", 2), ("b", "z", 1)]
    assert _rows(O.group_stats(sales, "shop", "n", ("count", "mean", "deviation"))) == [("a", 2, 4.0, 1.0), ("b", 1, 7.0, 0.0)]


def test_pivot_takes_one_value_for_each_label(sales):
    assert _rows(O.pivot_wide(sales, "shop", "item", "n", ["x", "y"])) == [("a", 3, 5), ("b", None, None)]
    again = sales.unionAll(sales.where("n is null"))
    with pytest.raises(PySparkException, match="occurs twice"):
        O.pivot_wide(again, "shop", "item", "n", ["x", "y"]).collect()
    assert _rows(O.pivot_wide(sales.unionAll(sales), "shop", "item", "n", ["x"], agg=F.sum)) == [("a", 6), ("b", None)]


def test_numbered_words_are_sorted_once(spark):
    lines = from_rows(spark, [(" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500)),)], "line string")
    counts = sorted_word_counts(lines)
    words = [r.word for r in counts.collect()]
    assert words == sorted(words) and [r.position for r in counts.collect()] == list(range(1, 501))
    assert "rangepartitioning" not in counts._jdf.queryExecution().toString()
