"""Large tables are dealt to more tasks, and nothing multiplied is sent between them.  All rows are made up."""

from __future__ import annotations

import numpy as np

from sparktally.llm import hard_negatives
from sparktally.operators import relational
from sparktally.plans import  sessions
from sparktally.sources import delimited

SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at bigint"


def _ratings(spark, users=40, films=15):
    return spark.createDataFrame([(u, f, (u * f) % 5 + 1, 4000 * (f // 3) + f) for u in range(users) for f in range(films)],
                                 SCHEMA)


def test_searches_send_no_query_once_per_tree(spark, capsys):
    vectors = spark.createDataFrame([(i, i % 3, [float(x) for x in np.random.default_rng(i).integers(-9, 9, 4)])
                                     for i in range(300)], "vec_id long, label long, embedding array<double>")
    packed = hard_negatives._packed(vectors, vectors.vec_id % 10 == 0, "vec_id", "label", "embedding", 50)
    trees, _ = hard_negatives._trees(packed, 50)
    window = "array(named_struct('key', 0L, 'low', double('-inf'), 'high', double('inf'))) AS windows"
    found = hard_negatives._search(packed.where("query").selectExpr("id", "label", "vector", window), trees, True, 5)
    found.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert found.select("id").distinct().count() == 30


def test_positions_of_a_large_table_are_made_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 50)
    numbered = relational.with_global_position(_ratings(spark), ["movie_id", "user_id"])
    assert numbered.rdd.getNumPartitions() == 12
    assert [r.position for r in numbered.orderBy("movie_id", "user_id").collect()] == list(range(1, 601))


def test_sessions_of_a_large_table_are_made_in_more_tasks(spark, monkeypatch):
    usual = sorted(sessions.rating_sessions(_ratings(spark)).collect())
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 50)
    found = sessions.rating_sessions(_ratings(spark))
    assert found.rdd.getNumPartitions() == 12
    assert sorted(found.collect()) == usual and len(usual) == 200


def test_plain_lines_are_known_by_one_match(spark, scratch):
    lines = ["1::2::3::4", "-1::::5::\r", "7::8::2147483647::9"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/lines")
    schema = delimited._as_struct(delimited.RATINGS_FILE_SCHEMA)
    plain = spark.createDataFrame([(line,) for line in lines], "value string").where(
        f"value RLIKE r'{delimited._plain_line(schema, '::')}'")
    assert [r.value for r in plain.collect()] == lines[:2]
    assert delimited.read_delimited(spark, f"{scratch}/lines", schema).collect() == [
        (1, 2, 3, 4), (-1, None, 5, None), (7, 8, 2147483647, 9)]
