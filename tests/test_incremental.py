"""Incremental word counts and streaming jobs, with stops and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sparktally.plans import wordcount as W
from sparktally.plans.wordstore import WordCountStore
from sparktally.streaming import drops as SD
from sparktally.streaming import ratings as SR
from sparktally.streaming import wordcount as SW


def _counts(df):
    return {r.word: r["count"] for r in df.collect()}


def test_word_count_store_merges_each_batch_once(spark, scratch):
    old = spark.createDataFrame([("a", 0, "one two two"), ("a", 12, "three")], "book string, line_offset bigint, line string")
    new = spark.createDataFrame([("b", 0, "two four")], "book string, line_offset bigint, line string")
    store = WordCountStore(spark, os.path.join(scratch, "store"))
    assert store.merge_lines(old, "base")
    assert store.merge_lines(new, "b1")
    assert not store.merge_lines(new, "b1")
    assert _counts(store.read()) == _counts(W.word_count(old.unionByName(new)))
    assert {r.batch for r in store.batches().collect()} == {"base", "b1"}


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_streaming_word_count_survives_restart(spark, scratch):
    schema = "book string, line_offset bigint, line string"
    src, ck, out = (os.path.join(scratch, x) for x in ("src", "ck", "out"))
    _land(spark, [("a", 0, "red fish blue fish")], schema, src)
    SW.start_word_count_stream(spark, src, ck, out).awaitTermination()
    assert _counts(SW.read_word_count_result(spark, out)) == {"red": 1, "fish": 2, "blue": 1}
    _land(spark, [("b", 0, "one fish"), ("b", 9, "Red")], schema, src)
    SW.start_word_count_stream(spark, src, ck, out).awaitTermination()
    SW.start_word_count_stream(spark, src, ck, out).awaitTermination()
    assert _counts(SW.read_word_count_result(spark, out)) == {
        "red": 2, "fish": 3, "blue": 1, "one": 1}


def test_streaming_rating_aggregates(spark, scratch):
    schema = "user_id bigint, movie_id bigint, rating int, rated_at bigint"
    day = 86400
    src = os.path.join(scratch, "src")
    _land(spark, [(1, 1, 5, 10 * day), (2, 1, None, 10 * day + 5), (3, 2, 2, 11 * day)], schema, src)
    q1 = lambda: SR.start_ratings_per_movie_stream(spark, src, scratch + "/ck1", scratch + "/o1")
    q2 = lambda: SR.start_daily_counts_stream(spark, src, scratch + "/ck2", scratch + "/o2")
    q1().awaitTermination()
    q2().awaitTermination()
    # A row 20 days late still counts in its own day; one with no time is skipped.
    _land(spark, [(4, 1, 3, 40 * day), (5, 2, 4, 20 * day), (6, 2, 1, None)], schema, src)
    q1().awaitTermination()
    q2().awaitTermination()
    per_movie = {r.movie_id: (r.numRatings, r.rating)
                 for r in SR.read_ratings_per_movie(spark, scratch + "/o1").collect()}
    assert per_movie == {1: (2, 4.0), 2: (3, 7 / 3)}
    daily = {r.day_start.date().toordinal() - 719163: (r.numRatings, r.rating)
             for r in SR.read_daily_counts(spark, scratch + "/o2").collect()}
    assert daily == {10: (2, 5.0), 11: (1, 2.0), 20: (1, 4.0), 40: (1, 3.0)}


def test_hourly_windows_are_emitted_once(spark, scratch):
    schema = "user_id bigint, movie_id bigint, rating int, rated_at bigint"
    src = os.path.join(scratch, "src")
    hour = 3600
    start = lambda: SR.start_hourly_counts_stream(spark, src, scratch + "/ck", scratch + "/o",
                                                  watermark="1 hour")
    batches = [
        [(1, 1, 5, 0), (2, 1, 4, 10), (3, 1, 3, hour + 5)],
        # The first hour is still open: a row at 20 s counts.
        [(4, 1, 5, 5 * hour), (5, 1, 5, 20)],
        # The first hour has been emitted: a row at 30 s is discarded.
        [(6, 1, 5, 9 * hour), (7, 1, 5, 30)],
        [(8, 1, 5, 20 * hour)],
    ]
    for rows in batches:
        _land(spark, rows, schema, src)
        start().awaitTermination()
    got = SR.read_hourly_counts(spark, scratch + "/o").orderBy("window_start").collect()
    windows = [(int(r.window_start.timestamp()) // hour, r.numRatings) for r in got]
    assert windows == [(0, 3), (1, 1), (5, 1), (9, 1)]


def test_streaming_drop_ingest_keeps_each_line_once(spark, scratch):
    # Made-up delivered lines; the second file arrives twice.
    schema = "file_name string, line_no bigint, line string"
    src = os.path.join(scratch, "src")
    job = SD.DropIngestStream(os.path.join(scratch, "tables"))
    rows = [("f-20250101", 1, "1::2::3::4"), ("f-20250101", 2, "bad line"),
            ("f-20250102", 1, "5::6::5::7")]
    _land(spark, rows[:2], schema, src)
    job.start(spark, src, scratch + "/ck").awaitTermination()
    _land(spark, rows[2:] + rows[2:], schema, src)
    job.start(spark, src, scratch + "/ck").awaitTermination()
    _land(spark, rows[2:], schema, src)
    job.start(spark, src, scratch + "/ck").awaitTermination()
    accepted = sorted((r.file_name, r.line_no, r.user_id) for r in job.accepted_rows(spark).collect())
    assert accepted == [("f-20250101", 1, 1), ("f-20250102", 1, 5)]
    assert [r.reason for r in job.quarantined_rows(spark).collect()] == ["field_count"]
    assert job.accepted_rows(spark).where(F.col("user_id") == 5).count() == 1
