"""Delta loads of raw rating lines: parsing, quarantine, stores and reruns.

All lines and file names below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from sparktally.plans import drops as D

FILE_A = "incoming/ratings-20250110-n000-0001.dat"
FILE_B = "incoming/ratings-20250111-n000-0002.dat"
LINES = [
    (FILE_A, 1, "﻿10::20::4::1736467200"),
    (FILE_A, 2, "  11::21::5::1736380800\t"),
    (FILE_A, 3, ""),
    (FILE_A, 4, "   "),
    (FILE_A, 5, "user::movie::rating::timestamp"),
    (FILE_A, 6, "1::2::3"),
    (FILE_A, 7, "1::2::3::4::5"),
    (FILE_A, 8, "1::2::4.5::100"),
    (FILE_A, 9, "1::2::0::100"),
    (FILE_A, 10, "1:2:3:4"),
    (FILE_A, 11, "99999999999999999999::2::3::100"),
    (FILE_A, 12, "1::2::7::100"),
    (FILE_B, 1, "12::22::3::1736553600"),
    (FILE_B, 1, "12::22::3::1736553600"),
    (FILE_B, 2, "12 ::22::3::1736553600"),
]
SCHEMA = "file_name string, line_no bigint, line string"


def _drops(spark, rows=LINES):
    return spark.createDataFrame(rows, SCHEMA)


def test_parse_and_quarantine_cover_each_line_once(spark):
    drops = _drops(spark)
    good = {(r.file_name, r.line_no): (r.user_id, r.movie_id, r.rating, r.rated_at)
            for r in D.parse_rating_drops(drops).collect()}
    assert good == {(FILE_A, 1): (10, 20, 4, 1736467200), (FILE_A, 2): (11, 21, 5, 1736380800),
                    (FILE_B, 1): (12, 22, 3, 1736553600)}
    bad = {(r.file_name, r.line_no): r.reason for r in D.quarantine_rating_drops(drops).collect()}
    assert bad == {(FILE_A, 3): "empty", (FILE_A, 4): "empty", (FILE_A, 5): "not_integer",
                   (FILE_A, 6): "field_count", (FILE_A, 7): "field_count",
                   (FILE_A, 8): "not_integer", (FILE_A, 9): "rating_range",
                   (FILE_A, 10): "field_count", (FILE_A, 11): "not_integer",
                   (FILE_A, 12): "rating_range", (FILE_B, 2): "not_integer"}
    assert not set(good) & set(bad)
    assert len(good) + len(bad) == drops.select("file_name", "line_no").distinct().count()


def test_typed_fields_are_lenient(spark):
    rows = {(r.file_name, r.line_no): (r.user_id, r.movie_id, r.rating, r.rated_at)
            for r in D.typed_drop_fields(_drops(spark)).collect()}
    assert rows[(FILE_A, 6)] == (1, 2, 3, None)
    assert rows[(FILE_A, 8)] == (1, 2, None, 100)
    assert rows[(FILE_B, 2)] == (12, 22, 3, 1736553600)
    zero = {(r.file_name, r.line_no): r.rated_at
            for r in D.typed_drop_fields(_drops(spark), null_as_zero=True).collect()}
    assert zero[(FILE_A, 6)] == 0


def test_late_lines_and_redelivered_files(spark):
    late = {(r.line_no, r.days_late) for r in D.late_drop_lines(_drops(spark)).collect()}
    assert late == {(2, 1)}
    redelivered = [tuple(r) for r in D.redelivered_drop_files(_drops(spark)).collect()]
    assert redelivered == [(FILE_B, 2, 3, 1)]


def test_upsert_prefers_latest_then_drop_then_later_line(spark):
    current = spark.createDataFrame(
        [(1, 1, 3, 100), (1, 1, 5, 100), (2, 2, 4, None), (3, 3, 2, 300), (4, 4, None, 999)],
        "user_id bigint, movie_id bigint, rating int, rated_at bigint")
    parsed = spark.createDataFrame(
        [("f1", 1, 2, 2, 1, 50), ("f1", 2, 3, 3, 4, 300), ("f2", 1, 3, 3, 5, 300),
         ("f1", 3, 5, 5, 1, 10)],
        "file_name string, line_no bigint, user_id bigint, movie_id bigint, rating int, "
        "rated_at bigint")
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_at, r.source)
           for r in D.upsert_latest_ratings(current, parsed).collect()}
    assert got == {(1, 1): (5, 100, "snapshot"), (2, 2): (1, 50, "drop"),
                   (3, 3): (5, 300, "drop"), (5, 5): (1, 10, "drop")}


def test_current_ratings_store_is_idempotent(spark, scratch):
    snapshot = spark.createDataFrame([(1, 1, 3, 100), (2, 2, 4, 200)],
                                     "user_id bigint, movie_id bigint, rating int, rated_at bigint")
    store = D.CurrentRatingsStore(spark, scratch + "/current")
    store.initialise(snapshot)
    parsed = D.parse_rating_drops(_drops(spark))
    once = sorted(tuple(r) for r in store.merge(parsed).collect())
    twice = sorted(tuple(r) for r in store.merge(parsed).collect())
    assert once == twice
    assert store.version() == 2
    assert len(once) == 5


def test_delta_load_appends_each_file_once(spark, scratch):
    snapshot = spark.createDataFrame([(1, 1, 3, 100)],
                                     "user_id bigint, movie_id bigint, rating int, rated_at bigint")
    load = D.RatingsDeltaLoad(spark, scratch + "/tables")
    load.initialise(snapshot)
    first = load.load(_drops(spark))
    assert sorted((r.file_name, r.line_no) for r in first.collect()) == [
        (FILE_A, 1), (FILE_A, 2), (FILE_B, 1)]
    assert load.ratings().count() == 4
    assert load.quarantine().count() == 11
    assert load.load(_drops(spark)).count() == 0
    assert load.ratings().count() == 4
    # A new file is appended; the redelivered old one is not.
    more = _drops(spark, LINES[:2] + [("incoming/ratings-20250112-n000-0003.dat", 1,
                                       "13::23::2::1736640000")])
    assert [r.user_id for r in load.load(more).collect()] == [13]
    assert load.ratings().where(F.col("user_id") == 13).count() == 1
    assert load.ratings().count() == 5


def test_store_merge_paths_agree(spark, scratch):
    # The broadcast merge (few changed pairs) and the shuffled one (bound 0)
    # must give the same table, including a pair repeated in the snapshot.
    snapshot = spark.createDataFrame(
        [(1, 1, 3, 100), (1, 1, 4, 100), (2, 2, 4, 200), (9, 9, 1, None), (11, 21, 2, 10)],
        "user_id bigint, movie_id bigint, rating int, rated_at bigint")
    parsed = D.parse_rating_drops(_drops(spark))
    results = []
    for bound, folder in ((D.MAX_BROADCAST_KEYS, "/wide"), (0, "/narrow")):
        store = D.CurrentRatingsStore(spark, scratch + folder, max_broadcast_keys=bound)
        store.initialise(snapshot)
        results.append(sorted(tuple(r) for r in store.merge(parsed).collect()))
    assert results[0] == results[1]
    assert (1, 1, 4, 100, "snapshot") in results[0]


def test_small_merges_write_only_their_pairs(spark, scratch):
    snapshot = spark.range(200).selectExpr("id as user_id", "id as movie_id", "3 rating",
                                           "100L as rated_at")
    parsed = D.parse_rating_drops(_drops(spark))
    tables = []
    for bound, share in ((D.MAX_BROADCAST_KEYS, 1.0), (0, 1.0), (D.MAX_BROADCAST_KEYS, 0.0)):
        store = D.CurrentRatingsStore(spark, f"{scratch}/changes-{bound}-{share}", bound, share)
        store.initialise(snapshot)
        once = sorted(map(tuple, store.merge(parsed, _drops(spark)).collect()))
        assert sorted(map(tuple, store.merge(parsed, _drops(spark)).collect())) == once
        assert [tuple(r) for r in store.history().orderBy("version").collect()] == [
            (0, 200, []), (1, 203, [FILE_A, FILE_B]), (2, 203, [FILE_A, FILE_B])]
        written = spark.read.parquet(store.data_path).where("version = 2").count()
        assert written == (3 if share else 203)
        tables.append(once)
    assert tables[0] == tables[1] == tables[2]


def test_files_are_merged_in_the_order_of_their_months(spark, scratch):
    names = ["b/ratings-20250201-1", "a/ratings-20250301-1", "c/ratings-20250105-1", "c/other"]
    drops = _drops(spark, [(name, 1, f"1::1::{n + 1}::5") for n, name in enumerate(names)]
                   + [("d/ratings-20250107-1", 1, "rejected")])
    store = D.CurrentRatingsStore(spark, scratch + "/months")
    store.initialise(spark.createDataFrame(
        [(1, 1, 3, 1)], "user_id bigint, movie_id bigint, rating int, rated_at bigint"))
    D.merge_by_month(store, drops)
    assert [r.drops for r in store.history().orderBy("version").collect()] == [
        [], [names[2], "d/ratings-20250107-1"], [names[0]], [names[1]], [names[3]]]


def test_fast_parse_agrees_with_field_checks(spark):
    # Made-up lines around the edges of the well-formed shape: marks, white
    # space, overflow, non-ASCII digits, signs, empty and extra fields.
    from sparktally.functions import drops as FD

    lines = [line for _, _, line in LINES] + [
        "﻿ 1::2::3::4 ", " ﻿1::2::3::4", "1::2::3::4\n", "\x0b1::2::3::4\x0c",
        "9223372036854775807::1::5::1", "9223372036854775808::1::5::1",
        "1::9223372036854775808::5::1", "1::2::3::9223372036854775808",
        "1::2::00005::1", "1::2::99999999999999999999::1", "+1::2::3::4", "-1::2::3::4",
        "١::2::3::4", "1::2::3::", "::1::2::3::4", "1::2::3::4::", "1 ::2::3::4",
        "1::2 ::3::4", "1::2::3::4 x", "1:::2::3::4", "0::0::1::0", None]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    fast = FD.parsed_columns(F.col("line"))
    slow = FD._detailed(F.col("line"))
    names = ["user_id", "movie_id", "rating", "rated_at", "reason"]
    got = df.select(*[fast[n].alias(n) for n in names],
                    *[slow[n].alias("s_" + n) for n in names]).collect()
    for row in got:
        assert row.reason == row.s_reason, row
        if row.reason is None:
            assert (row.user_id, row.movie_id, row.rating, row.rated_at) == (
                row.s_user_id, row.s_movie_id, row.s_rating, row.s_rated_at), row


def test_latest_snapshot_rows_match_the_general_merge(spark):
    # Made-up snapshot: repeated pairs, missing times, extreme times and ratings.
    big, small = 2 ** 63 - 1, -(2 ** 63)
    rows = [(1, 1, 3, 100), (1, 1, 5, 100), (1, 1, 4, None), (2, 2, 4, None), (2, 2, 1, None),
            (3, 3, 2, big), (3, 3, 9, small), (3, 3, -7, big), (4, 4, None, 999),
            (5, 5, 2 ** 31 - 1, 0), (5, 5, -(2 ** 31), 0), (6, 6, 1, small), (6, 6, 2, None)]
    snapshot = spark.createDataFrame(
        rows, "user_id bigint, movie_id bigint, rating int, rated_at bigint")
    general = D.upsert_latest_ratings(snapshot, D._empty_parsed(spark), keep_lineage=True)
    packed = D.latest_snapshot_ratings(snapshot)
    assert sorted(map(tuple, packed.collect())) == sorted(map(tuple, general.collect()))
    assert "SortAggregate" not in packed._jdf.queryExecution().executedPlan().toString()
