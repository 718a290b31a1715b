"""Taking back a merged file, and refreshing the reports.  All ratings are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparktally.plans import drops as D
from sparktally.plans.refresh import RatingReports

RATINGS = "user_id bigint, movie_id bigint, rating int, rated_at bigint"
FIRST, SECOND = "incoming/ratings-20250110-n000-0001.dat", "incoming/ratings-20250111-n000-0002.dat"
SNAPSHOT = [(1, 1, 3, 100), (1, 1, 5, 90), (2, 1, 4, None), (3, 2, 2, 50)]
LINES = [(FIRST, 1, "1::1::4::200"), (FIRST, 2, "4::2::5::200"), (FIRST, 3, "bad"), (SECOND, 1, "1::1::1::300"),
         (SECOND, 1, "1::1::1::300"), (SECOND, 2, "2::1::2::10"), (SECOND, 3, "5::2::3::300"), (SECOND, 4, "3::2::1::20")]


def _drops(spark, rows=LINES):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("keys, share", [(10, 9.0), (0, 9.0), (10, 0.0)])
def test_withdrawn_file_leaves_what_the_others_say(spark, scratch, keys, share):
    snapshot = spark.createDataFrame(SNAPSHOT, RATINGS)
    load = D.RatingsDeltaLoad(spark, f"{scratch}/load")
    store, other = (D.CurrentRatingsStore(spark, f"{scratch}/{name}", keys, share) for name in ("one", "other"))
    load.initialise(snapshot)
    store.initialise(snapshot)
    other.initialise(snapshot)
    store.merge(load.load(_drops(spark)))
    other.merge(D.parse_rating_drops(_drops(spark, LINES[:3])))

    changed = D.withdraw_rating_drop(load, store, SECOND)
    assert changed.columns == ["user_id", "movie_id", "withdrawn_rating", "rating", "rated_at", "source"]
    assert _bag(changed) == [(1, 1, 1, 4, 200, "drop"), (2, 1, 2, 4, None, "snapshot"), (5, 2, 3, None, None, None)]
    assert _bag(store.read()) == _bag(other.read())
    assert load.ratings().count() == len(SNAPSHOT) + 2
    rows = [r["rows"] for r in store.history().orderBy("version").collect()]
    assert rows == [3, 5, 4]

    assert D.withdraw_rating_drop(load, store, SECOND).count() == 0
    assert D.withdraw_rating_drop(load, store, "never delivered").count() == 0
    assert load.load(_drops(spark)).count() == 0 and store.version() == 2


def _reports(spark, scratch):
    raters = spark.createDataFrame([(u, "FM"[u % 2], 25, 1, "1") for u in range(1, 6)],
                                   "user_id bigint, gender string, age int, occupation int, zip string")
    films = spark.createDataFrame([(1, "One, \"1\"", "Drama|War"), (2, " Two", ""), (3, "Three", None)],
                                  "movie_id bigint, title string, genres string")
    return RatingReports(spark, f"{scratch}/reports", raters, films, min_ratings=2, top=1, div=1)


def test_refresh_lists_rows_that_enter_and_leave(spark, scratch):
    reports = _reports(spark, scratch)
    reports.initialise(spark.createDataFrame(SNAPSHOT, RATINGS))
    first = reports.folder()
    changes = _bag(reports.refresh(_drops(spark)))
    assert changes == sorted([
        ("genderDisagreements", None, " Two", "entered"), ("ratingsByGender", None, " Two", "entered"),
        ("topFemale", None, " Two", "entered"), ("topFemale", None, "One, \"1\"", "left"),
        ("topRatedByGenre", "", " Two", "entered"), ("mostDiverseByGenre", "", " Two", "entered")], key=repr)
    assert reports.load.quarantine().count() == 1
    assert reports.folder() != first and spark.read.text(f"{first}/ratingsByGender.csv").count() == 2

    again = reports.edition()
    assert reports.refresh(_drops(spark)).count() == 0 and reports.edition() == again


def test_refresh_finishes_an_interrupted_run(spark, scratch, monkeypatch):
    reports = _reports(spark, scratch)
    reports.initialise(spark.createDataFrame(SNAPSHOT, RATINGS))
    before = reports.folder()
    with monkeypatch.context() as patch:
        patch.setattr(reports.current, "merge", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            reports.refresh(_drops(spark))
    assert reports.folder() == before
    with monkeypatch.context() as patch:
        patch.setattr("sparktally.plans.refresh.write_reports", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            reports.refresh(_drops(spark))
    assert reports.folder() == before and spark.read.text(f"{before}/topFemale.csv").count() == 2
    assert reports.refresh(_drops(spark)).where(F.col("change") == "entered").count() == 5
