"""Sessions, standings and features along time.  All ratings are made up for the tests."""

from __future__ import annotations

import random

import pytest

from sparktally.plans.sessions import rating_sessions
from sparktally.plans.timeline import film_standing_by_month, point_in_time_features
from sparktally.streaming.ratings import read_rating_sessions, start_rating_sessions_stream

SCHEMA = "user_id long, movie_id long, rating int, rated_at long"


def _sessions(rows, gap):
    found = []
    for user, film, _, at in sorted((r for r in rows if r[3] is not None), key=lambda r: (r[0], r[3])):
        if not found or found[-1][0] != user or at - found[-1][2] > gap:
            found.append([user, at, at, 0, set()])
        found[-1][2:4] = at, found[-1][3] + 1
        found[-1][4].add(film)
    return [(*f[:4], len(f[4])) for f in found]


def _random_ratings(n, seconds, seed):
    pick = random.Random(seed)
    return [(pick.randrange(4), pick.randrange(9), pick.choice([None, 1, 3, 5, 9]),
             pick.choice([None, *[pick.randrange(-seconds, seconds)] * 9])) for _ in range(n)] * 2


@pytest.mark.parametrize("gap", [0, 1, 10])
def test_sessions_end_after_the_gap(spark, gap):
    rows = _random_ratings(150, 400, gap) + [(7, 1, 3, 100), (7, 1, 3, 100 + gap), (7, 2, 3, 101 + 2 * gap)]
    found = rating_sessions(spark.createDataFrame(rows, SCHEMA), gap).collect()
    assert sorted(map(tuple, found)) == _sessions(rows, gap)


def test_late_ratings_join_sessions_across_restarts(spark, scratch):
    rows = [(1, 1, 4, 0), (1, 2, 4, 20), (2, 1, 4, 5), (1, 3, 4, 10), (1, 3, 4, 10), (1, 4, 4, 31)]
    for part in (rows[:3], rows[3:5], rows[5:]):
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        start_rating_sessions_stream(spark, f"{scratch}/in", f"{scratch}/progress", f"{scratch}/out", 10,
                                     max_files_per_trigger=1).awaitTermination()
        found = sorted(map(tuple, read_rating_sessions(spark, f"{scratch}/out", 10).collect()))
        if part is rows[:3]:
            assert found == [(1, 0, 0, 1, 1), (1, 20, 20, 1, 1), (2, 5, 5, 1, 1)]
    assert found == [(1, 0, 20, 4, 3), (1, 31, 31, 1, 1), (2, 5, 5, 1, 1)]


@pytest.mark.parametrize("block", [50, 10 ** 6])
def test_features_see_only_what_came_before(spark, block, monkeypatch):
    monkeypatch.setattr("sparktally.plans.timeline.BLOCK", block)
    rows = _random_ratings(200, 9000, 5)
    valid = {r for r in rows if r[2] in range(1, 6) and r[3] is not None}

    def known(position, key, at):
        seen = [r[2] for r in valid if r[position] == key and r[3] < at]
        return len(seen), pytest.approx(sum(seen) / len(seen)) if seen else None

    found = {tuple(r)[:4]: tuple(r)[4:] for r in point_in_time_features(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {r: (*known(1, r[1], r[3]), *known(0, r[0], r[3])) for r in valid}


def test_features_join_ratings_with_totals_of_blocks_only(spark, monkeypatch):
    monkeypatch.setattr("sparktally.plans.timeline.BLOCK", 50)
    features = point_in_time_features(spark.createDataFrame(_random_ratings(200, 9000, 5), SCHEMA))
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert len(joins) == 2 and all("block" in line and "rated_at" not in line for line in joins)


def test_films_stand_by_the_ratings_current_at_the_end_of_a_month(spark):
    january, february, march = 1704067200, 1706745600, 1709251200
    history = [(1, 1, 5, None, february - 1), (1, 1, 1, february - 1, february), (1, 1, 3, february, None),
               (2, 1, 4, march - 1, None), (3, 2, 4, 10 ** 17, None), (4, 3, 2, -10 ** 17, january - 9),
               (4, 3, 8, january - 9, 10 ** 17), (5, 4, 5, march, None)]
    table = spark.createDataFrame(history, "user_id long, movie_id long, rating int, valid_from long, valid_to long")
    assert sorted(map(tuple, film_standing_by_month(table, "2024-01", "2024-02").collect())) == [
        ("2024-01", 1, 1, 1.0), ("2024-01", 3, 1, 8.0), ("2024-02", 1, 2, 3.5), ("2024-02", 3, 1, 8.0)]
    with pytest.raises(ValueError):
        film_standing_by_month(table, "2024-02", "2024-01")
