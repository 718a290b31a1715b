"""Phrases across lines, and ratings as of a past time.  Texts and ratings are made up for the tests."""

from __future__ import annotations

from sparktally.plans import drops as D
from sparktally.plans.phrases import PhraseIndex

BOOKS = [("a", 0, "So so, SO"), ("a", 10, ""), ("a", 11, "12 -- so the night"), ("a", 30, "shift."), ("b", 0, "Night-shift the")]


def test_phrases_are_found_across_lines_and_each_book_is_indexed_once(spark, scratch):
    lines = spark.createDataFrame(BOOKS, "book string, line_offset long, line string")
    index = PhraseIndex(spark, f"{scratch}/index")
    assert index.add(lines.where("book = 'a'")) == 1
    asked = ["so so", "night SHIFT", "night SHIFT", "Night-Shift", "the night", "12", "shift the"]
    first = [("Night-Shift", "a", 11, 3), ("night SHIFT", "a", 11, 3), ("so so", "a", 0, 1), ("so so", "a", 0, 2),
             ("so so", "a", 0, 3), ("the night", "a", 11, 2)]
    assert sorted(map(tuple, index.find(asked).collect())) == first
    assert index.add(lines) == 1 and index.add(lines) == 0
    both = first + [("Night-Shift", "b", 0, 1), ("night SHIFT", "b", 0, 1), ("shift the", "b", 0, 2)]
    assert sorted(map(tuple, index.find(asked).collect())) == sorted(both)
    assert index.find(["", "..."]).count() == 0


def test_history_gives_the_ratings_of_any_past_time(spark):
    snapshot = [(1, 1, 3, 100), (1, 1, 5, 100), (1, 1, 5, 100), (1, 1, 2, None), (2, 1, 4, 50), (2, 2, None, 10)]
    delivered = [("f", 1, 1, 1, 1, 100), ("f", 2, 1, 1, 1, 200), ("g", 1, 2, 1, 4, 70), ("g", 2, 3, 1, 5, 5)]
    ratings = spark.createDataFrame(snapshot, "user_id long, movie_id long, rating int, rated_at long")
    drops = spark.createDataFrame(delivered, "file_name string, line_no long, user_id long, movie_id long, rating int, rated_at long")
    history = D.rating_history(ratings, drops)
    for time in (0, 5, 69, 70, 100, 199, 200, 999):
        before = f"rated_at is null or rated_at <= {time}"
        want = D.upsert_latest_ratings(ratings.where(before), drops.where(before))
        assert sorted(map(repr, D.ratings_as_of(history, time).collect())) == sorted(map(repr, want.collect())), time
