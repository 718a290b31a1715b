"""Stores and loads that are stopped half-way, and values worked out by hand."""

from __future__ import annotations

from pathlib import Path

import pytest

from sparktally.functions.drops import file_day_start
from sparktally.plans.drops import RatingsDeltaLoad, quarantine_reason_counts
from sparktally.plans.wordcount import write_sorted_listing
from sparktally.plans.wordstore import WordCountStore
from sparktally.sources.text import read_text_lines

DROPS = "file_name string, line_no long, line string"


def test_load_stopped_before_its_ledger_entry_counts_once(spark, scratch, monkeypatch):
    first = [("ratings-20250101-a.dat", 1, "1::2::3::1735700000"), ("ratings-20250101-a.dat", 2, "bad")]
    second = [("ratings-20250102-b.dat", 1, "4::5::5::1735800000")]
    load = RatingsDeltaLoad(spark, scratch)
    load.initialise(spark.createDataFrame([(9, 9, 4, 1)], "user_id long, movie_id long, rating int, "
                                                          "rated_at long"))
    write = RatingsDeltaLoad._overwrite_run

    def stops(self, df, path, run):
        if path == self.ledger_path:
            raise InterruptedError
        write(self, df, path, run)

    with monkeypatch.context() as patch:
        patch.setattr(RatingsDeltaLoad, "_overwrite_run", stops)
        with pytest.raises(InterruptedError):
            load.load(spark.createDataFrame(first, DROPS))
    assert load.ratings().count() == 1
    assert load.load(spark.createDataFrame(first + second, DROPS)).count() == 2
    assert sorted(r["user_id"] for r in load.ratings().collect()) == [1, 4, 9]
    assert load.quarantine().count() == 1


def test_batch_ids_are_text(spark, scratch):
    store = WordCountStore(spark, f"{scratch}/words")
    counts = spark.createDataFrame([("a", 1)], "word string, count long")
    for batch in ("01", "1", "base", "2025-01-01"):
        assert store.merge_counts(counts, batch)
        assert not store.merge_counts(counts, batch)
    assert store.read().first()["count"] == 4


def test_sorted_listing_is_in_word_order(spark, scratch):
    lines = spark.createDataFrame([("b a ä",), ("z b",)], "line string")
    rows = write_sorted_listing(lines, f"{scratch}/listing").collect()
    assert [(r["position"], r["word"], r["count"]) for r in rows] == [
        (1, "a", 1), (2, "b", 2), (3, "z", 1), (4, "ä", 1)]
    parts = sorted(Path(f"{scratch}/listing").glob("part-*"))
    assert "".join(p.read_text("utf-8") for p in parts) == "a\t1\nb\t2\nz\t1\nä\t1\n"


def test_offsets_count_a_byte_order_mark(spark, scratch):
    Path(f"{scratch}/marked.txt").write_bytes(b"\xef\xbb\xbfone\ntwo\nthree")
    Path(f"{scratch}/plain.txt").write_bytes(b"one\ntwo\n")
    found = {(r["book"], r["line"]): r["line_offset"] for r in read_text_lines(spark, scratch).collect()}
    assert found[("marked.txt", "two")] == 7 and found[("marked.txt", "three")] == 11
    assert found[("plain.txt", "one")] == 0 and found[("plain.txt", "two")] == 4


def test_reasons_per_file_and_names_without_a_day(spark):
    rows = [("f", 1, ""), ("f", 2, "a::b"), ("f", 2, "a::b"), ("f", 3, "1::2::9::4"), ("g", 1, "1::2::3::4")]
    found = quarantine_reason_counts(spark.createDataFrame(rows, DROPS)).collect()
    assert {(r["file_name"], r["reason"]): r["lines"] for r in found} == {
        ("f", "empty"): 1, ("f", "field_count"): 1, ("f", "rating_range"): 1}
    names = spark.createDataFrame([("upload.dat",), ("ratings-20250102-x.dat",)], "name string")
    assert [r[0] for r in names.select(file_day_start(names["name"])).collect()] == [None, 1735776000]
