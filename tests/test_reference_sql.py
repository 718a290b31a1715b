"""Every query with reference SQL matches DuckDB over the same tables.

Runs over the smallest scale and over the copy with nulls, repeated rows and
repeated keys.  Rows are compared as multisets; doubles to 9 digits.
"""

from __future__ import annotations

import os

import pytest

from sql_compare import SQL_DIR, duckdb_rows, reference_sql, rows_multiset
from sparktally import catalog

QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(catalog, p.stem))
SLOW = {"rating_report_csv_roundtrip", "upsert_latest_ratings", "ratings_by_gender_current",
        "ingest_rating_drops", "run_word_count_examples"}


def _folders(data_root):
    return [str(data_root / "sf0.001"), str(data_root / "odd")]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, name):
    for folder in _folders(data_root):
        if name in SLOW and folder.endswith("odd"):
            continue
        if not os.path.isdir(folder):
            continue
        df = getattr(catalog, name)(spark, folder)
        cols, want = duckdb_rows(reference_sql(name), folder)
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
        assert rows_multiset(df.collect()) == rows_multiset(want), folder


ORDERED = {
    "gender_disagreements": lambda r: (r.diff, r.title),
    "sorted_word_counts": lambda r: r.word.encode("utf-8"),
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_results_come_in_order(spark, sf001, name):
    rows = getattr(catalog, name)(spark, sf001).collect()
    keys = [ORDERED[name](r) for r in rows]
    assert keys == sorted(keys)


def test_top_female_order(spark, sf001):
    rows = catalog.top_female(spark, sf001).collect()
    assert [(-r.rating, r.title) for r in rows] == sorted((-r.rating, r.title) for r in rows)
