"""Queries without a fixed result, checked against brute-force versions.

Estimates are held to their error bounds, exact answers to plain Python over
the collected rows of the smallest tables and of the copy with odd rows.
"""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from sparktally import catalog
from sparktally.operators.tokenize import PatternAnalyzer
from sparktally.plans import ratings as R
from sparktally.plans import wordcount as W


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def _java_split_pipes(text):
    if text is None:
        return []
    if text == "":
        return [""]
    pieces = text.split("|")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def _genre_ratings(spark, folder):
    by_genre = collections.defaultdict(list)
    for row in catalog.joined(spark, folder).select("genres", "rating").collect():
        for genre in _java_split_pipes(row.genres):
            by_genre[genre].append(row.rating)
    return by_genre


def test_distinct_raters_estimate_is_close(spark, folder):
    ratings = catalog.ratings(spark, folder)
    exact = {r.movie_id: r.n for r in ratings.groupBy("movie_id")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.movie_id: r.raters for r in
           catalog.approx_distinct_raters_per_movie(spark, folder).collect()}
    assert set(got) == set(exact)
    for movie, n in exact.items():
        assert abs(got[movie] - n) <= max(1, 0.05 * n), movie


def test_distinct_words_estimate_is_close(spark, folder):
    exact = {r.book: r.n for r in W.word_counts_per_book(catalog.lines(spark, folder))
             .groupBy("book").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.book: r.distinct_words for r in
           catalog.approx_distinct_words_per_book(spark, folder).collect()}
    assert set(got) == set(exact)
    for book, n in exact.items():
        assert abs(got[book] - n) <= max(1, 0.05 * n), book


def test_quantiles_are_the_values_at_the_exact_ranks(spark, folder):
    by_genre = _genre_ratings(spark, folder)
    got = {r.genre: (r.p50, r.p90) for r in
           catalog.approx_rating_quantiles_by_genre(spark, folder).collect()}
    assert set(got) == set(by_genre)
    for genre, values in by_genre.items():
        ordered = sorted(values)
        n = len(ordered)
        want = tuple(ordered[math.ceil(q * n) - 1] for q in (0.5, 0.9))
        assert got[genre] == want, genre


def test_full_sample_gives_the_exact_means(spark, folder):
    by_genre = _genre_ratings(spark, folder)
    full = R.sampled_mean_rating_by_genre(catalog.joined(spark, folder), fraction=1.0)
    got = {r.genre: (r.sampled, r.rating) for r in full.collect()}
    assert set(got) == set(by_genre)
    for genre, values in by_genre.items():
        assert got[genre][0] == len(values)
        assert got[genre][1] == pytest.approx(sum(values) / len(values), rel=1e-12)


def test_sample_counts_stay_within_the_genre_totals(spark, folder):
    by_genre = _genre_ratings(spark, folder)
    for row in catalog.sampled_mean_rating_by_genre(spark, folder).collect():
        assert 0 < row.sampled <= len(by_genre[row.genre])
        assert min(by_genre[row.genre]) <= row.rating <= max(by_genre[row.genre])


def test_top_words_are_the_exact_top_counts(spark, folder):
    counts = [(r.word, r["count"]) for r in catalog.word_count_letters(spark, folder).collect()]
    best = sorted(counts, key=lambda wc: (-wc[1], wc[0]))[:100]
    got = [(r.rank, r.word, r.count_estimate) for r in catalog.approx_top_words(spark, folder)
           .orderBy("rank").collect()]
    assert got == [(i + 1, w, c) for i, (w, c) in enumerate(best)]


def test_custom_analyzer_matches_plain_python(spark, folder):
    analyzer = PatternAnalyzer(pattern=r"[\p{L}\p{N}]+(?:['’][\p{L}]+)*", lower=True,
                               stop_words=("the", "a", "an"), min_length=2)
    lines = catalog.lines(spark, folder).select("book", "line_offset", "line").collect()
    want = collections.Counter(
        (r.book, r.line_offset, i + 1, t)
        for r in lines if r.line is not None for i, t in enumerate(analyzer(r.line)))
    got = collections.Counter(tuple(r) for r in
                              catalog.custom_analyzer_tokens(spark, folder).collect())
    assert got == want


def test_clean_raters_gives_one_profile_per_user(spark, folder):
    raw = catalog.raters(spark, folder)
    rows = catalog.clean_raters(spark, folder).collect()
    assert len({r.user_id for r in rows}) == len(rows)
    assert {r.user_id for r in rows} == {r.user_id for r in raw.select("user_id").collect()}
    assert sum(r.registrations for r in rows) == raw.count()
    assert {r.gender for r in rows} <= {"M", "F", None}
