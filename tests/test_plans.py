"""Plan checks: pruning, pushdown, bounded top-k, partitioned windows, no Python."""

from __future__ import annotations

import re

import pytest

from sparktally import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


JVM_ONLY = ["letter_tokens", "standard_tokens", "split_tokens", "word_count_letters",
            "word_count_standard", "ratings_by_gender", "genre_title_stats", "top_rated_by_genre",
            "parse_rating_drops", "rating_quality_report", "favourite_genre_per_user",
            "genre_pairs", "top_words_per_book"]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_the_plan(spark, sf001, name):
    plan = _plan(getattr(catalog, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_custom_analyzer_runs_as_arrow_batches(spark, sf001):
    assert "ArrowEvalPython" in _plan(catalog.custom_analyzer_tokens(spark, sf001))


def test_whole_table_top_k_is_bounded(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(catalog.top_female(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(catalog.approx_top_words(spark, sf001))


def test_per_group_top_k_uses_a_group_limit(spark, sf001):
    for name in ["top_rated_by_genre", "most_diverse_by_genre", "top_words_per_book"]:
        plan = _formatted(getattr(catalog, name)(spark, sf001))
        assert "WindowGroupLimit" in plan, name


def test_windows_are_partitioned(spark, sf001):
    for name in ["top_rated_by_genre", "top_rated_by_occupation", "top_words_per_book"]:
        plan = _plan(getattr(catalog, name)(spark, sf001))
        specs = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
        assert specs and all(s.strip() for s in specs), name


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _formatted(catalog.ratings_by_gender(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("rated_at" not in s and "zip" not in s for s in schemas)
    assert "IsNotNull(rating)" in plan


def test_per_film_counts_are_broadcast_back(spark, sf001):
    plan = _formatted(catalog.actively_rated(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 1
    assert "Window" not in re.sub(r"WindowGroupLimit", "", plan)


@pytest.mark.parametrize("name", ["ratings_by_gender", "genre_title_stats", "top_rated_by_genre",
                                  "ratings_by_age_group", "gender_gap_by_genre"])
def test_reports_read_the_ratings_once(spark, sf001, name):
    plan = _formatted(getattr(catalog, name)(spark, sf001))
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*movie_ratings\.parquet\]", plan)
    assert len(scans) == 1, name


@pytest.mark.parametrize("name", ["genre_title_stats", "genre_popularity",
                                  "rating_histogram_by_genre", "monthly_genre_ratings",
                                  "favourite_genre_per_user"])
def test_genre_lists_are_split_after_aggregating(spark, sf001, name):
    plan = _plan(getattr(catalog, name)(spark, sf001))
    # The executed plan prints top-down: a split above an aggregate runs on its output.
    assert plan.index("Generate") < plan.rindex("HashAggregate"), name


@pytest.mark.parametrize("name", ["genre_popularity", "rating_quality_report"])
def test_no_row_multiplying_distinct(spark, sf001, name):
    assert "Expand" not in _plan(getattr(catalog, name)(spark, sf001))


def test_drop_lines_are_deduplicated_by_hash(spark, sf001):
    plan = _plan(catalog.parse_rating_drops(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
