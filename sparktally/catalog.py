"""Named queries over a folder of Parquet tables, each a function of (spark, folder).

The folder holds ``movie_ratings``, ``raters``, ``films``, ``rating_drops``
and ``book_lines`` as ``<name>.parquet``.  Every query reads whole tables and
uses the documented defaults of its job; queries that keep state write it
to a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators.tokenize import PatternAnalyzer, tokenize_with
from sparktally.plans import drops as D
from sparktally.plans import models as M
from sparktally.plans import quality as Q
from sparktally.plans import phrases
from sparktally.plans import ratings as R
from sparktally.plans import recommend
from sparktally.plans import sessions, timeline, topics
from sparktally.plans.refresh import RatingReports
from sparktally.plans import wordcount as W
from sparktally.session import scratch_path
from sparktally.sources.sinks import read_csv, write_csv

PHRASES = ("open shelf archive", "it was the", "Night-Shift", "this text archive notice")
MIN_RATINGS = 100
TOP = 10
DIV = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spread a table read as few splits over all cores before CPU-heavy steps.

    Large inputs arrive as many splits and are left alone; a small file of
    one row group would otherwise be tokenized by a single task.  Hashing on
    ``keys`` (columns that tell rows apart) spreads rows evenly without the
    sort a round-robin repartition does to stay deterministic.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, *keys) if keys else df.repartition(parallelism)
    return df


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(table(spark, folder, "book_lines"), ["book", "line_offset"])


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "movie_ratings")


def raters(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "raters")


def films(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "films")


def drops(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "rating_drops")


def joined(spark: SparkSession, folder: str) -> DataFrame:
    return R.rating_dims_join(ratings(spark, folder), raters(spark, folder), films(spark, folder))


def active(spark: SparkSession, folder: str, min_ratings: int = MIN_RATINGS) -> DataFrame:
    return R.actively_rated(joined(spark, folder), films(spark, folder), min_ratings,
                            R.joined_rows_per_film(*rating_tables(spark, folder)))


def rating_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return ratings(spark, folder), raters(spark, folder), films(spark, folder)


def active_moments(spark: SparkSession, folder: str, user_keys, film_keys,
                   min_ratings: int = MIN_RATINGS) -> DataFrame:
    return R.report_moments(ratings(spark, folder), raters(spark, folder), films(spark, folder),
                            user_keys, film_keys, min_ratings)


# --------------------------------------------------------------------------
# Text


def letter_tokens(spark, folder):
    return W.letter_tokens(lines(spark, folder).select("book", "line_offset", "line"))


def standard_tokens(spark, folder):
    return W.standard_tokens(lines(spark, folder).select("book", "line_offset", "line"))


def split_tokens(spark, folder):
    return W.split_tokens(lines(spark, folder).select("book", "line_offset", "line"))


def custom_analyzer_tokens(spark, folder):
    analyzer = PatternAnalyzer(pattern=r"[\p{L}\p{N}]+(?:['’][\p{L}]+)*", lower=True,
                               stop_words=("the", "a", "an"), min_length=2)
    return tokenize_with(lines(spark, folder).select("book", "line_offset", "line"), "line",
                         analyzer, position="position")


def word_count_letters(spark, folder):
    return W.word_count(lines(spark, folder))


def word_count_standard(spark, folder):
    return W.word_count_stop(lines(spark, folder))


def word_count_split(spark, folder):
    return W.word_count_split(lines(spark, folder))


def word_count_sorted(spark, folder):
    return W.word_count_sorted(lines(spark, folder))


def sorted_word_counts(spark, folder):
    """The numbered counts; they are also written as a headerless ``word<TAB>count`` listing."""
    return W.write_sorted_listing(lines(spark, folder), scratch_path(spark, "word-listing"))


def preview_first_words(spark, folder):
    return W.preview_first_words(lines(spark, folder))


def word_counts_per_book(spark, folder):
    return W.word_counts_per_book(lines(spark, folder))


def top_words_per_book(spark, folder):
    return W.top_words_per_book(lines(spark, folder))


def characteristic_words_per_book(spark, folder):
    return W.characteristic_words_per_book(lines(spark, folder))


def word_collocations(spark, folder):
    return phrases.word_collocations(lines(spark, folder))


def book_topics(spark, folder):
    """Topics learned from nine in ten lines; the others are left for measuring them."""
    return topics.book_topics(lines(spark, folder).where("line_offset % 10 != 0"))


def find_phrases(spark, folder):
    """Where ``PHRASES`` occur, answered from a new index of all books."""
    index = phrases.PhraseIndex(spark, scratch_path(spark, "phrase-index"))
    index.add(lines(spark, folder))
    return index.find(PHRASES)


def approx_distinct_words_per_book(spark, folder):
    return W.approx_distinct_words_per_book(lines(spark, folder))


def approx_top_words(spark, folder):
    return W.approx_top_words(lines(spark, folder))


def run_word_count_examples(spark, folder):
    return W.run_word_count_examples(spark, lines(spark, folder),
                                     scratch_path(spark, "word-count-examples"))


# --------------------------------------------------------------------------
# Ratings reports


def rating_dims_join(spark, folder):
    return joined(spark, folder)


def ratings_with_movie_count(spark, folder):
    return R.ratings_with_movie_count(joined(spark, folder), films(spark, folder),
                                      R.joined_rows_per_film(*rating_tables(spark, folder)))


def actively_rated(spark, folder):
    return active(spark, folder)


def _by_gender(spark, folder):
    return R.ratings_by_gender_from_moments(active_moments(spark, folder, ["gender"], ["title"]))


def _genre_stats(spark, folder):
    return R.genre_title_stats_from_moments(active_moments(spark, folder, [], ["title", "genres"]))


def ratings_by_gender(spark, folder):
    return _by_gender(spark, folder)


def top_female(spark, folder):
    return R.top_female(_by_gender(spark, folder), TOP)


def gender_disagreements(spark, folder):
    return R.gender_disagreements(_by_gender(spark, folder))


def genre_title_stats(spark, folder):
    return _genre_stats(spark, folder)


def top_rated_by_genre(spark, folder):
    return R.top_rated_by_genre(_genre_stats(spark, folder), TOP)


def most_diverse_by_genre(spark, folder):
    return R.most_diverse_by_genre(_genre_stats(spark, folder), DIV)


def ratings_by_age_group(spark, folder):
    return R.ratings_by_age_group_from_moments(active_moments(spark, folder, ["age"], ["title"]))


def top_rated_by_occupation(spark, folder):
    return R.top_rated_by_occupation_from_moments(
        active_moments(spark, folder, ["occupation"], ["title"]), TOP)


def gender_gap_by_genre(spark, folder):
    return R.gender_gap_by_genre_from_moments(
        active_moments(spark, folder, ["gender"], ["genres"]))


def genre_popularity(spark, folder):
    return R.genre_popularity(*rating_tables(spark, folder))


def monthly_genre_ratings(spark, folder):
    return R.monthly_genre_ratings(joined(spark, folder))


def rating_histogram_by_genre(spark, folder):
    return R.rating_histogram_by_genre(joined(spark, folder))


def release_year_stats(spark, folder):
    return R.release_year_stats(joined(spark, folder))


def favourite_genre_per_user(spark, folder):
    return R.favourite_genre_per_user(*rating_tables(spark, folder))


def genre_pairs(spark, folder):
    return R.genre_pairs(ratings(spark, folder), films(spark, folder))


def most_rated_films(spark, folder):
    return R.most_rated_films(joined(spark, folder), films(spark, folder))


def film_genres(spark, folder):
    return R.film_genres(films(spark, folder))


def ratings_per_movie(spark, folder):
    return R.ratings_per_movie(ratings(spark, folder))


def rating_stats_per_movie(spark, folder):
    return R.rating_stats_per_movie(ratings(spark, folder))


def star_histogram_by_movie(spark, folder):
    return R.star_histogram_by_movie(ratings(spark, folder))


def user_activity_stats(spark, folder):
    return R.user_activity_stats(ratings(spark, folder))


def rating_sessions(spark, folder):
    return sessions.rating_sessions(ratings(spark, folder))


def point_in_time_features(spark, folder):
    return timeline.point_in_time_features(ratings(spark, folder))


def approx_distinct_raters_per_movie(spark, folder):
    return R.approx_distinct_raters_per_movie(ratings(spark, folder))


def approx_rating_quantiles_by_genre(spark, folder):
    return R.approx_rating_quantiles_by_genre(joined(spark, folder))


def sampled_mean_rating_by_genre(spark, folder):
    return R.sampled_mean_rating_by_genre(joined(spark, folder))


def rating_report_csv_roundtrip(spark, folder):
    report = R.gender_disagreements(_by_gender(spark, folder))
    path = scratch_path(spark, "gender-disagreements-csv")
    write_csv(report, path, order=[("diff", True), ("title", True)])
    return read_csv(spark, path, report.schema)


# --------------------------------------------------------------------------
# Data quality


def film_listing_conflicts(spark, folder):
    return Q.film_listing_conflicts(films(spark, folder))


def shared_titles(spark, folder):
    return Q.shared_titles(films(spark, folder))


def rater_profile_conflicts(spark, folder):
    return Q.rater_profile_conflicts(raters(spark, folder))


def orphan_ratings(spark, folder):
    return Q.orphan_ratings(ratings(spark, folder), raters(spark, folder), films(spark, folder))


def dedupe_ratings(spark, folder):
    path = scratch_path(spark, "ratings-deduplicated")
    Q.dedupe_ratings(ratings(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def rating_quality_report(spark, folder):
    return Q.rating_quality_report(ratings(spark, folder), raters(spark, folder),
                                   films(spark, folder))


def clean_raters(spark, folder):
    return Q.clean_raters(raters(spark, folder))


# --------------------------------------------------------------------------
# Delta loads


def parse_rating_drops(spark, folder):
    return D.parse_rating_drops(drops(spark, folder))


def quarantine_rating_drops(spark, folder):
    return D.quarantine_rating_drops(drops(spark, folder))


def quarantine_reason_counts(spark, folder):
    return D.quarantine_reason_counts(drops(spark, folder))


def typed_drop_fields(spark, folder):
    return D.typed_drop_fields(drops(spark, folder))


def late_drop_lines(spark, folder):
    return D.late_drop_lines(drops(spark, folder))


def redelivered_drop_files(spark, folder):
    return D.redelivered_drop_files(drops(spark, folder))


def _current_ratings(spark, folder) -> DataFrame:
    store = D.CurrentRatingsStore(spark, scratch_path(spark, "current-ratings"))
    store.initialise(ratings(spark, folder))
    return store.merge(D.parse_rating_drops(drops(spark, folder)))


def upsert_latest_ratings(spark, folder):
    return _current_ratings(spark, folder)


def current_ratings_history(spark, folder):
    """What the current-ratings store recorded of one merge per month of delivered files."""
    store = D.CurrentRatingsStore(spark, scratch_path(spark, "current-ratings"))
    store.initialise(ratings(spark, folder))
    D.merge_by_month(store, drops(spark, folder))
    return store.history()


def ratings_by_gender_current(spark, folder):
    current = _current_ratings(spark, folder)
    return R.ratings_by_gender_from_moments(
        R.report_moments(current, raters(spark, folder), films(spark, folder),
                         ["gender"], ["title"], MIN_RATINGS))


def ingest_rating_drops(spark, folder):
    load = D.RatingsDeltaLoad(spark, scratch_path(spark, "ratings-delta-load"))
    load.initialise(ratings(spark, folder))
    return load.load(drops(spark, folder))


def rating_history(spark, folder):
    return D.rating_history(ratings(spark, folder), D.parse_rating_drops(drops(spark, folder)))


def film_standing_by_month(spark, folder):
    return timeline.film_standing_by_month(rating_history(spark, folder))


def withdraw_rating_drop(spark, folder):
    """What changes when the last delivered file is taken back after all were merged."""
    load = D.RatingsDeltaLoad(spark, scratch_path(spark, "ratings-delta-load"))
    load.initialise(ratings(spark, folder))
    store = D.CurrentRatingsStore(spark, scratch_path(spark, "current-ratings"))
    store.initialise(ratings(spark, folder))
    store.merge(load.load(drops(spark, folder)))
    last = drops(spark, folder).agg(F.max("file_name")).first()[0]
    return D.withdraw_rating_drop(load, store, last)


def refresh_rating_reports(spark, folder):
    """The report rows that enter or leave when all delivered files are merged."""
    reports = RatingReports(spark, scratch_path(spark, "rating-reports"), raters(spark, folder), films(spark, folder),
                            MIN_RATINGS, TOP, DIV)
    reports.initialise(ratings(spark, folder))
    return reports.refresh(drops(spark, folder))


# --------------------------------------------------------------------------
# Recommendations


def similar_films(spark, folder):
    return recommend.similar_films(ratings(spark, folder))


def recommend_films(spark, folder):
    return recommend.recommend_films(ratings(spark, folder))


def backtest_recommendations(spark, folder):
    return recommend.backtest_recommendations(ratings(spark, folder))


# --------------------------------------------------------------------------
# Models


def rating_bias_model(spark, folder):
    return M.rating_bias_model(ratings(spark, folder))


def rating_factor_model(spark, folder):
    return M.rating_factor_model(ratings(spark, folder))


def gender_from_ratings(spark, folder):
    return M.gender_from_ratings(ratings(spark, folder), raters(spark, folder))
