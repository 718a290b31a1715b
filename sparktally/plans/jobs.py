"""The ratings job from files to files.

``read_ratings_files`` reads the three headerless ``::`` files with their
declared schemas.  ``movie_rating_reports`` runs the whole job: join, keep
actively rated films, and write the five reports as CSV files with headers.
Rating moments of the actively rated films feed all five reports and are
persisted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.plans import ratings as R
from sparktally.sources.delimited import (
    MOVIES_FILE_SCHEMA,
    RATINGS_FILE_SCHEMA,
    USERS_FILE_SCHEMA,
    read_delimited,
)
from sparktally.sources.sinks import read_csv, write_reports

REPORT_NAMES = ("ratingsByGender", "topFemale", "genderDisagreements",
                "topRatedByGenre", "mostDiverseByGenre")
# Row order of each written report, as (column, ascending) pairs.
REPORT_ORDERS = {
    "ratingsByGender": [("title", True)],
    "topFemale": [("rating", False), ("title", True)],
    "genderDisagreements": [("diff", True), ("title", True)],
    "topRatedByGenre": [("genre", True), ("rating", False), ("title", True)],
    "mostDiverseByGenre": [("genre", True), ("devRating", False), ("title", True)],
}


def read_ratings_files(spark: SparkSession, ratings_path: str, users_path: str,
                       movies_path: str, sep: str = "::",
                       encoding: str = "UTF-8") -> dict[str, DataFrame]:
    """The ratings, users and movies files as typed tables."""
    return {
        "ratings": read_delimited(spark, ratings_path, RATINGS_FILE_SCHEMA, sep, encoding),
        "users": read_delimited(spark, users_path, USERS_FILE_SCHEMA, sep, encoding),
        "movies": read_delimited(spark, movies_path, MOVIES_FILE_SCHEMA, sep, encoding),
    }


def rating_reports(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                   min_ratings: int = 100, top: int = 10,
                   div: int = 5) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The shared rating moments and the five reports built on them.

    The moments (one row per film, title, genre list and gender of the
    actively rated films) are all the reports need; they are small, so
    sharing them between the five writes costs little memory at any scale.
    """
    for name, value in (("min_ratings", min_ratings), ("top", top), ("div", div)):
        R.check_count(name, value)
    shared = R.report_moments(ratings, users, movies, ["gender"], ["title", "genres"],
                              min_ratings)
    by_gender = R.ratings_by_gender_from_moments(shared)
    stats = R.genre_title_stats_from_moments(shared)
    reports = {
        "ratingsByGender": by_gender,
        "topFemale": R.top_female(by_gender, top),
        "genderDisagreements": R.gender_disagreements(by_gender),
        "topRatedByGenre": R.top_rated_by_genre(stats, top),
        "mostDiverseByGenre": R.most_diverse_by_genre(stats, div),
    }
    return shared, reports


def movie_rating_reports(spark: SparkSession, ratings_path: str, users_path: str,
                         movies_path: str, out_dir: str, min_ratings: int = 100,
                         top: int = 10, div: int = 5) -> DataFrame:
    """Run the ratings job and write ``<out_dir>/<report>.csv`` for each report.

    Earlier report files are replaced.  Returns ``(report, rows)``: the data
    rows of each written file, counted by reading the files back.
    """
    tables = read_ratings_files(spark, ratings_path, users_path, movies_path)
    shared, reports = rating_reports(tables["ratings"], tables["users"], tables["movies"],
                                     min_ratings, top, div)
    paths = write_reports(reports, out_dir, shared=shared, orders=REPORT_ORDERS)
    counts = None
    for name in REPORT_NAMES:
        written = read_csv(spark, paths[name], reports[name].schema)
        row = written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts
