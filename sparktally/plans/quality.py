"""Data-quality checks on the ratings, users and films tables.

They find what the reports would silently absorb: repeated dimension keys
that multiply joined rows, ratings pointing at unknown users or films, and
repeated or re-rated rows.  Each is one aggregation (map-side combined) or
a join against the distinct keys of a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.plans.ratings import RATING_COLUMNS

QUALITY_CHECKS = ("total", "null_rating", "rating_out_of_range", "null_rated_at",
                  "unknown_user", "unknown_film", "repeated_row", "re_rated")


def film_listing_conflicts(films: DataFrame) -> DataFrame:
    """``(movie_id, listings, variants)`` for ids listed more than once."""
    return (films.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.countDistinct(F.struct("title", "genres")).alias("variants"))
            .where(F.col("listings") > 1))


def shared_titles(films: DataFrame) -> DataFrame:
    """``(title, ids, smallest_id)`` for titles carried by several film ids."""
    return (films.groupBy("title")
            .agg(F.countDistinct("movie_id").alias("ids"), F.min("movie_id").alias("smallest_id"))
            .where(F.col("ids") > 1))


def rater_profile_conflicts(raters: DataFrame) -> DataFrame:
    """``(user_id, registrations, variants)`` for users registered more than once."""
    return (raters.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.countDistinct(F.struct("gender", "age", "occupation", "zip"))
                 .alias("variants"))
            .where(F.col("registrations") > 1))


def _with_known_flags(ratings: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    users = raters.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    titles = films.select("movie_id").distinct().withColumn("_known_film", F.lit(True))
    return (ratings.select(*RATING_COLUMNS)
            .join(titles, "movie_id", "left")
            .join(users, "user_id", "left")
            .withColumn("unknown_user", F.col("_known_user").isNull())
            .withColumn("unknown_film", F.col("_known_film").isNull())
            .drop("_known_user", "_known_film"))


def orphan_ratings(ratings: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """Rating rows whose user or film is unknown, with a flag for each lookup."""
    flagged = _with_known_flags(ratings, raters, films)
    return (flagged.where(F.col("unknown_user") | F.col("unknown_film"))
            .select(*RATING_COLUMNS, "unknown_user", "unknown_film"))


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """The distinct rating rows (all four columns equal, nulls equal to nulls)."""
    return ratings.select(*RATING_COLUMNS).dropDuplicates()


def rating_quality_report(ratings: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """``(check, rows)``: how many rating rows each quality check finds.

    Rows are first counted per distinct row (all four columns), then per
    (user, film) pair; both steps combine map-side, so repeated rows and a
    hot user or film shrink before any shuffle.  The per-row checks depend
    only on the row's values and are summed with the counts; the unknown
    user and film checks join the pairs, not the rows, to the dimension
    keys.  Distinct rows and pairs are the group counts of the two steps,
    with no row-multiplying distinct aggregate.
    """
    r, n = F.col("rating"), F.col("n")
    rows = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    pairs = rows.groupBy("user_id", "movie_id").agg(
        F.sum(n).alias("n"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(r.isNull(), n)).alias("null_rating"),
        F.sum(F.when(r.isNotNull() & ~r.between(1, 5), n)).alias("rating_out_of_range"),
        F.sum(F.when(F.col("rated_at").isNull(), n)).alias("null_rated_at"))
    users = raters.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    titles = films.select("movie_id").distinct().withColumn("_known_film", F.lit(True))
    flagged = pairs.join(titles, "movie_id", "left").join(users, "user_id", "left")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    counts = flagged.agg(
        total(n).alias("total"),
        total("null_rating").alias("null_rating"),
        total("rating_out_of_range").alias("rating_out_of_range"),
        total("null_rated_at").alias("null_rated_at"),
        total(F.when(F.col("_known_user").isNull(), n)).alias("unknown_user"),
        total(F.when(F.col("_known_film").isNull(), n)).alias("unknown_film"),
        (total(n) - total("distinct_rows")).alias("repeated_row"),
        (total(n) - F.count(F.lit(1))).alias("re_rated"))
    stack = ", ".join(f"'{c}', `{c}`" for c in QUALITY_CHECKS)
    return counts.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) as (check, rows)")


def clean_raters(raters: DataFrame) -> DataFrame:
    """One profile per user with normalised gender and postal code.

    * gender: trimmed and upper-cased; only ``M`` and ``F`` are kept, other
      values become null;
    * zip: trimmed, upper-cased, blank as null; a 4-digit code regains its
      leading zero, ``12345-6789`` and foreign codes are kept as they are;
    * a user registered more than once keeps the most complete registration,
      ties broken by the smallest values, and ``registrations`` counts them.
    """
    g = F.upper(F.trim(F.col("gender")))
    gender = F.when(g.isin("M", "F"), g)
    z = F.upper(F.regexp_replace(F.col("zip"), r"^\s+|\s+\z", ""))
    zip_code = (F.when((z == "") | z.isNull(), F.lit(None).cast("string"))
                 .when(z.rlike(r"^[0-9]{4}\z"), F.concat(F.lit("0"), z))
                 .otherwise(z))
    cleaned = raters.select("user_id", gender.alias("gender"), "age", "occupation",
                            zip_code.alias("zip"))
    filled = sum((F.col(c).isNotNull().cast("int") for c in ["gender", "age", "occupation", "zip"]),
                 F.lit(0))
    best = cleaned.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.min(F.struct((-filled).alias("missing"), "gender", "age", "occupation", "zip"))
        .alias("p"))
    return best.select("user_id", "p.gender", "p.age", "p.occupation", "p.zip", "registrations")
