"""Ratings along time: films at the end of each month, and what was known before each rating."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Seconds (90 days) that are summed up together before running totals are taken over a film's or user's whole time.
BLOCK = 90 * 86_400


def _month_number(month: str) -> int:
    parsed = datetime.strptime(month, "%Y-%m")
    return parsed.year * 12 + parsed.month - 1


def _month_start(number: int) -> int:
    return int(datetime(number // 12, number % 12 + 1, 1, tzinfo=timezone.utc).timestamp())


def film_standing_by_month(history: DataFrame, first_month: str = "2019-01",
                           last_month: str = "2025-03") -> DataFrame:
    """``(month, movie_id, raters, rating)``: every film by its ratings that are current when a month ends.

    ``history`` has the rows of ``rating_history``.  Each rating adds to the month in which it
    became current and takes off again in the month that ended it, so ratings are not repeated for the months
    between.  Months are calendar months in UTC, both ends included.
    """
    first, last = _month_number(first_month), _month_number(last_month)
    if first > last:
        raise ValueError(f"{first_month} lies after {last_month}")
    start, end = _month_start(first), _month_start(last + 1)

    def month(time: str) -> Column:
        # Times outside the months asked for need not be valid dates.
        at = F.greatest(F.least(F.coalesce(time, F.lit(start)), F.lit(end)), F.lit(start))
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(at / 86_400).cast("int"))
        return F.year(day) * 12 + F.month(day) - 1

    rating = F.col("rating").cast("long")
    came = F.struct(month("valid_from").alias("number"), F.lit(1).alias("raters"), rating.alias("total"))
    went = F.struct(month("valid_to").alias("number"), F.lit(-1).alias("raters"), (-rating).alias("total"))
    steps = F.when(F.col("valid_to").isNull(), F.array(came)).otherwise(F.array(came, went))
    changes = (history.select("movie_id", F.explode(steps).alias("step")).select("movie_id", "step.*")
               .where(F.col("number") <= last).groupBy("movie_id", "number")
               .agg(F.sum("raters").alias("raters"), F.sum("total").alias("total")))
    order = Window.partitionBy("movie_id").orderBy("number")
    until = F.coalesce(F.lead("number").over(order) - 1, F.lit(last))
    standing = (changes.select("movie_id", F.sequence("number", until).alias("numbers"), F.sum("raters").over(order).alias("raters"),
                               F.sum("total").over(order).alias("total"))
                .where(F.col("raters") > 0).withColumn("number", F.explode("numbers")))
    name = F.format_string("%04d-%02d", F.floor(F.col("number") / 12), F.col("number") % 12 + 1)
    return standing.select(
        name.alias("month"), "movie_id", "raters", (F.col("total") / F.col("raters")).alias("rating"))


def _with_known(rows: DataFrame, valid: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``{name}_ratings`` and ``{name}_mean``: the ratings in ``valid`` of the same ``key`` before each row's second.

    Running totals go over the rows of one key and block, and over the few blocks of a key, so no task holds
    all ratings of a frequent key.  ``rows`` are shuffled once at most; blocks come to them.
    """
    def before(column: str, *keys: str, order: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(order)
        return F.coalesce(F.sum(column).over(window.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))

    blocks = valid.groupBy(key, "block").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    earlier = blocks.select(key, "block", before("n", key, order="block").alias("n_blocks"),
                            before("total", key, order="block").alias("total_blocks"))
    within = rows.withColumn("one", F.lit(1)).withColumns({
        "n": before("one", key, "block", order="rated_at"), "total": before("rating", key, "block", order="rated_at")})
    n, total = F.col("n") + F.col("n_blocks"), F.col("total") + F.col("total_blocks")
    return within.join(earlier, [key, "block"]).select(
        *rows.columns, n.alias(f"{name}_ratings"), F.when(n > 0, total / n).alias(f"{name}_mean"))


def point_in_time_features(ratings: DataFrame) -> DataFrame:
    """Every rating with the number and mean of the earlier ratings of its film and by its user.

    Uses ratings from 1 to 5 with a time; equal rows count once.  Ratings of the same second do not see each
    other, and a mean over none is null.
    """
    valid = (ratings.where(F.col("rating").between(1, 5) & F.col("rated_at").isNotNull())
             .select("user_id", "movie_id", "rating", "rated_at", F.floor(F.col("rated_at") / BLOCK).alias("block"))
             # Equal rows meet where the totals of their film are taken, so both need one shuffle.
             .repartition("movie_id", "block").distinct())
    return _with_known(_with_known(valid, valid, "movie_id", "film"), valid, "user_id", "user").drop("block")
