"""Sittings in which users rate films.

Ratings of one user that lie at most ``gap`` seconds apart belong to one session.  All ratings within a
stretch of ``gap + 1`` seconds therefore do, and a plain aggregation turns each stretch into one piece.
Pieces may come from different batches and overlap; merging them gives the same sessions in any case.
A user has at most as many pieces as there are stretches in the time covered, however many ratings
they give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.operators.relational import partitions_for
from sparktally.plans.ratings import check_count

#: Seconds without a rating after which a new session starts.
SESSION_GAP = 1800
PIECES_SCHEMA = "user_id bigint, started_at bigint, ended_at bigint, ratings bigint, films array<bigint>"


def session_pieces(ratings: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Parts of sessions, with the columns of ``PIECES_SCHEMA``.  Ratings without a time are left out."""
    check_count("gap", gap)
    return (ratings.where(F.col("rated_at").isNotNull())
            .groupBy("user_id", F.floor(F.col("rated_at") / (gap + 1)).alias("stretch"))
            .agg(F.min("rated_at").alias("started_at"), F.max("rated_at").alias("ended_at"),
                 F.count("*").alias("ratings"), F.collect_set("movie_id").alias("films")).drop("stretch"))


def merge_sessions(pieces: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """``(user_id, started_at, ended_at, ratings, films)``, one row per session.

    ``ratings`` counts rows, repeated ones too, and ``films`` the different films among them.
    """
    order = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    last = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(last.isNull() | (F.col("started_at") > last + gap), F.col("started_at"))
    # A session can hold any number of ratings, so its films are counted as rows, not as one list.
    return (pieces.withColumn("starts", starts).withColumn("session", F.max("starts").over(order))
            .select("user_id", "session", "ended_at", "ratings", F.posexplode_outer("films").alias("at", "film"))
            .groupBy("user_id", F.col("session").alias("started_at"))
            .agg(F.max("ended_at").alias("ended_at"),
                 F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col("ratings")).otherwise(0)).alias("ratings"),
                 F.count_distinct("film").alias("films")))


def rating_sessions(ratings: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """The sessions of a table of ratings; see ``merge_sessions``."""
    # All steps are by user, and a large table is dealt to more tasks before the first.
    parts = partitions_for(ratings)
    return merge_sessions(session_pieces(ratings.repartition(*parts, "user_id") if parts else ratings, gap), gap)
