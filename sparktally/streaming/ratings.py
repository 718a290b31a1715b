"""Streaming rating aggregates over rating rows arriving as Parquet files.

* per film: count and mean of non-null ratings, no lateness limit (the
  state holds one small row per film);
* per UTC day of ``rated_at``: an event-time day window with a watermark of
  ``lateness_days`` behind the latest time seen, so late rows within it still
  count in their own day and state for older days is released;
* per hour: appended once per hour window when the watermark passes it,
  rows later than the watermark discarded;
* per user session: each batch adds its parts of sessions, which are merged when
  they are read, so a rating may come any time late and no state is kept.

Results go to batch tables (see ``sinks``); progress and state live in the
checkpoint folder, so a restarted query resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparktally.plans.sessions import PIECES_SCHEMA, SESSION_GAP, merge_sessions, session_pieces
from sparktally.streaming.sinks import BatchTable

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at bigint"


def _reader(spark: SparkSession, source_dir: str, schema: str,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(df: DataFrame, mode: str, checkpoint_dir: str, table: BatchTable,
           available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir)
              .foreachBatch(table.write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_ratings_per_movie_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                                   result_path: str, schema: str = RATINGS_SCHEMA,
                                   available_now: bool = True,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    rows = _reader(spark, source_dir, schema, max_files_per_trigger)
    agg = (rows.where(F.col("rating").isNotNull()).groupBy("movie_id")
           .agg(F.count(F.lit(1)).alias("numRatings"),
                F.sum(F.col("rating").cast("long")).alias("total")))
    return _start(agg, "update", checkpoint_dir, BatchTable(result_path), available_now)


def read_ratings_per_movie(spark: SparkSession, result_path: str) -> DataFrame:
    """``(movie_id, numRatings, rating)`` as of the last processed batch."""
    latest = BatchTable(result_path).read_latest(
        spark, ["movie_id"], ["numRatings", "total"],
        "movie_id bigint, numRatings bigint, total bigint")
    return latest.select("movie_id", "numRatings",
                         (F.col("total").cast("double") / F.col("numRatings")).alias("rating"))


def start_daily_counts_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                              result_path: str, lateness_days: int = 31,
                              schema: str = RATINGS_SCHEMA, available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    rows = (_reader(spark, source_dir, schema, max_files_per_trigger)
            .where(F.col("rated_at").isNotNull())
            .withColumn("event_time", F.timestamp_seconds("rated_at"))
            .withWatermark("event_time", f"{int(lateness_days)} days"))
    agg = rows.groupBy(F.window("event_time", "1 day")).agg(
        F.count(F.lit(1)).alias("numRatings"),
        F.count("rating").alias("scored"),
        F.sum(F.col("rating").cast("long")).alias("total"))
    out = agg.select(F.col("window.start").alias("day_start"), "numRatings", "scored", "total")
    return _start(out, "update", checkpoint_dir, BatchTable(result_path), available_now)


def read_daily_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """``(day_start, numRatings, rating)`` per UTC day."""
    latest = BatchTable(result_path).read_latest(
        spark, ["day_start"], ["numRatings", "scored", "total"],
        "day_start timestamp, numRatings bigint, scored bigint, total bigint")
    return latest.select(
        "day_start", "numRatings",
        F.when(F.col("scored") > 0, F.col("total").cast("double") / F.col("scored"))
        .alias("rating"))


def start_hourly_counts_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                               result_path: str, watermark: str = "2 hours",
                               schema: str = RATINGS_SCHEMA, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    rows = (_reader(spark, source_dir, schema, max_files_per_trigger)
            .where(F.col("rated_at").isNotNull())
            .withColumn("event_time", F.timestamp_seconds("rated_at"))
            .withWatermark("event_time", watermark))
    agg = rows.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("numRatings"))
    out = agg.select(F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), "numRatings")
    return _start(out, "append", checkpoint_dir, BatchTable(result_path), available_now)


def read_hourly_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """``(window_start, window_end, numRatings)`` for every closed hour window."""
    return BatchTable(result_path).read_all(
        spark, "window_start timestamp, window_end timestamp, numRatings bigint")


def start_rating_sessions_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                                 result_path: str, gap: int = SESSION_GAP,
                                 schema: str = RATINGS_SCHEMA, available_now: bool = True,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    table = BatchTable(result_path)
    writer = (_reader(spark, source_dir, schema, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda rows, batch: table.write_batch(session_pieces(rows, gap), batch)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_rating_sessions(spark: SparkSession, result_path: str, gap: int = SESSION_GAP) -> DataFrame:
    """The sessions of all ratings so far, as ``rating_sessions`` gives them for a table.

    ``gap`` must be the one that the stream was started with.
    """
    return merge_sessions(BatchTable(result_path).read_all(spark, PIECES_SCHEMA), gap)
