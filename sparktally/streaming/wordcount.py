"""Streaming word count: letter-token totals kept current as text lines arrive.

Lines are read from a folder of Parquet files as they land.  The counts are
a Structured Streaming aggregation on the word (its state lives in the
checkpoint folder); each micro-batch's changed totals go to a batch table,
and the current result is the newest total of every word.  Restarting with
the same checkpoint resumes from the recorded offsets and state, so no line
is counted twice or missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparktally.operators.tokenize import tokenize_letters
from sparktally.streaming.sinks import BatchTable

LINES_SCHEMA = "book string, line_offset bigint, line string"
RESULT_SCHEMA = "word string, count bigint"


def start_word_count_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                            result_path: str, schema: str = LINES_SCHEMA, col: str = "line",
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_dir)
    counts = (tokenize_letters(lines.select(col), col)
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    table = BatchTable(result_path)
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(table.write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_word_count_result(spark: SparkSession, result_path: str) -> DataFrame:
    """``(word, count)``: the current total of every word."""
    return BatchTable(result_path).read_latest(spark, ["word"], ["count"], RESULT_SCHEMA)
