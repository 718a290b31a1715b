"""A stored word-count table that new text is folded into batch by batch.

The table is a folder of per-batch count partitions (``batch=<id>``); its
value is the sum over all partitions.  Folding in a batch writes only that
batch's counts, never recounting old text or rewriting the stored counts,
and the partition name records the batch id: merging an id already present
does nothing.  Reading sums the partitions with a map-side-combined
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sparktally.plans.wordcount import word_count


class WordCountStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _table(self) -> DataFrame | None:
        try:
            # Declared, as a batch id such as 01 would else be read as a number.
            return self.spark.read.schema("word string, count bigint, batch string").parquet(
                self.path)
        except AnalysisException:
            return None

    def has_batch(self, batch_id: str) -> bool:
        table = self._table()
        return table is not None and table.where(F.col("batch") == str(batch_id)).limit(1).count() > 0

    def merge_counts(self, counts: DataFrame, batch_id: str) -> bool:
        """Fold ``(word, count)`` rows in as batch ``batch_id``; False if already merged."""
        if self.has_batch(batch_id):
            return False
        (counts.select("word", F.col("count").cast("long").alias("count"))
         .withColumn("batch", F.lit(str(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.path))
        return True

    def merge_lines(self, lines: DataFrame, batch_id: str, col: str = "line") -> bool:
        """Count the letter tokens of new lines and fold them in as one batch."""
        return self.merge_counts(word_count(lines, col), batch_id)

    def batches(self) -> DataFrame:
        table = self._table()
        if table is None:
            return self.spark.createDataFrame([], "batch string")
        return table.select("batch").distinct()

    def read(self) -> DataFrame:
        """``(word, count)``: the stored totals."""
        table = self._table()
        if table is None:
            return self.spark.createDataFrame([], "word string, count bigint")
        return table.groupBy("word").agg(F.sum("count").cast("long").alias("count"))
