"""An exactly-once result table for ``foreachBatch`` sinks.

Each micro-batch's output is written to its own partition ``batch=<id>``
with dynamic partition overwrite.  Structured Streaming replays a batch that
failed with the same id and the same input offsets, so the replay replaces
its own partition and nothing is counted twice; the checkpoint folder keeps
the offsets and any aggregation state, so a stopped query resumes where it
left off.

Two read modes:

* ``read_all``: every row ever written (append-style outputs);
* ``read_latest``: the row of the newest batch for each key (outputs of
  update-mode aggregations, whose rows are the new totals of changed keys).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class BatchTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.path))

    def _table(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def read_all(self, spark: SparkSession, schema: str) -> DataFrame:
        table = self._table(spark)
        if table is None:
            return spark.createDataFrame([], schema)
        cols = [c.split()[0] for c in schema.split(",")]
        return table.select(*cols)

    def read_latest(self, spark: SparkSession, keys: Sequence[str], values: Sequence[str],
                    schema: str) -> DataFrame:
        """Newest row per key: each value taken from the key's latest batch.

        A batch writes at most one row per key, so ``max_by`` over the batch
        id picks that row's values; it is a hash aggregate combined map-side.
        """
        table = self._table(spark)
        if table is None:
            return spark.createDataFrame([], schema)
        return table.groupBy(*keys).agg(*[F.max_by(v, "batch").alias(v) for v in values])
