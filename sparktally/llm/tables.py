"""Intermediate tables on the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparktally.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and return the stored table.

    The table cuts the lineage: what follows reads files that outlive any
    executor, and steps that use it twice do not compute it twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
