"""Assign records to weighted shards by rendezvous hashing.

Every record draws one number per shard from a hash of its key and the shard's
number, and goes to the shard where it does best.  The draw for a shard does not
depend on the other shards, so adding one moves only the records it wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.tables import written


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard from 0 to ``len(weights) - 1`` that ``key`` belongs to.

    A shard's expected share of the keys is its weight over the sum of weights;
    weights must be positive.  Each shard's cost is exponentially distributed with
    its weight as the rate, and the least cost wins.  A null key is a key too.
    """
    def cost(shard: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
        uniform = (bits + F.lit(0.5)) * F.lit(2.0 ** -53)
        return F.struct((-F.log(uniform) / F.lit(float(weights[shard]))).alias("cost"),
                        F.lit(shard).alias("shard"))

    if len(weights) == 1:
        return F.lit(0)
    return F.least(*[cost(shard) for shard in range(len(weights))])["shard"]


def numbered_shards(rows: DataFrame, shard_col: str = "shard") -> DataFrame:
    """Add ``slot``, a gapless number from 0 for the rows of each shard.

    Rows are numbered within the split they were read from, and splits are set
    one after the other by their counts, so no task sorts a whole shard.
    """
    placed = written(rows.select(
        "*", F.spark_partition_id().alias("_split"),
        F.monotonically_increasing_id().alias("_place")), "shard-rows")
    group = [shard_col, "_split"]
    before = (Window.partitionBy(shard_col).orderBy("_split")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (placed.groupBy(*group).agg(F.count("*").alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .drop("_rows"))
    within = F.row_number().over(Window.partitionBy(*group).orderBy("_place"))
    return (placed.withColumn("_within", within).join(starts, group)
            .withColumn("slot", F.col("_start") + F.col("_within") - 1)
            .drop("_split", "_place", "_start", "_within"))


def shard_documents(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Shard, slot and size of every row of ``docs``.

    Returns ``(doc_id, size, text_crc32, law, shard, slot, grown_shard)``.  ``size``
    is the UTF-8 length of the text plus 1, and a null text counts as empty.
    ``grown_shard`` is the shard after one more of average weight is added.  Rows
    with the same id, or with no id, share a shard and get slots of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    grown = [*weights, sum(weights) / len(weights)]
    return numbered_shards(docs.select(
        key.alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, grown).alias("grown_shard"))).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
