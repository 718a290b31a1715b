"""Exact deduplication against a persistent index of text digests.

Texts count as equal when they are identical after every ASCII white-space
character is deleted.  The index is a Parquet table bucketed and sorted by the
SHA-256 digest of that normalised text.  A new batch is reduced to one row per
digest, digests the index knows are removed by a sort-merge anti-join that reads
the index without shuffling it, and the rest are appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.tables import written

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Digests that one bucket is meant for, about 75 MB.
BUCKET_DIGESTS = 1_000_000
#: Buckets of a small index, so that many tasks share its work.
LEAST_BUCKETS = 64


def buckets_for(texts: int) -> int:
    """How many buckets an index needs that will hold ``texts`` digests."""
    return max(LEAST_BUCKETS, -(-texts // BUCKET_DIGESTS))


class DigestIndex:
    """Index of the texts seen so far, stored under ``path`` on shared storage.

    ``buckets`` is fixed when the index is created; take ``buckets_for`` the number
    of texts it will come to hold.  ``id_type`` is the SQL type of the ids.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = LEAST_BUCKETS,
                 id_type: str = "BIGINT"):
        self._spark = spark
        self._buckets = buckets
        self._table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self._table} (digest STRING, keep_id {id_type})
            USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
            LOCATION '{path}'""")

    def entries(self) -> DataFrame:
        """Rows ``(digest, keep_id)``, one per distinct text seen so far."""
        return self._spark.table(self._table)

    def deduplicate(self, docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
        """Judge every row of ``docs`` and add its new texts to the index.

        Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per
        input row.  Of equal texts new to the index, the one with the most code
        points stays, then the smallest id; null ids come last.  A text the index
        already holds keeps its earlier ``keep_id``.  ``group_size`` counts the
        rows of this batch with that text.

        A null text counts as empty.  Rows repeated under one id are one document
        and are judged alike.  A batch loaded again after a failure gets the same
        answer, because its own ids are then found in the index.
        """
        text = F.coalesce(F.col(text_col), F.lit(""))
        digests = written(docs.select(
            F.col(id_col).alias("doc_id"),
            F.char_length(text).alias("n_chars"),
            F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("digest")), "digests")

        preference = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"))
        groups = written(
            digests.groupBy("digest")
            .agg(F.min(preference).alias("first"), F.count("*").alias("group_size"))
            .select("digest", F.col("first.doc_id").alias("keep_id"), "group_size"),
            "digest-groups")

        fresh = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        (fresh.select("digest", "keep_id").repartition(self._buckets, "digest")
         .write.insertInto(self._table))

        # Stored first, so that both sides of the last join are shuffled and
        # adaptive execution can split a digest that holds many rows.
        standing = written(groups.drop("keep_id").join(self.entries().hint("merge"), "digest"),
                           "digest-standing")
        return digests.join(standing, "digest").select(
            "doc_id", "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"))
