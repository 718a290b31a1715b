"""Streaming delta load of raw rating lines, with quarantine.

Lines ``(file_name, line_no, line)`` are read as Parquet files land.  Each
delivered line is kept once across batches (a redelivered file may arrive much
later).  The state for that holds ranges of line numbers, so a whole file takes one
range for every ``STRETCH`` lines, and a large file is spread over tasks.  Each
micro-batch is then parsed once and its accepted and rejected lines are
written to two batch tables.  Lateness drops nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparktally.plans.drops import PARSED_COLUMNS, QUARANTINE_COLUMNS, split_rating_drops
from sparktally.streaming.sinks import BatchTable

DROPS_SCHEMA = "file_name string, line_no bigint, line string"
ACCEPTED_SCHEMA = ("file_name string, line_no bigint, user_id bigint, movie_id bigint, "
                   "rating int, rated_at bigint")
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"
#: Line numbers of a file that share one state.
STRETCH = 100_000


def add_to_ranges(firsts: np.ndarray, lasts: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ranges ``firsts[i]..lasts[i]`` that do not touch, joined with ``numbers``, which lie outside them."""
    firsts = np.sort(np.concatenate([firsts, numbers]))
    lasts = np.sort(np.concatenate([lasts, numbers]))
    gaps = firsts[1:] > lasts[:-1] + 1
    return firsts[np.append(True, gaps)], lasts[np.append(gaps, True)]


def _new_lines(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    firsts, lasts = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
    for batch in batches:
        batch = batch.drop_duplicates("line_no")
        numbers = batch["line_no"].to_numpy(np.int64)
        at = np.searchsorted(firsts, numbers, "right") - 1
        known = (at >= 0) & (numbers <= lasts[at]) if len(lasts) else np.zeros(len(numbers), bool)
        if not known.all():
            firsts, lasts = add_to_ranges(firsts, lasts, numbers[~known])
            yield batch.loc[~known, ["file_name", "line_no", "line"]]
    state.update((firsts.tolist(), lasts.tolist()))


def new_lines(lines: DataFrame) -> DataFrame:
    """The rows of a stream of delivered lines that did not come before."""
    stretches = lines.withColumn("stretch", F.floor(F.col("line_no") / STRETCH))
    return stretches.groupBy("file_name", "stretch").applyInPandasWithState(
        _new_lines, DROPS_SCHEMA, "firsts array<bigint>, lasts array<bigint>", "append", GroupStateTimeout.NoTimeout)


class DropIngestStream:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.accepted = BatchTable(f"{self.root}/accepted")
        self.rejected = BatchTable(f"{self.root}/quarantine")

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good, bad = split_rating_drops(batch)
            self.accepted.write_batch(good.select(*PARSED_COLUMNS), batch_id)
            self.rejected.write_batch(bad.select(*QUARANTINE_COLUMNS), batch_id)
        finally:
            batch.unpersist()

    def start(self, spark: SparkSession, source_dir: str, checkpoint_dir: str,
              schema: str = DROPS_SCHEMA, available_now: bool = True,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines = new_lines(reader.parquet(source_dir))
        writer = (lines.writeStream.outputMode("append")
                  .option("checkpointLocation", checkpoint_dir)
                  .foreachBatch(self._write))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def accepted_rows(self, spark: SparkSession) -> DataFrame:
        return self.accepted.read_all(spark, ACCEPTED_SCHEMA)

    def quarantined_rows(self, spark: SparkSession) -> DataFrame:
        return self.rejected.read_all(spark, QUARANTINE_SCHEMA)
