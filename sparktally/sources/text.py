"""Text-line readers.

``read_lines`` is the plain reader.  ``read_text_lines`` also returns, for
every line, its file (relative to the folder read), its 1-based line number
and the byte offset where it starts, the way a Hadoop text-line reader keys
its records.

Line numbers and offsets are derived without reading any file whole and without
shuffling its text: each task adds up the lines of its splits as it reads
them, and a split's start is the sum of the earlier splits of the same file (one
small row per split).  Lines are split
on ``\\n`` only, so a carriage return before it is counted in the offsets and
then removed from the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Input splits whose starts are broadcast at most, about 200 bytes each; with more, lines are shuffled to them.
MAX_BROADCAST_SPLITS = 1_000_000


def read_lines(spark: SparkSession, path: str | list[str], col: str = "line") -> DataFrame:
    """One row per text line of a file, a folder or a list of them."""
    return spark.read.text(path).withColumnRenamed("value", col)


def _root_marker(root: str) -> str:
    """The root's path as it appears inside file URIs, with a trailing slash."""
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme else os.path.abspath(root)
    return quote(path.rstrip("/"), safe="/:@!$&'()*;=,~") + "/"


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's byte offset and number, both from 0, within its split."""
    last, next_offset, next_no = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        file, block, size = batch.column("_file"), batch.column("_block"), batch.column("_bytes").to_numpy()
        first = np.ones(batch.num_rows, bool)
        changed = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1]))
        first[1:] = changed.to_numpy(zero_copy_only=False)
        first[0] = last != (file[0], block[0])
        row, before = np.arange(batch.num_rows), np.cumsum(size) - size
        # The row where the split of each row begins; -1 if that was in an earlier batch.
        head = np.maximum.accumulate(np.where(first, row, -1))
        offset = np.where(head < 0, before + next_offset, before - before[head])
        number = np.where(head < 0, row + next_no, row - head)
        last, next_offset, next_no = (file[-1], block[-1]), offset[-1] + size[-1], number[-1] + 1
        yield pa.RecordBatch.from_arrays([file, block, batch.column("_text"), pa.array(offset), pa.array(number)],
                                         names=["_file", "_block", "_text", "_split_offset", "_split_no"])


def read_text_lines(spark: SparkSession, root: str, file_col: str = "book",
                    offset_col: str = "line_offset", line_col: str = "line",
                    number_col: str | None = None) -> DataFrame:
    """Every line of every file under ``root`` (searched recursively).

    Columns: the file path relative to ``root``, the byte offset of the
    line start in its file, optionally the 1-based line number, and the line
    text without its line break.  Empty lines are rows with an empty string;
    a last line without a newline is still returned.
    """
    marker = _root_marker(root)
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    raw = files.select(F.col("value").alias("_text"),
                       F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.col("_metadata.file_size").alias("_size"),
                       (F.octet_length("value").cast("long") + 1).alias("_bytes"))
    lines = raw.drop("_size").mapInArrow(
        _places, "_file string, _block long, _text string, _split_offset long, _split_no long")

    splits = raw.groupBy("_file", "_block").agg(F.sum("_bytes").alias("_split_bytes"),
                                                F.first("_size").alias("_size"),
                                                F.count(F.lit(1)).alias("_split_lines"))
    earlier = Window.partitionBy("_file").orderBy("_block")
    # The reader drops a byte-order mark of 3 bytes, which then misses from the lines' sum.
    # A last line without a newline makes that sum one too large.
    missing = F.col("_size") - F.sum("_split_bytes").over(Window.partitionBy("_file"))
    starts = splits.select(
        "_file", "_block",
        (F.sum("_split_bytes").over(earlier) - F.col("_split_bytes")).alias("_start"),
        (F.sum("_split_lines").over(earlier) - F.col("_split_lines")).alias("_start_no"),
        F.when(missing >= 2, 3).otherwise(0).alias("_mark"))

    rel = F.col("_file").substr(F.instr("_file", marker) + F.lit(len(marker)),
                                F.lit(1 << 30))
    decoded = F.url_decode(F.regexp_replace(rel, r"\+", "%2B"))
    # Every file ends in one split, and all others fill a partition each.
    most_splits = len(files.inputFiles()) + files.rdd.getNumPartitions()
    out = lines.join(F.broadcast(starts) if most_splits <= MAX_BROADCAST_SPLITS else starts, ["_file", "_block"])
    place = F.col("_start") + F.col("_split_offset")
    cols = [decoded.alias(file_col),
            F.when(place > 0, place + F.col("_mark")).otherwise(0).cast("long").alias(offset_col)]
    if number_col:
        cols.append((F.col("_start_no") + F.col("_split_no") + 1).cast("long").alias(number_col))
    cols.append(F.regexp_replace("_text", r"\r\z", "").alias(line_col))
    return out.select(*cols)
