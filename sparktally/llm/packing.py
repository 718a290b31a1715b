"""Pack tokenized documents into sequences of a fixed length.

Documents are placed one by one, largest first, where they leave the sum of squares smallest: the
number of open sequences with each residual gap, squared and added up over all gaps.  That keeps gaps
of many sizes at hand, so that later documents find one that they fill.

Spark deals the documents into groups of bounded size, and each is packed by itself.  Sequences that
are full then stay as they are; the documents of the others are dealt anew, with those of other
groups, until one group is left.
"""

from __future__ import annotations

import array
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.tables import written
from sparktally.llm.text_batches import map_texts

#: How byte-level BPE vocabularies of 50,000 tokens split a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Documents that are packed together.
GROUP_DOCS = 4_000
#: A sequence with at most this share of its length free counts as full.
SLACK = 1 / 64
#: Dealing anew ends when it leaves more than this share of the documents in sequences that are not full.
LEAST_GAIN = 0.8


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], end: Sequence[int] = (),
                     keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """``ids`` of every whole text, followed by ``end``, beside the columns in ``keep``.

    The ids are packed as little-endian unsigned 32-bit integers.  A null text counts as empty, and the
    strings of special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make_work():
        import tiktoken

        def encoding(pattern):
            return tiktoken.Encoding("documents", pat_str=pattern, mergeable_ranks=shared.value,
                                     special_tokens={}).encode_ordinary

        # Where no white space follows other white space, looking ahead changes nothing and takes longer.
        exact, plain = encoding(SPLIT_PATTERN), encoding(SPLIT_PATTERN.replace(r"|\s+(?!\S)", ""))
        several = re.compile(r"\s\s|\s\Z").search

        def encode(texts: list[str]):
            return [[array.array("I", [*(exact if several(text) else plain)(text), *end]).tobytes()
                     for text in texts]]

        return encode

    return map_texts(docs, make_work, "ids binary", keep, text_col)


def cut_pieces(encoded: DataFrame, capacity: int) -> DataFrame:
    """Rows with more than ``capacity`` ids as several rows of exactly so many, the first maybe shorter.

    ``ids`` become those of the piece, and ``piece`` (from 0), ``start`` and ``length`` say which they are.
    A row without ids has no piece.
    """
    total = (F.octet_length("ids") / 4).cast("long")
    first = F.pmod(total - 1, F.lit(capacity)) + 1

    def piece(i):
        start = F.when(i == 0, F.lit(0)).otherwise(first + (i - 1) * capacity).cast("long")
        length = F.when(i == 0, first).otherwise(F.lit(capacity)).cast("long")
        ids = F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (length * 4).cast("int"))
        return F.struct(i.cast("int").alias("piece"), start.alias("start"), length.alias("length"), ids.alias("ids"))

    pieces = F.transform(F.sequence(F.lit(0), F.ceil(total / capacity) - 1), piece)
    return (encoded.where(total > 0).withColumn("ids", F.explode(pieces))
            .select(*[c for c in encoded.columns if c != "ids"], "ids.*"))


def least_squares_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every length, which are from 1 to ``capacity``, placed in the order given.

    Of equally good gaps the smallest is taken, and an open bin before a new one.
    """
    gaps = np.zeros(capacity + 1, np.int64)  # open bins by residual gap
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, made = np.empty(len(lengths), np.int64), 0
    for item, length in enumerate(lengths.tolist()):
        gap, chosen = capacity, made
        if length < capacity and (candidates := gaps[length:capacity]).any():
            # A bin leaves one gap for a smaller one; a filled bin leaves its gap for none.
            change = 2 * (gaps[:capacity - length] - candidates) + 2
            change[0] = 1 - 2 * gaps[length]
            change[candidates == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
            if change[best] <= 2 * gaps[capacity - length] + 1:
                gap = length + best
                chosen = open_bins[gap].pop()
                gaps[gap] -= 1
        if chosen == made:
            made += 1
        if gap > length:
            open_bins[gap - length].append(chosen)
            gaps[gap - length] += 1
        bins[item] = chosen
    return bins


def _pack_group(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    rows = rows.sort_values(["_length", "_row"], ascending=[False, True])
    bins = least_squares_bins(rows["_length"].to_numpy(), capacity)
    rows = rows.assign(_bin=bins).sort_values("_bin", kind="stable")
    filled = rows.groupby("_bin")["_length"]
    return rows.assign(_offset=filled.cumsum() - rows["_length"], _free=capacity - filled.transform("sum"))


def pack_sequences(pieces: DataFrame, capacity: int, length_col: str = "length",
                   group_docs: int = GROUP_DOCS) -> DataFrame:
    """Put every row of ``pieces`` into a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset``, the tokens before the row in its sequence, and replaces columns of
    these names.  Rows are packed by their length alone, so repeated rows and null ids do not matter.
    A length that is null, below 1 or above ``capacity`` fits nowhere and raises an error.
    """
    length = F.col(length_col).cast("long")
    fits = F.coalesce(length.between(1, capacity), F.lit(False))
    named = pieces.drop("sequence_id", "offset")
    # Stored with a number for each row, so that a repeated task deals the rows alike.
    rows = written(named.select(
        F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("_row"),
        F.when(fits, length).otherwise(F.raise_error(F.lit("a piece does not fit a sequence"))).alias("_length")),
        "pieces")
    # A full piece is a sequence of its own, under a number that no group uses.
    whole = F.col("_length") == capacity
    packed = rows.where(whole).select("_row", (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left = rows.where(~whole).select("_row", "_length")
    count, deal = left.count(), 0
    while count:
        groups = max(1, round(count / group_docs))
        group = F.pmod(F.xxhash64("_row", F.lit(deal)), F.lit(groups))
        placed = written(
            left.withColumn("_group", group).groupBy("_group").applyInPandas(
                lambda part: _pack_group(part, capacity),
                "_row long, _length long, _group long, _bin long, _offset long, _free long"), "packed")
        full = F.col("_free") <= int(capacity * SLACK)
        open_rows = placed.where(~full).count()
        # The number of the deal, of the group and of the bin make one number.
        number = (F.lit(deal).cast("long") * 2 ** 40 + F.col("_group")) * 2 ** 16 + F.col("_bin")
        last = groups == 1 or open_rows > LEAST_GAIN * count
        packed = packed.unionAll((placed if last else placed.where(full)).select(
            "_row", number.alias("sequence_id"), F.col("_offset").alias("offset")))
        left = placed.where(~full).select("_row", "_length")
        count, deal = 0 if last else open_rows, deal + 1
    return rows.join(packed, "_row").select("piece.*", "sequence_id", "offset")
