"""Packing documents into sequences, against the tokenizer library and plain Python.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparktally.llm import jobs, packing


def _plain_bins(lengths, capacity):
    """Try every open gap and a new bin, and add up all squares each time."""
    open_bins, bins, made = [], [], 0
    for length in lengths:
        def squares(bins):
            counts = defaultdict(int)
            for gap, _ in bins:
                counts[gap] += gap > 0
            return sum(n * n for n in counts.values())

        options = []
        for gap in sorted({gap for gap, _ in open_bins if gap >= length}):
            at = max(i for i, (g, _) in enumerate(open_bins) if g == gap)
            after = open_bins[:at] + open_bins[at + 1:] + [(gap - length, open_bins[at][1])]
            options.append((squares(after), len(options), after))
        options.append((squares(open_bins + [(capacity - length, made)]), len(options),
                        open_bins + [(capacity - length, made)]))
        _, _, open_bins = min(options, key=lambda o: o[:2])
        bins.append(open_bins[-1][1])
        made = max(made, bins[-1] + 1)
    return bins


@pytest.mark.parametrize("capacity", [1, 7, 30])
def test_each_length_goes_where_squares_are_least(capacity):
    pick = random.Random(capacity)
    lengths = [pick.randint(1, capacity) for _ in range(200)]
    assert packing.least_squares_bins(np.array(lengths), capacity).tolist() == _plain_bins(lengths, capacity)


def _check(rows, texts):
    """The contract of a packed corpus; ``texts`` has (id, text) for every row."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = -(-len(ids) // 2048)
        stops = [len(ids) - 2048 * k for k in reversed(range(pieces))]
        for k, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append((doc, k, start, stop - start, zlib.crc32(np.array(ids[start:stop], "<u4").tobytes())))
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted((r[:5] for r in rows), key=key) == sorted(expected, key=key)

    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    return len(sequences) / -(-sum(r.length for r in rows) // 2048)


def test_odd_texts_are_packed_whole(spark):
    words = "river stone  cloud\n\n meadow's 42 ÄÖ 中文 \t end.".split(" ")
    pick = random.Random(3)
    texts = [(1, None), (2, ""), (2, ""), (None, "a b"), (3, " "), (4, "a  b \n c\n"), (5, "<|endoftext|> it's"),
             (6, " ".join(pick.choices(words, k=9000))), (7, "x" * 3000), (8, "ends with a blank ")]
    docs = spark.createDataFrame([(*t, 5) for t in texts], "doc_id long, text string, length int")
    _check(jobs.packed_documents(docs).collect(), texts)
    assert jobs.packed_documents(docs.limit(0)).count() == 0


def test_documents_table_fills_sequences(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    packed = jobs.pack_documents(spark, sf001)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert _check(packed.collect(), docs.select("doc_id", "text").collect()) < 1.06


def test_many_groups_waste_little(spark):
    rows = spark.range(20_000).select("id", (1 + F.pmod(F.xxhash64("id"), F.lit(90)) ** 2 / 9).cast("int").alias("size"))
    packed = packing.pack_sequences(rows, 1000, "size", group_docs=1000)
    total, used = packed.agg(F.sum("size"), F.count_distinct("sequence_id")).first()
    assert packed.select("id").distinct().count() == packed.count() == 20_000
    assert packed.groupBy("sequence_id").agg(F.sum("size").alias("n")).where("n > 1000").isEmpty()
    assert used * 1000 / total < 1.01
