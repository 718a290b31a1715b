"""Hard negatives against a search of all vectors.  Vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktally.llm import jobs
from sparktally.llm.hard_negatives import CoverTree, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, block int"


def _plain(rows, every=100):
    """All scores of every anchor, in plain Python."""
    rows = [r for r in {r[0]: r for r in rows}.values()
            if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])]
    mined = set()
    for anchor, vector, label in (r[:3] for r in rows if r[0] % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own)
                        for i, other, own in (r[:3] for r in rows) if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top]
            mined |= {(anchor, positive, rank, i, int(-top), int(-score))
                      for rank, (score, i, _) in enumerate(hard[:5], 1)}
    return mined


def _vectors(n, seed, size=6, reach=9):
    pick = random.Random(seed)
    return [(i, [float(pick.randint(-reach, reach)) for _ in range(size)], pick.randrange(3), "x", 0) for i in range(n)]


@pytest.mark.parametrize("block", [64, 4096])
def test_ties_and_odd_rows(spark, block):
    rows = _vectors(700, 1, reach=2)  # many equal scores
    same = [1.0, 2.0, 0.0, 1.0, 0.0, 2.0]
    rows += [(i, same, i % 2, "x", 0) for i in range(1000, 1300)]
    rows += [(1400, None, 1, "x", 0), (1500, [1.0, None], 1, "x", 0), (1600, [math.nan], 1, "x", 0),
             (1700, [math.inf] * 6, 1, "x", 0), (1800, same, None, "x", 0), (None, same, 1, "x", 0),
             (1900, [], 1, "x", 0), (2000, [3.0, 1.0], 2, "x", 0), (2000, [3.0, 1.0], 2, "x", 0),
             (2100, [0.0] * 6, 1, "x", 0), (2200, [-9.0] * 6, 0, "x", 0)]
    mined = jobs.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)) if block == 4096 else hard_negatives(
        spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0, block=block)
    found = mined.collect()
    assert {tuple(r) for r in found} == _plain(rows) and len(found) == len(_plain(rows))


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jobs.mine_hard_negatives(empty).collect() == []


def test_embeddings_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")))
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    found = {tuple(r) for r in jobs.mine_hard_negatives(table).collect()}
    assert found == _plain(rows) and found


def test_tree_skips_what_lies_outside_the_window():
    random_ = np.random.default_rng(0)
    centres = random_.normal(size=(40, 16)) * 100
    points = np.repeat(centres, 50, axis=0) + random_.normal(size=(2000, 16))
    tree = CoverTree.build(np.arange(2000), np.zeros(2000, np.int64), points, leaf=60)
    lowest, highest = tree.bounds(points[:1])
    exact = tree.vectors @ points[0]
    for node in range(len(tree.nodes["items"])):
        if items := tree.nodes["items"][node]:
            part = exact[tree.nodes["item"][node]:tree.nodes["item"][node] + items]
            assert lowest[0, node] <= part.min() and part.max() <= highest[0, node]
    leaves = tree.nodes["items"] > 0
    best = exact.max()
    assert (highest[0, leaves] >= 0.9 * best).sum() < leaves.sum() / 5
