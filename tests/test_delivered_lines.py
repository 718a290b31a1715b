"""Delivered lines counted once by a stream, and text lines placed without a shuffle.  All lines are made up."""

from __future__ import annotations

import contextlib
import io
import random

import numpy as np

from sparktally.sources.text import read_text_lines
from sparktally.streaming import drops


def test_ranges_hold_the_numbers_added():
    pick = random.Random(3)
    firsts = lasts = np.array([], np.int64)
    held: set[int] = set()
    for _ in range(40):
        new = {pick.randrange(200) for _ in range(8)} - held
        if new:
            firsts, lasts = drops.add_to_ranges(firsts, lasts, np.array(sorted(new, key=str)))
        held |= new
        assert [n for a, b in zip(firsts, lasts) for n in range(a, b + 1)] == sorted(held)
        assert all(firsts[1:] > lasts[:-1] + 1)


def test_redelivered_lines_add_nothing_after_a_restart(spark, scratch):
    lines = [(f, n, f"{n % 50}::{f}::3::{n}") for f in ("7", "8") for n in range(1, 301)]
    # The last row lies in a stretch of its own.
    deliveries = [lines[:200] + lines[:20], lines[100:450], lines + [("8", drops.STRETCH, "bad")]]
    sizes = []
    for delivered in deliveries:
        spark.createDataFrame(delivered, drops.DROPS_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        job = drops.DropIngestStream(f"{scratch}/out")
        query = job.start(spark, f"{scratch}/in", f"{scratch}/progress")
        query.awaitTermination()
        states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
        sizes.append((job.accepted_rows(spark).count(), states[-1]))
    assert sizes == [(200, 1), (450, 2), (600, 3)]
    assert sorted(r["line_no"] for r in job.accepted_rows(spark).where("file_name = '8'").collect()) == list(range(1, 301))
    assert [r["line"] for r in job.quarantined_rows(spark).collect()] == ["bad"]


def test_text_lines_are_not_shuffled(spark, scratch):
    spark.range(2000).selectExpr("repeat('x', cast(id % 90 as int))").coalesce(2).write.text(f"{scratch}/text")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        read_text_lines(spark, f"{scratch}/text").explain("simple")
    exchanges = [line for line in plan.getvalue().splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("_block" in line or "_file" in line for line in exchanges)
    assert "BroadcastHashJoin" in plan.getvalue() and "SortMergeJoin" not in plan.getvalue()
