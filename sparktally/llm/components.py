"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one type; their order, repeats, self-links and links with a
    null do not matter.  Returns ``(node, component)`` for every linked node but the smallest of its
    component, which stands for itself.

    Links are rewired until every node points at the smallest of its component: first
    the larger neighbours of each node move to its smallest neighbour, then the smaller ones.
    Each step needs the smallest neighbour only, never a list of neighbours, and is stored,
    so that adaptive execution can split the join for a node with very many links.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = written(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                    .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    state = _fingerprint(links)
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = written(both.groupBy("node").agg(
            F.least(F.min("other"), F.col("node")).alias("least")), "links-least")
        links = written(both.join(least, "node").where("other > node")
                        .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct(),
                        "links")

        least = written(links.groupBy("high").agg(F.min("low").alias("least")), "links-least")
        links = written(
            links.join(least, "high").where("low != least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionAll(least.select("high", F.col("least").alias("low"))).distinct(), "links")
        last, state = state, _fingerprint(links)
        if state == last:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                           F.sum(F.xxhash64("low", "high") % 1_000_003)).first())
