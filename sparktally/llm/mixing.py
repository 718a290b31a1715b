"""Mix sources to target weights with a token budget for every node of a tree.

Documents hang on the leaves of a tree of labels, such as domain, language and
source.  The budget flows from the root to the leaves in proportion to the target
weights.  A node never gets more than its documents can supply in the allowed number
of epochs; what it cannot use goes to its siblings first and, once they are full, to the
siblings of its parent.  Each leaf then takes whole epochs of its documents and a prefix
of one more, in an order shuffled by a seed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.tables import written

#: Rows of a leaf that are ordered together when its prefix is cut.
SLICE_ROWS = 10_000


def word_tokens(text: Column) -> Column:
    """Number of white-space separated words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\s]+")), F.lit(0)).cast("long")


def leaf_budgets(supply: DataFrame, levels: Sequence[str], weights: Mapping[str, float],
                 budget_share: float, max_epochs: int) -> DataFrame:
    """Tokens granted to every leaf.

    ``supply`` has one row per leaf with ``levels`` and ``tokens``.  ``weights`` maps a
    node's path, its labels joined by ``/``, to its weight among its siblings; nodes not
    named weigh 1, and a weight of 0 shuts a node out.  The budget is ``budget_share`` of all tokens.
    """
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    granted = supply.agg((F.sum("tokens") * F.lit(budget_share)).alias("granted"))
    for depth in range(1, len(levels) + 1):
        parents, keys = list(levels[:depth - 1]), list(levels[:depth])
        weight = F.coalesce(table[F.concat_ws("/", *keys)], F.lit(1.0)) if weights else F.lit(1.0)
        nodes = (supply.groupBy(*keys)
                 .agg((F.sum("tokens") * max_epochs).cast("double").alias("room"))
                 .withColumn("weight", weight)
                 .withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0)))
        nodes = nodes.join(granted, parents) if parents else nodes.crossJoin(F.broadcast(granted))
        # Siblings fill up in the order of room per weight.  The level that the
        # others share is highest just before the first that stays open.
        order = (Window.partitionBy(*parents)
                 .orderBy(F.when(F.col("weight") > 0, F.col("room") / F.col("weight"))
                          .asc_nulls_last(), levels[depth - 1]))
        used = F.coalesce(F.sum("room").over(
            order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        level = F.when(open_weight > 0, (F.col("granted") - used) / open_weight)
        granted = (nodes.withColumn("level", level)
                   .withColumn("level", F.max("level").over(Window.partitionBy(*parents)))
                   .select(*keys, F.least("room", F.coalesce(F.col("weight") * F.col("level"),
                                                            F.lit(0.0))).alias("granted")))
    return granted


def _position(id_col: str, seed: int, epoch: Column) -> Column:
    """Where a document stands in the shuffled order of an epoch, from 0 to 1."""
    bits = F.shiftrightunsigned(F.xxhash64(F.col(id_col).cast("string"), F.lit(seed), epoch), 11)
    return bits * F.lit(2.0 ** -53)


def mixing_plan(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, float],
                tokens: Column, budget_share: float = 1.0, max_epochs: int = 4, seed: int = 0,
                id_col: str = "doc_id") -> DataFrame:
    """One row per leaf: its labels, ``supply``, ``granted``, ``epochs`` and ``cutoff``.

    A leaf's documents are used ``epochs`` times whole, and once more as far as they stand
    before ``cutoff`` in the next epoch's order.  The document that reaches the budget is
    included, so a leaf exceeds its grant by less than one document.  A null label is the
    label ``(none)``.
    """
    names = list(levels)
    rows = written(docs.select(F.col(id_col).alias("id"), tokens.alias("tokens"),
                               *[_label(levels[n]).alias(n) for n in names]), "mixing-rows")
    supply = written(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"),
                                              F.count("*").alias("rows")), "mixing-supply")
    plan = written(
        supply.join(leaf_budgets(supply, names, weights, budget_share, max_epochs), names)
        .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("granted") / F.col("tokens")))
                    .otherwise(0).cast("int"))
        .withColumn("rest", F.col("granted") - F.col("epochs") * F.col("tokens"))
        .withColumn("slices", F.ceil(F.col("rows") / SLICE_ROWS)), "mixing-budgets")

    # The prefix is cut slice by slice: sums of slices place each slice, and only
    # rows of one slice are ordered among themselves.
    placed = (rows.join(plan.select(*names, "epochs", "rest", "slices"), names)
              .withColumn("position", _position("id", seed, F.col("epochs")))
              .withColumn("slice", F.floor(F.col("position") * F.col("slices"))))
    part = [*names, "slice"]
    before = (Window.partitionBy(*names).orderBy("slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (placed.groupBy(*part).agg(F.sum("tokens").alias("in_slice"))
              .withColumn("start", F.coalesce(F.sum("in_slice").over(before), F.lit(0))))
    within = (Window.partitionBy(*part).orderBy("position")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    cutoffs = (placed.withColumn("used", F.sum("tokens").over(within) - F.col("tokens"))
               .join(starts, part)
               .where(F.col("start") + F.col("used") < F.col("rest"))
               .groupBy(*names).agg(F.max("position").alias("cutoff")))
    return plan.join(cutoffs, names, "left").select(
        *names, F.col("tokens").alias("supply"), "granted", "epochs", "cutoff")


def _label(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit("(none)"))


def draw_mixture(docs: DataFrame, plan: DataFrame, levels: Mapping[str, Column], seed: int = 0,
                 id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as the plan uses them, with their leaf and epoch.

    Adds the struct ``mixture`` with the labels and ``epoch``; a row used in several epochs
    occurs once for each.  Use the levels and the seed the plan was made with.
    """
    names = list(levels)
    plan = plan.select(F.struct(*names).alias("_leaf"), F.col("epochs").alias("_epochs"),
                       F.col("cutoff").alias("_cutoff"))
    leaf = F.struct(*[_label(levels[n]).alias(n) for n in names])
    once_more = F.coalesce(_position(id_col, seed, F.col("_epochs")) <= F.col("_cutoff"), F.lit(False))
    uses = F.col("_epochs") + once_more.cast("int")
    return (docs.withColumn("_leaf", leaf).join(plan, "_leaf")
            .where(uses > 0)
            .withColumn("_epoch", F.explode(F.sequence(F.lit(0), uses - 1)))
            .withColumn("mixture", F.struct("_leaf.*", F.col("_epoch").alias("epoch")))
            .drop("_leaf", "_epochs", "_cutoff", "_epoch"))
