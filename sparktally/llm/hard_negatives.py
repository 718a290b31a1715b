"""Mine hard negatives: vectors of another label that score almost as high as a positive.

The score of two vectors is their inner product.  Candidates get one more component that brings
all of a block to one length, so that the highest score belongs to the nearest candidate, and are
put into a cover tree: every node has a centre and the radius that covers all below it.  By the
triangle inequality, both together bound the scores of everything below a node.  A search
takes nodes in order of their highest possible score, skips those outside its windows of scores, and
compares the vectors of the leaves that are left exactly.

Spark deals the candidates into blocks of similar vectors with one tree each; each block of queries
meets each tree, and the best of all trees are ranked together.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.tables import written
from sparktally.llm.text_batches import bound_batches

#: Candidates in a tree, and queries that search it at once.
BLOCK = 4096
QUERIES = 1024
#: Most vectors in a leaf, and most children of a node.
LEAF = 256
#: Groups of queries that are sent to all trees at once.
SENT = 16
CHILDREN = 16
#: Most vectors that stand for the cells from which blocks are cut.
CELLS = 256

_NODES = {"centre": np.int32, "radius": np.float64, "child": np.int32, "children": np.int32,
          "item": np.int32, "items": np.int32}


class CoverTree:
    """Arrays of nodes over arrays of ``ids``, ``labels`` and ``vectors``, which the tree puts in order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, nodes: dict[str, np.ndarray]):
        self.ids, self.labels, self.vectors, self.nodes = ids, labels, vectors, nodes
        # All candidates end on one sphere once the missing length is a component of its own.
        self.square = (vectors ** 2).sum(axis=1).max(initial=0)

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF) -> CoverTree:
        squares = (vectors ** 2).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])

        def distances(members, centre):
            return np.sqrt(((points[members] - points[centre]) ** 2).sum(axis=1))

        nodes = []
        order, placed = np.empty(len(ids), np.int64), 0
        everything = np.arange(len(ids))
        queue = [(0, everything, distances(everything, 0))]
        for centre, members, away in queue:
            node = {"centre": centre, "radius": away.max(), "child": len(queue), "children": 0,
                    "item": placed, "items": 0}
            if len(members) <= leaf or not node["radius"]:
                order[placed:placed + len(members)] = members
                node["items"] = len(members)
                placed += len(members)
            else:
                # The farthest vector becomes a centre until all are within half of the radius.
                centres, nearest = [centre], np.zeros(len(members), np.int64)
                most = min(CHILDREN, math.ceil(2 * len(members) / leaf))
                while len(centres) < most and away.max() > node["radius"] / 2:
                    centres.append(members[away.argmax()])
                    other = distances(members, centres[-1])
                    nearest[other < away] = len(centres) - 1
                    away = np.minimum(away, other)
                queue += [(c, members[nearest == i], away[nearest == i]) for i, c in enumerate(centres)]
                node["children"] = len(centres)
            nodes.append(node)
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        columns = {name: np.array([node[name] for node in nodes], kind) for name, kind in _NODES.items()}
        columns["centre"] = place[columns["centre"]].astype(np.int32)
        return cls(ids[order], labels[order], vectors[order], columns)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest scores that each query can have below each node."""
        both = (queries ** 2).sum(axis=1)[:, None] + self.square
        away = np.sqrt(np.maximum(both - 2 * queries @ self.vectors[self.nodes["centre"]].T, 0))
        radius = self.nodes["radius"]
        slack = 1e-9 * both  # for rounding
        return ((both - (away + radius) ** 2) / 2 - slack,
                (both - np.maximum(away - radius, 0) ** 2) / 2 + slack)

    def search(self, query: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], wanted: np.ndarray,
               windows: list[tuple[float, float]], count: int,
               best: list[list[tuple[float, int]]] | None = None) -> list[list[tuple[float, int]]]:
        """For each window of scores the ``count`` best wanted candidates, as ``(-score, id)``.

        ``best`` is what other trees gave; only better candidates are looked for then.
        """
        (lowest, highest), nodes = [side.tolist() for side in bounds], self._lists()
        best = list(best) if best else [[] for _ in windows]
        least = [-found[-1][0] if found and len(found) == count else low for (low, _), found in zip(windows, best)]
        most = max(high for _, high in windows)
        heap = [(-highest[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            floor = min(least)
            if -bound < floor:
                break
            first = nodes["child"][node]
            for child in range(first, first + nodes["children"][node]):
                if highest[child] >= floor and lowest[child] <= most:
                    heapq.heappush(heap, (-highest[child], child))
            if items := nodes["items"][node]:
                part = slice(nodes["item"][node], nodes["item"][node] + items)
                scores = self.vectors[part] @ query
                hits = np.flatnonzero(wanted[part] & (scores >= floor) & (scores <= most))
                if not len(hits):
                    continue
                found = list(zip((-scores[hits]).tolist(), self.ids[part][hits].tolist()))
                for i, (low, high) in enumerate(windows):
                    best[i] = heapq.nsmallest(count, best[i] + [f for f in found if low <= -f[0] <= high])
                    if len(best[i]) == count:
                        least[i] = -best[i][-1][0]
        return best

    def _lists(self) -> dict[str, list]:
        if not hasattr(self, "_listed"):
            self._listed = {name: column.tolist() for name, column in self.nodes.items()}
        return self._listed


def _packed(vectors: DataFrame, query: Column, id_col: str, label_col: str, vector_col: str,
            block: int) -> DataFrame:
    """Stored rows ``(id, label, vector, query, cell)`` of all vectors that take part.

    ``vector`` packs 8 bytes a component, short vectors being filled up with zeros, and ``cell`` numbers
    the nearest of some vectors spread over the table.
    """
    bound_batches(vectors.sparkSession)
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
                    values.alias("vector"), F.coalesce(query, F.lit(False)).alias("query")))
    # Of rows that repeat an id, one takes part.
    rows = rows.groupBy("id").agg(F.max(F.struct("vector", "label", "query")).alias("row")).select("id", "row.*")
    rows = written(rows, "vectors")
    size, count = rows.agg(F.max(F.size("vector")), F.count("*")).first()
    size, cells = max(1, size or 0), min(CELLS, math.ceil(count / block))
    some = rows.orderBy(F.xxhash64("id")).limit(cells).select("vector").collect()
    pivots = np.array([[*row.vector, *[0.0] * (size - len(row.vector))] for row in some],
                      float).reshape(-1, size)

    def run(batches):
        for batch in batches:
            column = batch.column("vector")
            lengths = np.diff(column.offsets.to_numpy())
            flat = np.zeros((len(lengths), size))
            flat[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
            near = ((pivots ** 2).sum(axis=1) - 2 * flat @ pivots.T).argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([v.tobytes() for v in flat], pa.binary()),
                 batch.column("query"), pa.array(near, pa.int64())],
                names=["id", "label", "vector", "query", "cell"])

    return written(rows.mapInArrow(run, "id long, label long, vector binary, query boolean, cell long"), "packed")


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float64).reshape(len(vectors), -1)


def _trees(packed: DataFrame, block: int) -> tuple[DataFrame, int]:
    """Stored cover trees ``(block, ids, labels, vectors, ...)`` and their number.

    A cell with more vectors than a block is cut into several, whatever the vectors are.
    """
    cells = packed.groupBy("cell").agg(F.ceil(F.count("*") / block).alias("blocks"))
    cells = cells.withColumn("first", F.sum("blocks").over(Window.orderBy("cell")) - F.col("blocks"))
    number = F.col("first") + F.pmod(F.xxhash64("id"), F.col("blocks"))
    rows = packed.join(F.broadcast(cells), "cell").select(number.alias("block"), "id", "label", "vector")

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tree = CoverTree.build(table["id"].to_numpy(), table["label"].to_numpy(),
                               _matrix(table["vector"].combine_chunks()))
        arrays = {"ids": tree.ids, "labels": tree.labels, "vectors": tree.vectors, **tree.nodes}
        return pa.table({"block": table["block"][:1], **{k: pa.array([v.tobytes()], pa.binary())
                                                         for k, v in arrays.items()}})

    names = ["ids", "labels", "vectors", *_NODES]
    trees = written(rows.groupBy("block").applyInArrow(
        build, "block long, " + ", ".join(f"{name} binary" for name in names)), "trees")
    return trees, cells.agg(F.sum("blocks")).first()[0] or 0


def _search(queries: DataFrame, trees: DataFrame, same_label: bool, count: int) -> DataFrame:
    """Search all trees for ``queries``, rows of ``(id, label, vector, windows)``.

    ``windows`` is an array of ``(key, low, high)``.  Returns ``(id, key, found, score)`` with the
    ``count`` best for each window from the trees of each task.  Queries go to the trees by broadcast, some
    groups at a time, so that no copy of them per tree is ever stored.
    """
    parts = max(1, math.ceil(queries.count() / QUERIES))
    asked = written(queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
                    .agg(F.collect_list(F.struct("id", "label", "vector", "windows")).alias("queries")), "queries")

    def run(batches):
        best, keys = {}, {}
        for batch in batches:
            for row in range(batch.num_rows):
                def column(name, kind):
                    return np.frombuffer(batch.column(name)[row].as_buffer(), kind)

                ids = column("ids", np.int64)
                tree = CoverTree(ids, column("labels", np.int64), column("vectors", np.float64).reshape(len(ids), -1),
                                 {name: column(name, kind) for name, kind in _NODES.items()})
                asked = batch.column("queries")[row].values
                vectors = _matrix(asked.field("vector"))
                lowest, highest = tree.bounds(vectors)
                for i, (own, label, windows) in enumerate(zip(*(asked.field(c).to_pylist()
                                                                for c in ("id", "label", "windows")))):
                    wanted = (tree.labels == label) == same_label
                    wanted &= ids != own
                    best[own] = tree.search(vectors[i], (lowest[i], highest[i]), wanted,
                                            [(w["low"], w["high"]) for w in windows], count, best.get(own))
                    keys[own] = [window["key"] for window in windows]
        asked = list(best)
        for start in range(0, len(asked), QUERIES):
            rows = [(own, key, found, -score) for own in asked[start:start + QUERIES]
                    for key, hits in zip(keys[own], best[own]) for score, found in hits]
            yield pa.RecordBatch.from_arrays(
                [pa.array(side, kind) for side, kind in zip(zip(*rows) if rows else [()] * 4,
                                                            (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                names=["id", "key", "found", "score"])

    found = None
    for start in range(0, parts, SENT):
        some = asked.where(F.col("part").between(start, start + SENT - 1))
        more = trees.crossJoin(F.broadcast(some)).drop("block", "part").mapInArrow(
            run, "id long, key long, found long, score double")
        found = more if found is None else found.unionAll(more)
    return found


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   percent: tuple[int, int] = (80, 100), id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", block: int = BLOCK) -> DataFrame:
    """The hardest negatives for the rows that meet the condition ``anchors`` and their positives.

    An anchor's positives are the rows of its label that score highest with it.  For each, the negatives are
    the best rows of other labels with a score between the two percentages of the positive's score.
    Equal scores go by the smaller id.  Returns ``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``.  Scores are exact for whole components while they stay below 2^53.

    Rows take no part if the id, the label, the vector or one of its components is null, or if a component is
    not finite.  Of rows that repeat an id, one takes part.  Short vectors count as filled up with zeros.
    """
    packed = _packed(vectors, anchors, id_col, label_col, vector_col, block)
    trees, blocks = _trees(packed, block)
    queries = packed.where("query").select("id", "label", "vector")
    schema = "id long, key long, found long, score double"
    if not blocks:
        empty = vectors.sparkSession.createDataFrame([], schema)
        first = second = empty.withColumn("rank", F.lit(0))
    else:
        every = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(-math.inf).alias("low"),
                                 F.lit(math.inf).alias("high")))
        first = _search(queries.withColumn("windows", every), trees, True, positives)
        first = written(_first(first, ["id"], positives), "positives")
        low, high = (F.col("score") * p / 100 for p in percent)
        windows = first.where("score >= 0").groupBy("id").agg(
            F.collect_list(F.struct(F.col("found").alias("key"), low.alias("low"), high.alias("high"))).alias("windows"))
        second = _first(_search(queries.join(windows, "id"), trees, False, negatives), ["id", "key"], negatives)
    pairs = first.select("id", F.col("found").alias("key"), F.col("score").alias("positive_score"))
    return second.join(pairs, ["id", "key"]).select(
        F.col("id").alias("anchor_id"), F.col("key").alias("positive_id"), "rank",
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
