"""Near-duplicate vectors through an inverted index with product quantisation.

Unit vectors are put into the inverted list of their nearest coarse centre, with codes
for what is left over in each subspace and the error of those codes.  A query probes every
list that can hold a vector within reach, sums table lookups for the distance to the coded
vectors, and compares only those exactly that their own coding error could bring into
reach.  Both bounds follow from the triangle inequality, so no link is lost.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.components import connected_components
from sparktally.llm.tables import written

#: Vectors that centres and codes are learned from, at most about this many.
SAMPLE = 20_000
SUBSPACES = 8
CODES = 64
#: Members and queries of a list that meet in one task.
BLOCK = 2_000


def _k_means(points: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    random = np.random.default_rng(0)
    centres = points[random.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(steps):
        nearest = _distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


class VectorIndex:
    """Coarse centres and subspace codes learned from a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = _k_means(sample, lists)
        rest = sample - self.centres[_distances(sample, self.centres).argmin(axis=1)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.codebooks = [_k_means(rest[:, part], CODES) for part in self.parts]
        self._apart = np.sqrt(_distances(self.centres, self.centres))

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's list, its codes, and its distance from the coded vector."""
        lists = _distances(units, self.centres).argmin(axis=1)
        rest = units - self.centres[lists]
        codes = np.stack([_distances(rest[:, part], book).argmin(axis=1)
                          for part, book in zip(self.parts, self.codebooks)], axis=1)
        coded = np.concatenate([book[codes[:, i]] for i, book in enumerate(self.codebooks)], axis=1)
        return lists, codes, np.sqrt(((rest - coded) ** 2).sum(axis=1))

    def probes(self, units: np.ndarray, reach: float) -> np.ndarray:
        """Whether a list can hold a vector within ``reach``, for every vector and list.

        A neighbour in another list lies beyond the plane halfway between both centres.
        """
        distance = _distances(units, self.centres)
        own = distance.argmin(axis=1)
        beyond = (distance - distance.min(axis=1)[:, None]) / np.maximum(2 * self._apart[own], 1e-12)
        beyond[np.arange(len(units)), own] = 0
        return beyond <= reach + 1e-6

    def near(self, units: np.ndarray, list_id: int, codes: np.ndarray, errors: np.ndarray,
             reach: float) -> np.ndarray:
        """Which members of a list can be within ``reach`` of each vector, judged by codes."""
        rest = units - self.centres[list_id]
        total = np.zeros((len(units), len(codes)))
        for i, (part, book) in enumerate(zip(self.parts, self.codebooks)):
            total += _distances(rest[:, part], book)[:, codes[:, i]]
        return np.sqrt(total) <= reach + errors + 1e-6


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    return out


def _units(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # squares stay in range
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def vector_duplicates(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                      vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Returns ``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``:
    how many others a vector is linked with, the smallest id that links can reach, and
    whether that is its own.  A row is linked with nothing if its label or vector is null, or its
    vector is empty, zero, or holds a null or a number that is not finite.  Vectors of different
    lengths are never linked.  Rows repeated under one id count as rows of their own.
    """
    vector = F.col(vector_col)
    group = F.concat_ws(":", F.col(label_col).cast("string"), F.size(vector))
    usable = _usable(vector) & F.col(label_col).isNotNull()
    # Equal vectors are one node, found by a 128-bit hash.
    key = F.concat(F.hex(F.xxhash64(group, vector)), F.lit("-"), F.hex(F.xxhash64(vector, group)))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(usable, key).alias("node"),
                          group.alias("group"), vector.alias("vector"))
    nodes = written(rows.where("node is not null").groupBy("node").agg(
        F.first("group").alias("group"), F.first("vector").alias("vector"),
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    links = written(_search(nodes, threshold), "vector-links")

    groups = written(connected_components(links.where("other is not null").select("node", "other")),
                     "vector-groups")
    counts = links.groupBy("node").agg(F.sum("found").alias("found"))
    labelled = (nodes.select("node", "vec_id", "copies").join(counts, "node", "left")
                .join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    firsts = labelled.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = written(labelled.join(firsts, "component").select(
        "node", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id"), "vector-nodes")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _search(nodes: DataFrame, threshold: float) -> DataFrame:
    """Rows ``(node, other, found)``: links that connect all groups, and counts to add up."""
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))
    total, width = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    schema = "node string, other string, found long"
    if not total:
        return nodes.sparkSession.createDataFrame([], schema)
    share = int(2 ** 31 * min(1.0, SAMPLE / total))
    sample = (nodes.where(F.pmod(F.xxhash64("node"), F.lit(2 ** 31)) < share).select("vector")
              .toPandas()["vector"])
    if not len(sample):
        sample = [row["vector"] for row in nodes.select("vector").take(SAMPLE)]
    index = nodes.sparkSession.sparkContext.broadcast(
        VectorIndex(_units(_matrix(sample, width)), lists=max(1, math.isqrt(total) // 4)))

    def place(frames):
        import pandas as pd

        for frame in frames:
            if frame.empty:
                continue
            units = _units(_matrix(frame["vector"], width))
            lists, codes, errors = index.value.encode(units)
            yield frame.assign(list=lists, codes=list(codes), error=errors)
            query, probed = np.nonzero(index.value.probes(units, reach))
            yield pd.DataFrame({"list": probed, "codes": None, "error": np.nan}).join(
                frame.iloc[query].reset_index(drop=True))[[*frame.columns, "list", "codes", "error"]]

    placed = written(nodes.select("group", "node", "vector", "copies").mapInPandas(
        place, "group string, node string, vector array<double>, copies long, "
               "list int, codes array<int>, error double"), "vector-lists")
    is_member, own = F.col("codes").isNotNull(), ["group", "list"]
    sizes = placed.groupBy(*own).agg(
        F.ceil(F.count_if(is_member) / BLOCK).alias("blocks"),
        F.ceil(F.count_if(~is_member) / BLOCK).alias("slices")).where("blocks > 0")

    def part(count: str, spread: Column) -> Column:
        one = F.array(F.pmod(F.xxhash64("node"), F.col(count)))
        return F.explode(F.when(spread, F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).otherwise(one))

    met = (placed.join(sizes, own).withColumn("block", part("blocks", ~is_member))
           .withColumn("slice", part("slices", is_member)))

    def compare(frame):
        import pandas as pd

        asked = frame["codes"].isna()
        queries, members = frame[asked], frame[~asked]
        if queries.empty or members.empty:
            return pd.DataFrame({"node": [], "other": [], "found": []})
        x, y = (_units(_matrix(f["vector"], width)) for f in (queries, members))
        near = index.value.near(x, int(frame["list"].iloc[0]), np.stack(members["codes"]),
                                members["error"].to_numpy(), reach)
        names, copies = members["node"].to_numpy(), members["copies"].to_numpy()
        group, out = np.arange(len(members)), []
        for node, unit, likely in zip(queries["node"], x, near):
            likely = np.flatnonzero(likely)
            linked = likely[(y[likely] @ unit >= threshold) & (names[likely] != node)]
            if len(linked):
                # One link to each group of members seen so far; then they are one group.
                joined = np.unique(group[linked])
                group[np.isin(group, joined)] = joined[0]
                out += [(node, names[i], 0) for i in joined]
                out.append((node, None, int(copies[linked].sum())))
        return pd.DataFrame(out, columns=["node", "other", "found"])

    return met.groupBy(*own, "block", "slice").applyInPandas(compare, schema)
