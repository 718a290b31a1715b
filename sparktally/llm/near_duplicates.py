"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its five-word shingles.  Two documents are linked when their
sets have a Jaccard similarity of at least a threshold; linked documents form groups.

Candidates come from random trees.  At every node a few minwise hash functions are chosen;
a document goes to one child per function, named by its smallest token.  Similar
documents pick the same token often enough to stay together down to any depth.  A node with
few documents is compared exhaustively; a larger one branches again, unless most of it is one group of
copies, which would stay together on every path.  The others in such a node are compared with all of it
in blocks.  Trees are repeated
until a pair at the threshold is missed no more often than the target recall allows.
All links are then confirmed on the full sets.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.components import connected_components
from sparktally.llm.tables import written
from sparktally.llm.text_batches import map_texts

SHINGLE_WORDS = 5
#: Minwise tokens kept for each document.
TOKENS = 64
#: Hash functions chosen at every node of a tree.
BRANCHES = 2
#: Nodes up to this size are compared exhaustively.
NODE_DOCS = 50
#: Nodes that are still larger at this depth go to the comparison in blocks.
DEPTH = 4
#: So do larger nodes where at least this share of the documents is like the first one.
ONE_GROUP = 0.5
#: Documents compared with one another at once in that comparison.
BLOCK_DOCS = 250
#: Word hashes that a task keeps.
CACHED_WORDS = 200_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class Shingler:
    """Distinct shingles of a text as sorted 64-bit hashes.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    A text with fewer words than a shingle has its whole sequence as its only one.
    """

    def __init__(self, words: int = SHINGLE_WORDS):
        self._words = words
        self._hashes = _WordHashes()

    def __call__(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()
        size = min(self._words, len(words))
        if not size:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(self._hashes.__getitem__, words), np.uint64, len(words))
        mixed = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ hashes[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def trees_for(recall: float, threshold: float, branches: int = BRANCHES) -> int:
    """Trees needed so that a pair at ``threshold`` meets at any depth with this probability."""
    stays = 1.0
    for _ in range(100):
        stays = 1 - (1 - threshold * stays) ** branches
    return math.ceil(math.log(1 - recall) / math.log(1 - stays))


def _sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, n_shingles, set_key, tokens)``: one row per row of ``docs``."""
    def make_work():
        shingle = Shingler()
        random = np.random.default_rng(1)
        salts = random.integers(2 ** 63, size=TOKENS, dtype=np.uint64)
        factors = random.integers(2 ** 63, size=TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

        def work(texts: list[str]):
            sets = [shingle(text) for text in texts]
            sizes = [len(s) for s in sets]
            filled = [s for s in sets if len(s)]
            tokens = np.zeros((len(texts), TOKENS), np.int32)
            if filled:
                joined = np.concatenate(filled)
                starts = np.cumsum([0, *[len(s) for s in filled[:-1]]])
                rows = np.flatnonzero(sizes)
                for i, (salt, factor) in enumerate(zip(salts, factors)):
                    least = np.minimum.reduceat((joined ^ salt) * factor, starts)
                    tokens[rows, i] = (least >> np.uint64(20)).astype(np.uint32).view(np.int32)
            return sizes, [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], list(tokens)

        return work

    return map_texts(docs.withColumnRenamed(id_col, "doc_id") if id_col != "doc_id" else docs,
                     make_work, "n_shingles long, set_key binary, tokens array<int>",
                     text_col=text_col)


def _alike(a: Column, b: Column, threshold: float) -> Column:
    """Whether the tokens of two documents leave a similarity of ``threshold`` possible.

    The share of equal tokens estimates the similarity; five standard errors are allowed.
    """
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0),
                        lambda total, x: total + x)
    return equal >= _least_equal(threshold)


def _least_equal(threshold: float) -> int:
    return max(1, math.floor(TOKENS * threshold
                             - 5 * math.sqrt(TOKENS * threshold * (1 - threshold))))


def _pairs_within(nodes: DataFrame, threshold: float, id_type: str) -> DataFrame:
    """Likely pairs ``(a, b)`` among ``members``, a bounded array of ``(doc, tokens)``."""
    least = _least_equal(threshold)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            flat = batch.column("members").flatten()
            docs = flat.field("doc")
            tokens = flat.field("tokens").flatten().to_numpy(zero_copy_only=False).reshape(-1, TOKENS)
            ends = np.cumsum(batch.column("members").value_lengths())
            first, second = [], []
            for start, end in zip([0, *ends], ends):
                for k in range(start, end - 1):
                    near = np.flatnonzero((tokens[k + 1:end] == tokens[k]).sum(axis=1) >= least)
                    second.append(near + k + 1)
                    first.append(np.full(len(near), k))
            if first:
                yield pa.RecordBatch.from_arrays(
                    [docs.take(pa.array(np.concatenate(side))) for side in (first, second)],
                    names=["a", "b"])

    return nodes.select("members").mapInArrow(run, f"a {id_type}, b {id_type}")


def _closest_pairs(tokens: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Pairs of rows that connect as many as possible by way of the most equal tokens, one fewer than rows at most."""
    equal, nearest = np.full(len(tokens), -1), np.zeros(len(tokens), np.int64)
    left, row, pairs = np.ones(len(tokens), bool), 0, []
    for _ in range(len(tokens) - 1):
        left[row] = False
        same = (tokens == tokens[row]).sum(axis=1)
        closer = same > equal
        equal[closer], nearest[closer] = same[closer], row
        row = int(np.where(left, equal, -1).argmax())
        if equal[row] >= least:
            pairs.append((int(nearest[row]), row))
    return pairs


def _pairs_along(open_nodes: DataFrame, sketches: DataFrame, threshold: float, id_type: str) -> DataFrame:
    """Likely pairs ``(a, b)`` that connect the groups in large nodes, no more than the nodes have members.

    Each node is dealt into small parts at random.  A document is in several nodes and meets others in each, so that
    the pairs of all parts together connect a group.
    """
    least = _least_equal(threshold)
    sizes = open_nodes.groupBy("node").agg(F.ceil(F.count("*") / NODE_DOCS).alias("parts"))
    deals = F.explode(F.array(F.lit(0), F.lit(1))).alias("deal")
    parts = (open_nodes.join(sizes, "node").select("node", "doc", "parts", deals)
             .withColumn("part", F.pmod(F.xxhash64("node", "deal", "doc"), "parts"))
             .join(sketches, "doc").groupBy("node", "deal", "part")
             .agg(F.collect_list(F.struct("doc", "tokens")).alias("members")))

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for members in batch.column("members"):
                docs = members.values.field("doc")
                tokens = members.values.field("tokens").flatten().to_numpy(zero_copy_only=False).reshape(-1, TOKENS)
                pairs = np.array(_closest_pairs(tokens, least), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([docs.take(pa.array(side)) for side in pairs.T], names=["a", "b"])

    return _ordered(parts.select("members").mapInArrow(run, f"a {id_type}, b {id_type}"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return (pairs.where("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def candidate_pairs(sketches: DataFrame, threshold: float, recall: float, id_type: str,
                    node_docs: int = NODE_DOCS, depth: int = DEPTH) -> tuple[DataFrame, DataFrame]:
    """Walk all trees level by level over distinct ``(doc, tokens)``.

    Returns likely pairs ``(a, b)``, and the members ``(node, doc)`` of nodes that are left to the comparison
    in blocks: those still large at the last level, and those that are mostly one group.  In a large node every
    document is paired with the smallest one, which is enough to connect a group of copies of one text.
    """
    def children(node: Column) -> Column:
        def child(branch: int) -> Column:
            which = F.pmod(F.xxhash64(node, F.lit(branch)), F.lit(TOKENS)).cast("int")
            return F.xxhash64(node, which, F.element_at("tokens", which + 1))
        return F.explode(F.array(*[child(branch) for branch in range(BRANCHES)]))

    trees = F.explode(F.sequence(F.lit(1), F.lit(trees_for(recall, threshold)))).alias("tree")
    members = written(sketches.select("doc", "tokens", trees)
                      .select(children(F.col("tree").cast("long")).alias("node"), "doc").distinct(),
                      "paths")
    pairs = open_nodes = None
    for level in range(depth):
        nodes = written(members.groupBy("node").agg(F.count("*").alias("docs"),
                                                    F.min("doc").alias("first")).where("docs > 1")
                        .join(sketches.select(F.col("doc").alias("first"),
                                              F.col("tokens").alias("first_tokens")), "first"),
                        "path-nodes")
        small = (members.join(nodes.where(F.col("docs") <= node_docs).select("node"), "node")
                 .join(sketches, "doc").groupBy("node")
                 .agg(F.collect_list(F.struct("doc", "tokens")).alias("members")))
        found = _pairs_within(small, threshold, id_type)
        large = written(members.join(nodes.where(F.col("docs") > node_docs).drop("docs"), "node")
                        .join(sketches, "doc").withColumn("alike", _alike(F.col("tokens"), F.col("first_tokens"), threshold))
                        .drop("first_tokens"), "path-large")
        found = found.unionAll(large.where("alike").select(F.col("first").alias("a"), F.col("doc").alias("b")))
        found = written(_ordered(found), "pairs")
        pairs = found if pairs is None else pairs.unionAll(found)
        # A group of copies would only go on in more and more nodes.
        one_group = written(large.groupBy("node").agg(F.avg(F.col("alike").cast("int")).alias("share"))
                            .where((F.col("share") >= ONE_GROUP) | F.lit(level == depth - 1)).select("node"), "path-groups")
        closed = large.join(one_group, "node", "left_semi").select("node", "doc")
        open_nodes = closed if open_nodes is None else open_nodes.unionAll(closed)
        large = large.join(one_group, "node", "left_anti")
        if large.isEmpty():
            break
        members = written(large.select(children(F.col("node")).alias("node"), "doc").distinct(), "paths")
    return pairs.distinct(), open_nodes


def _shingle_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Full sets ``(doc, shingles)`` of the texts whose ids are in ``wanted``, by the key of the set."""
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(wanted, "id", "left_semi"))

    def make_work():
        shingle = Shingler()

        def work(texts: list[str]):
            sets = [shingle(text).tobytes() for text in texts]
            return [xxhash.xxh3_128_digest(s) for s in sets], sets

        return work

    sets = map_texts(texts, make_work, "set_key binary, shingles binary", keep=())
    return written(sets.select(F.xxhash64("set_key").alias("doc"), "shingles"), "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    percent = round(100 * threshold)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (a, b))
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    first = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b")
    return written(both.mapInArrow(run, pairs.select("a", "b").schema), "confirmed")


def _across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose documents are not in one group yet."""
    for side in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(side),
                                         F.col("component").alias(f"group_{side}")), side, "left")
    return pairs.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")


def _shared(a: list[np.ndarray], b: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Number of shingles that each set of ``a`` shares with each of ``b``."""
    both = np.intersect1d(np.concatenate(a), np.concatenate(b))

    def places(sets):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        flat = np.concatenate(sets)
        at = np.minimum(np.searchsorted(both, flat), len(both) - 1)
        known = both[at] == flat
        order = np.argsort(at[known], kind="stable")
        return owner[known][order], at[known][order]

    total = np.zeros((len(a), len(b)), np.float32)
    if len(both):
        sides = [(places(sets), len(sets)) for sets in (a, b)]
        for start in range(0, len(both), width):
            part = []
            for (owner, at), rows in sides:
                lo, hi = np.searchsorted(at, [start, start + width])
                matrix = np.zeros((rows, width), np.float32)
                matrix[owner[lo:hi], at[lo:hi] - start] = 1
                part.append(matrix)
            total += part[0] @ part[1].T
    return total.astype(np.int64)


def _links_across(members: DataFrame, groups: DataFrame, sets: DataFrame, threshold: float,
                  id_type: str) -> DataFrame:
    """Links between different groups within nodes that branching did not break up.

    Such a node is mostly one group of copies, which needs no comparison within itself.
    Documents that met a group in any node but are not in it are compared with all that met it, on
    full sets and block by block.  Of the links in two blocks, those are returned that connect
    all groups which any of them connects.
    """
    percent = round(100 * threshold)
    labelled = written(members.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
                       .withColumn("component", F.coalesce("component", "doc")), "open-nodes")
    main = (labelled.groupBy("node", "component").agg(F.count("*").alias("docs")).groupBy("node")
            .agg(F.max(F.struct("docs", "component")).alias("most"), F.count("*").alias("groups"))
            .where("groups > 1").select("node", F.col("most.component").alias("main")))
    met = written(labelled.join(written(main, "open-groups"), "node")
                  .select("main", "doc", "component").distinct(), "open-docs")
    outside = F.col("component") != F.col("main")
    sizes = met.groupBy("main").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"),
                                    F.ceil(F.count_if(outside) / BLOCK_DOCS).alias("slices"))
    rows = met.join(sizes, "main").join(sets, "doc")

    def gathered(rows: DataFrame, count: str, name: str) -> DataFrame:
        return (rows.groupBy("main", F.pmod(F.xxhash64("doc"), F.col(count)).alias(count))
                .agg(F.collect_list(F.struct("doc", "component", "shingles")).alias(name)))

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for i in range(batch.num_rows):
                sides = [batch.column(c)[i].as_py() for c in ("others", "members")]
                x, y = ([np.frombuffer(r["shingles"], np.uint64) for r in side] for side in sides)
                both = _shared(x, y)
                union = np.array([len(s) for s in x])[:, None] + [len(s) for s in y] - both
                found, joined = [], {r["component"]: r["component"] for side in sides for r in side}
                for a, b in np.argwhere(100 * both >= percent * union).tolist():
                    one, other = sides[0][a], sides[1][b]
                    old, new = joined[one["component"]], joined[other["component"]]
                    if old != new:
                        found.append((one["doc"], other["doc"]))
                        joined = {component: new if group == old else group for component, group in joined.items()}
                kind = batch.column("members").type.value_type.field("doc").type
                yield pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in found], kind) for side in (0, 1)],
                                                 names=["a", "b"])

    return written(gathered(rows, "blocks", "members")
                   .join(gathered(rows.where(outside), "slices", "others"), "main")
                   .select("members", "others").mapInArrow(run, f"a {id_type}, b {id_type}"),
                   "links-across")


def near_duplicates(docs: DataFrame, threshold: float = 0.75, recall: float = 0.9999,
                    id_col: str = "doc_id", text_col: str = "text", node_docs: int = NODE_DOCS,
                    depth: int = DEPTH) -> DataFrame:
    """Group near-duplicate documents.

    Returns ``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.
    ``component_id`` is the smallest id that links can reach and ``kept`` marks that document.
    Null, empty and blank texts have no shingles and are linked with nothing, and neither is
    a row without an id, which is kept.  Rows repeated under one id count as one document,
    linked through any of its texts.
    """
    rows = written(_sketches(docs, id_col, text_col).withColumn("doc", F.xxhash64("set_key")), "sketches")
    usable = rows.where("n_shingles > 0 and doc_id is not null")

    # Equal sets are one text from here on, and one id may have several.
    same = written(usable.groupBy("doc").agg(F.min("doc_id").alias("id"), F.first("tokens").alias("tokens")),
                   "same-sets")
    sketches = same.select("doc", "tokens")
    several = usable.groupBy("doc_id").agg(F.min("doc").alias("a"), F.max("doc").alias("last")).where("a != last")
    one_id = usable.join(several, "doc_id").where("doc != a").select("a", F.col("doc").alias("b"))

    pairs, open_nodes = candidate_pairs(sketches, threshold, recall, "long", node_docs, depth)
    pairs = written(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc")).unionAll(
        open_nodes.select("doc")).distinct()
    sets = _shingle_sets(docs, same.join(wanted, "doc").select("id").distinct(), id_col, text_col)

    # One confirmed link per document mostly connects its group; only pairs that would
    # join two groups are looked at after that.
    nearest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = _confirmed(nearest, sets, threshold)
    groups = written(connected_components(links), "groups")
    large = not open_nodes.isEmpty()
    if large:
        open_nodes = written(open_nodes.distinct(), "open-nodes")
        pairs = pairs.unionAll(_pairs_along(open_nodes, sketches, threshold, "long")).distinct()
    links = links.unionAll(_confirmed(_across(pairs, groups), sets, threshold))
    if large:
        # The more of a group is connected by now, the fewer documents are compared with all of it.
        groups = written(connected_components(links), "groups")
        links = links.unionAll(_links_across(open_nodes, groups, sets, threshold, "long"))
    groups = connected_components(links.unionAll(one_id)).withColumnRenamed("node", "doc")
    labelled = written(same.select("doc", "id").join(groups, "doc", "left")
                       .select("doc", "id", F.coalesce("component", "doc").alias("group")), "labelled-sets")
    smallest = labelled.groupBy("group").agg(F.min("id").alias("component"))
    groups = (usable.select("doc_id", "doc").join(labelled.join(smallest, "group").select("doc", "component"), "doc")
              .select("doc_id", "component").where("doc_id != component").distinct())
    component = F.coalesce("component", "doc_id")
    return (rows.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))
