"""Score texts with an n-gram model of words that backs off the way Katz describes.

Counts up to five are discounted by the Good-Turing estimate.  What that frees in a context is
shared among the words never seen after it, in proportion to their probability after the context
without its first word, and so on down to single words, so that the probabilities after every
context add up to one.

``train_katz_model`` stores the model as tables, one row per n-gram and one per context, and other texts
are scored by joins with them.  Rows are spread by whole n-grams, so that a frequent context is shared by
many tasks.  ``katz_scores`` learns from a table and scores the same table without storing n-grams, which
take several times the room of the texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.tables import written
from sparktally.llm.text_batches import bound_batches

#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Types that an estimate of a discount needs at least; one chance repetition says little.
RELIABLE = 10
#: Word hashes that a task keeps.
CACHED_WORDS = 200_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


#: The token after the last word of a text, and before its first one; no word is empty.
END = xxhash.xxh3_64_intdigest(b"")


def coded_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Stored rows ``(row, doc_id, held_out, n_tokens, words)``; ``words`` holds 8 bytes a token.

    Tokens are runs of characters other than ASCII white space, with A-Z lower-cased, and one end.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches):
        hashes, row = _WordHashes(), TaskContext.get().partitionId() << 40
        for batch in batches:
            coded = []
            for text in batch.column(2):
                words = text.as_buffer().to_pybytes().lower().split()
                found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
                coded.append(np.append(found, np.uint64(END)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(coded))), batch.column(0), batch.column(1),
                 pa.array([len(c) // 8 for c in coded], pa.int64()), pa.array(coded, pa.binary())],
                names=["row", "doc_id", "held_out", "n_tokens", "words"])
            row += len(coded)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return written(rows.mapInArrow(run, f"row long, doc_id {id_type}, held_out boolean, n_tokens long, "
                                        "words binary"), "coded-texts")


def _names(order: int) -> list[str]:
    """Columns of an n-gram, named by how far each word is from the last one."""
    return [f"w{back}" for back in reversed(range(order))]


def _grams(texts: DataFrame, order: int) -> DataFrame:
    """One row per token with the words before it."""
    names = ["row", *_names(order)]
    start = np.full(order - 1, END, np.uint64).view(np.int64)

    def run(batches):
        for batch in batches:
            for row, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.concatenate([start, np.frombuffer(words.as_buffer(), np.int64)])
                size = len(tokens) - order + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, row)), *[pa.array(tokens[i:i + size]) for i in range(order)]],
                    names=names)

    return texts.select("row", "words").mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _count_stats(counts: DataFrame) -> list[int]:
    """How many types occur once to six times, how many in all, and their total."""
    few = [F.count_if(F.col("count") == r) for r in range(1, DISCOUNTED + 2)]
    return [x or 0 for x in counts.agg(*few, F.count("*"), F.sum("count")).first()]


def discounts(seen: list[int]) -> np.ndarray:
    """Factor for each count up to five; ``seen[r - 1]`` types occur r times.

    Where the Good-Turing estimate is not between 0 and 1, or rests on fewer than ``RELIABLE`` types, as
    in small corpora, half an occurrence is taken off.
    """
    factors = np.ones(DISCOUNTED + 1)
    tail = (DISCOUNTED + 1) * seen[DISCOUNTED] / max(1, seen[0])
    for r in range(1, DISCOUNTED + 1):
        estimate = (r + 1) * seen[r] / (r * max(1, seen[r - 1]))
        factor = (estimate - tail) / (1 - tail) if tail < 1 else 0
        factors[r] = factor if 0 < factor < 1 and seen[r] >= RELIABLE else (r - 0.5) / r
    return factors


class WordProbabilities:
    """Discounted probability of a word by its count; one unknown word takes what is left."""

    def __init__(self, stats: list[int]):
        self.factors, self.total = discounts(stats), stats[-1]
        freed = sum((1 - self.factors[r]) * r * stats[r - 1] for r in range(1, DISCOUNTED + 1))
        # Without rare words nothing is freed; the unknown word then counts as seen once.
        self.total += 0 if freed else 1
        self.unknown = (freed or 1) / self.total

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        factor = np.where(counts <= DISCOUNTED, self.factors[np.minimum(counts, DISCOUNTED)], 1.0)
        return np.where(counts > 0, factor * counts / self.total, self.unknown)


def _factor(factors: np.ndarray) -> Column:
    """The discount factor for the column ``count``."""
    few = F.array(*map(F.lit, factors[1:].tolist()))
    return F.when(F.col("count") <= DISCOUNTED, F.get(few, F.col("count").cast("int") - 1)).otherwise(1.0)


@dataclass
class KatzModel:
    """Tables by order, from 1.

    ``grams`` has ``(words, count, prob, word_count)``, the last being the count of the last word by itself;
    ``contexts`` has ``(words, backoff)`` from order 2 on.
    """

    order: int
    grams: dict[int, DataFrame]
    contexts: dict[int, DataFrame]
    unknown: float
    distinct: int
    total: int


def train_katz_model(texts: DataFrame, order: int = 3) -> KatzModel:
    """Count the n-grams of coded texts up to ``order`` words, and weigh every context.

    All words that the texts do not hold count as one word.
    """
    counts = {order: written(_grams(texts, order).groupBy(_names(order)).count(), f"counts-{order}")}
    for n in range(order - 1, 0, -1):
        counts[n] = written(counts[n + 1].groupBy(_names(n)).agg(F.sum("count").alias("count")), f"counts-{n}")
    stats = _count_stats(counts[1])
    probability = WordProbabilities(stats)
    single = F.pandas_udf(lambda count: pd.Series(probability(count.to_numpy())), "double")
    grams = {1: written(counts[1].select("w0", "count", single("count").alias("prob"),
                                         F.col("count").alias("word_count")), "grams-1")}
    contexts = {}
    for n in range(2, order + 1):
        words, factor = _names(n), _factor(discounts(_count_stats(counts[n])))
        lower = grams[n - 1].select(*words[1:], F.col("prob").alias("lower"), "word_count")
        known = written(counts[n].join(lower, words[1:]), f"known-{n}")
        freed = F.sum((1 - factor) * F.col("count"))
        # A context whose n-grams are all frequent counts as followed once by something new.
        extra = F.when(F.col("freed") > 0, 0).otherwise(1)
        weighed = written(
            known.groupBy(words[:-1]).agg(F.sum("count").alias("seen"), freed.alias("freed"),
                                          F.sum("lower").alias("mass"))
            .select(*words[:-1], (F.col("seen") + extra).alias("size"),
                    ((F.col("freed") + extra) / (F.col("seen") + extra)
                     / F.greatest(F.lit(1e-9), 1 - F.col("mass"))).alias("backoff")), f"contexts-{n}")
        grams[n] = written(known.join(weighed.drop("backoff"), words[:-1]).select(
            *words, "count", (factor * F.col("count") / F.col("size")).alias("prob"), "word_count"), f"grams-{n}")
        contexts[n] = weighed.drop("size")
    return KatzModel(order, grams, contexts, probability.unknown, stats[-2], stats[-1])


def score_coded_texts(texts: DataFrame, model: KatzModel) -> DataFrame:
    """Rows ``(row, n_known, base_score, score)`` for coded texts, whether the model knows them or not.

    Each token is looked up with all the words before it that the model uses.  Tokens not found so take
    the weight of their context and are looked up again with one word less.
    """
    count = F.coalesce("word_count", F.lit(0))
    base = F.log10((count + 0.5) / (model.total + 0.5 * (model.distinct + 1)))
    open_ = _grams(texts, model.order).withColumn("weight", F.lit(0.0))
    sums = []
    for n in range(model.order, 0, -1):
        words = _names(n)
        looked = open_.join(model.grams[n].drop("count"), words, "left")
        found = F.col("prob").isNotNull() if n > 1 else F.lit(True)
        prob = F.coalesce("prob", F.lit(model.unknown))
        # What is found needs one row per text, and what is not keeps its words.
        kept = [F.when(~found, F.col(word)).alias(word) for word in words]
        looked = written(looked.select("row", *kept, "weight", found.alias("found"),
                                       F.when(found, F.log10(prob)).alias("log"),
                                       F.when(found, base).alias("base"), (count > 0).cast("long").alias("known"))
                         .groupBy("row", "found", *words)
                         .agg(F.sum("weight").alias("weight"), F.count("*").alias("n"), F.sum("log").alias("log"),
                              F.sum("base").alias("base"), F.sum("known").alias("known")), f"looked-up-{n}")
        sums.append(looked.where("found").select("row", "known", "base", (F.col("weight") + F.col("log")).alias("score")))
        if n > 1:
            step = F.log10(F.coalesce("backoff", F.lit(1.0)))
            open_ = (looked.where("not found").join(model.contexts[n], words[:-1], "left")
                     .select("row", *words[1:], F.explode(F.array_repeat(
                         F.col("weight") / F.col("n") + step, F.col("n").cast("int"))).alias("weight")))
    total = sums[0]
    for more in sums[1:]:
        total = total.union(more)
    return total.groupBy("row").agg(F.sum("known").alias("n_known"), F.sum("base").alias("base_score"),
                                    F.sum("score").alias("score"))


#: Bytes of text for each part of the tokens.
PART_BYTES = 8_000_000
#: Bytes of text that a task deals out to the parts at once.
BATCH_BYTES = 16_000_000
#: Bytes of text that show which words are common, and how many of these get a short number.
PROBED_BYTES = 20_000_000
COMMON_WORDS = 65_000
#: Sums of logarithms travel as multiples of this, so that their order does not matter.
STEP = 2.0 ** -30


def _packed(*columns: np.ndarray) -> tuple:
    """Whole numbers, compressed with their bytes of equal weight side by side."""
    raw = b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)
    return [(c.dtype.str, len(c)) for c in columns], len(raw), pa.compress(raw, "zstd", asbytes=True)


def _unpacked(packed: tuple) -> list[np.ndarray]:
    kinds, size, data = packed
    raw, at, columns = np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.uint8), 0, []
    for kind, length in kinds:
        width = np.dtype(kind).itemsize
        columns.append(np.ascontiguousarray(raw[at:at + length * width].reshape(width, length).T)
                       .view(kind).reshape(length))
        at += length * width
    return columns


def _steps(values: np.ndarray) -> np.ndarray:
    """Rising numbers as differences, which are small."""
    return np.diff(values, prepend=values.dtype.type(0))


def _place(key: int) -> int:
    return key


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before * np.uint64(0x9E3779B97F4A7C15) ^ word


@dataclass
class _Layout:
    """How tokens are dealt out; it has no influence on what is counted.

    ``common`` has hashes of common words, the most common first.  The first ``frequent`` of them each precede
    more tokens than a part should hold.
    """

    order: int
    parts: int
    common: np.ndarray
    frequent: int


def _layout(rows: DataFrame, size: int, order: int, parts: int) -> _Layout:
    """Find common words in a sample of the texts."""
    def count(texts):
        seen = Counter()
        for _, _, text in texts:
            seen.update(bytes(text).lower().split())
            seen[b""] += 1
        yield from [(None, seen.total()), *seen.items()]

    probed = rows if size <= PROBED_BYTES else rows.sample(PROBED_BYTES / size, seed=1)
    counts = dict(probed.rdd.mapPartitions(count).reduceByKey(int.__add__).top(COMMON_WORDS, lambda pair: pair[1]))
    total = counts.pop(None, 0)
    words = sorted(counts, key=counts.get, reverse=True)
    return _Layout(order, parts, np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64),
                   sum(counts[w] * parts > total for w in words))


def _deal(rows, index: int, layout: _Layout):
    """Tokens with the words before them, each to the part of the word just before it.

    A part so has all that follows a context.  Tokens after a frequent word are dealt by the word before that.
    """
    order, parts, common = layout.order, layout.parts, len(layout.common)
    hashes, start = _WordHashes(), [END] * (order - 1)
    by_hash = np.argsort(layout.common)
    sorted_common = layout.common[by_hash]

    def dealt(number, docs, texts):
        source = index << 24 | number
        lengths = np.array([len(t) - order + 1 for t in texts])
        yield source % parts, ("docs", source, [(*d, n) for d, n in zip(docs, lengths.tolist())])
        doc = np.repeat(np.arange(len(docs), dtype=np.uint32), lengths)
        at = np.arange(len(doc)) + (doc.astype(np.int64) + 1) * (order - 1)
        known, ids = np.unique(np.concatenate(texts), return_inverse=True)
        # Common words have the same number everywhere, other words one in this batch.
        numbers = common + np.arange(len(known))
        _, here, there = np.intersect1d(known, sorted_common, assume_unique=True, return_indices=True)
        numbers[here] = by_hash[there]
        last = ids[at - min(1, order - 1)]
        part = known[last]
        often = numbers[last] < layout.frequent
        part[often] = _pair_keys(part[often], known[ids[at[often] - 2]] if order > 2 else at[often].astype(np.uint64))
        part = (part % np.uint64(parts)).astype(np.int64)
        by_part = np.argsort(part, kind="stable")
        ends = np.cumsum(np.bincount(part, minlength=parts))
        learned = np.array([held_out is False for _, held_out in docs])
        ids = numbers[ids]
        for to, (begin, end) in enumerate(zip([0, *ends[:-1]], ends)):
            if begin < end:
                chosen = by_part[begin:end]
                words = np.concatenate([ids[at[chosen] - back] for back in range(order)])
                rare = words >= common
                own, words[rare] = np.unique(words[rare], return_inverse=True)
                words[rare] += common
                yield to, ("tokens", source, _packed(
                    _steps(known[own - common]), *np.split(words.astype(np.uint32), order), _steps(doc[chosen]),
                    learned[doc[chosen]].view(np.uint8)))

    number, docs, texts, size = 0, [], [], 0
    for doc_id, held_out, text in rows:
        docs.append((doc_id, held_out))
        texts.append(np.array([*start, *map(hashes.__getitem__, bytes(text).lower().split()), END], np.uint64))
        size += len(text)
        if size >= BATCH_BYTES:
            yield from dealt(number, docs, texts)
            number, docs, texts, size = number + 1, [], [], 0
    if docs:
        yield from dealt(number, docs, texts)


class _Part:
    """The tokens of one part, with numbers for their words."""

    def __init__(self, records, layout: _Layout):
        order, common = layout.order, len(layout.common)
        self.order, self.frequent = order, layout.frequent
        self.docs, self.sources, totals, blocks = [], [], {}, []
        for _, (kind, source, data) in records:
            if kind == "docs":
                self.docs.append((source, data))
            elif kind == "totals":
                totals[source] = _unpacked(data)[0]
            else:
                rare, *ids, doc, learned = _unpacked(data)
                self.sources.append((source, np.cumsum(doc, dtype=np.int64)))
                blocks.append((np.cumsum(rare, dtype=np.uint64), ids, learned))
        self.empty = not blocks
        if self.empty:
            return
        rare, number = np.unique(np.concatenate([b[0] for b in blocks]), return_inverse=True)
        self.words = words = np.concatenate([layout.common, rare])
        number = np.concatenate([np.arange(common), common + number])
        starts = np.cumsum([0, *[len(b[0]) for b in blocks]])
        self.columns = [np.concatenate([number[np.where(b[1][back] < common, 0, at) + b[1][back]]
                                        for at, b in zip(starts, blocks)]) for back in range(order)]
        self.learned, self.size = np.concatenate([b[2] for b in blocks]), len(words)
        occurs = np.bincount(self.columns[0], minlength=self.size) > 0
        self.word, self.gram = np.flatnonzero(occurs), (np.cumsum(occurs) - 1)[self.columns[0]]
        self.counts = np.bincount(self.gram, self.learned).astype(np.int64)
        keys = words[self.word]
        # Pairs that begin with a frequent word are counted in many parts, as single words are.
        self.shared = np.zeros(0, np.int64)
        shared_counts = np.zeros(0, np.int64)
        if order > 1 and self.frequent:
            after = self.columns[1] < self.frequent
            pairs = self.gram[after] * self.size + self.columns[1][after]
            self.shared, pair = np.unique(pairs, return_inverse=True)
            shared_counts = np.bincount(pair, self.learned[after], len(self.shared)).astype(np.int64)
            keys = np.concatenate([keys, _pair_keys(words[self.shared % self.size],
                                                    words[self.word[self.shared // self.size]])])
        by_key = np.argsort(keys)
        self.keys, self.key_counts = keys[by_key], np.concatenate([self.counts, shared_counts])[by_key]
        if totals:
            found = np.empty(len(keys), np.int64)
            found[by_key] = np.concatenate([totals[at] for at in sorted(totals)])
            # One of the parts that share a count has its lowest bit set and stands for all.
            self.counts, self.counted = found[:len(self.word)] >> 1, (found[:len(self.word)] & 1).astype(bool)
            self.shared_counts, self.shared_counted = found[len(self.word):] >> 1, found[len(self.word):] & 1

    def longer(self):
        """``(count, counted, context, shorter)`` for the n-grams of two words, three, and so on.

        ``shorter`` is the n-gram without its first word.  The last ``gram`` has the n-gram of every token.
        """
        context = self.columns[min(1, self.order - 1)]
        for n in range(2, self.order + 1):
            if n > 2:
                context = np.unique(context * self.size + self.columns[n - 1], return_inverse=True)[1]
            keys, gram = np.unique(self.gram * self.size + self.columns[n - 1], return_inverse=True)
            count = np.bincount(gram, self.learned).astype(np.int64)
            token = np.empty(len(keys), np.int64)
            token[gram] = np.arange(len(gram))
            counted = np.ones(len(keys), bool)
            if n == 2 and len(self.shared):
                at = np.searchsorted(keys, self.shared)
                count[at], counted[at] = self.shared_counts, self.shared_counted
            shorter, self.gram = self.gram[token], gram
            yield count, counted, context[token], shorter


def _ask(records, index: int, layout: _Layout):
    """Words and shared pairs of a part, each to the task that adds up its count."""
    part = _Part(records, layout)
    if not part.empty:
        parts = layout.parts
        to = (part.keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        ends = np.searchsorted(to, np.arange(parts, dtype=np.uint64), side="right")
        for at, (begin, end) in enumerate(zip([0, *ends[:-1]], ends)):
            if begin < end:
                yield at, (index, _packed(_steps(part.keys[begin:end]), part.key_counts[begin:end]))


def _add_up(records, index: int):
    """Total counts for the parts that asked, in the order in which they asked."""
    asked = [(part, *_unpacked(data)) for _, (part, data) in records]
    if asked:
        _, key = np.unique(np.concatenate([np.cumsum(keys, dtype=np.uint64) for _, keys, _ in asked]),
                           return_inverse=True)
        total = np.bincount(key, np.concatenate([counts for *_, counts in asked])).astype(np.int64)
        one = np.empty(len(total), np.int64)
        one[key] = np.arange(len(key))
        answer = total[key] << 1
        answer[one] |= 1
        for (part, keys, _), found in zip(asked, np.split(answer, np.cumsum([len(a[1]) for a in asked])[:-1])):
            yield part, ("totals", index, _packed(found))


def _by_count(counts: np.ndarray) -> np.ndarray:
    """How many types occur once to six times, how many in all, and their total."""
    few = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]
    return np.array([*few, np.count_nonzero(counts), counts.sum()])


def _part_stats(records, layout: _Layout):
    """Counts by order, and for each frequent word those of the pairs and of the words that follow it."""
    part = _Part(records, layout)
    if part.empty:
        return
    yield 1, _by_count(part.counts[part.counted])
    for n, (count, counted, context, shorter) in enumerate(part.longer(), 2):
        yield n, _by_count(count[counted])
        if n == 2 and len(part.shared):
            for word in np.unique(part.shared % part.size):
                own = counted & (context == word) & (count > 0)
                followers = part.counts[shorter[own]]
                yield ("after", int(part.words[word])), np.concatenate(
                    [_by_count(count[own]), _by_count(followers)])


def _part_scores(records, layout: _Layout, stats: dict):
    """For each batch of texts the sums over the tokens of this part."""
    part = _Part(records, layout)
    for source, docs in part.docs:
        yield source, ("docs", docs)
    if part.empty:
        return
    single, (*_, distinct, total) = WordProbabilities(stats[1]), stats[1]
    word, count = part.gram, part.counts
    base = np.log10((count + 0.5) / (total + 0.5 * (distinct + 1)))
    prob = single(count)
    known = count > 0
    for n, (count, _, context, shorter) in enumerate(part.longer(), 2):
        factors, lower = discounts(stats[n]), prob[shorter]
        factor = np.where(count <= DISCOUNTED, factors[np.minimum(count, DISCOUNTED)], 1.0)
        seen, freed = np.bincount(context, count), np.bincount(context, (1 - factor) * count)
        mass = np.bincount(context, lower * (count > 0))
        if n == 2:
            for at in range(min(part.frequent, len(seen))):
                if (after := stats.get(("after", int(part.words[at])))) is not None:
                    pairs, words = np.split(after, 2)
                    few = np.arange(1, DISCOUNTED + 1)
                    seen[at] = pairs[-1]
                    freed[at] = ((1 - factors[1:]) * few * pairs[:DISCOUNTED]).sum()
                    mass[at] = (words[-1] - ((1 - single.factors[1:]) * few * words[:DISCOUNTED]).sum()) / single.total
        # A context whose n-grams are all frequent counts as followed once by something new.
        extra = np.where(freed > 0, 0, 1)
        size = seen + extra
        backoff = np.where(seen > 0, (freed + extra) / size / np.maximum(1e-9, 1 - mass), 1.0)
        prob = np.where(count > 0, factor * count / size[context], backoff[context] * lower)
    sums = [np.rint(np.log10(prob) / STEP).astype(np.int64)[part.gram],
            np.rint(base / STEP).astype(np.int64)[word], known.astype(np.int64)[word]]
    begin = 0
    for source, doc in part.sources:
        first = np.flatnonzero(np.diff(doc, prepend=-1))
        yield source, ("sums", _packed(_steps(doc[first]), *[
            np.add.reduceat(s[begin:begin + len(doc)], first) for s in sums]))
        begin += len(doc)


def _finish(records, total: int):
    docs, sums = {}, {}
    for source, (kind, data) in records:
        if kind == "docs":
            docs[source] = data
        else:
            sums.setdefault(source, []).append(data)
    for source, rows in docs.items():
        added = np.zeros((3, len(rows)), np.int64)
        for data in sums.pop(source, []):
            doc, *values = _unpacked(data)
            # A text occurs once in the sums of a part.
            added[:, np.cumsum(doc)] += values
        for (doc_id, held_out, n_tokens), score, base, known in zip(rows, *added.tolist()):
            yield doc_id, held_out, n_tokens, known, total, base * STEP, score * STEP


def katz_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = 3, part_bytes: int = PART_BYTES) -> DataFrame:
    """Score every text of ``docs`` by a model of those that are not ``held_out``.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``: the
    number of tokens, how many of them training texts hold, the tokens of all training texts, and
    the text's log10 probability by single words with half a count added and by the model.  A null text
    counts as empty.

    The model is that of ``train_katz_model``, but is not stored.  Tokens are shuffled once, to one part for about
    ``part_bytes`` of text, where all n-grams with the same context meet.  There they are counted and scored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"),
                       F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    layout = spark.sparkContext.broadcast(_layout(rows, size, order, parts))
    tokens = rows.rdd.mapPartitionsWithIndex(lambda i, texts: _deal(texts, i, layout.value)).partitionBy(parts, _place)
    asked = tokens.mapPartitionsWithIndex(lambda i, part: _ask(part, i, layout.value))
    totals = (asked.partitionBy(parts, _place).mapPartitionsWithIndex(lambda i, keys: _add_up(keys, i))
              .partitionBy(parts, _place))
    # Both are dealt alike, so nothing moves when they meet.
    counted = tokens.union(totals)
    none = dict.fromkeys(range(1, order + 1), np.zeros(DISCOUNTED + 3, np.int64))
    stats = none | dict(counted.mapPartitions(lambda part: _part_stats(part, layout.value))
                        .reduceByKey(np.add, 1).collect())
    total = int(stats[1][-1])
    scores = (counted.mapPartitions(lambda part: _part_scores(part, layout.value, stats))
              .partitionBy(parts, _place).mapPartitions(lambda sums: _finish(sums, total)))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return written(spark.createDataFrame(
        scores, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double", verifySchema=False), "katz-scores")
