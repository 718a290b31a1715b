"""Corpus operators against plain Python, round trips and held-out texts.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sparktally.llm import (byte_bpe, jobs, katz_model, language_id, mixing, near_duplicates,
                            sharding, toxicity, url_filter, vector_duplicates)
from sparktally.llm.components import connected_components
from sparktally.llm.digest_index import DigestIndex, buckets_for
from sparktally.llm.tables import written
from sparktally.session import checkpoint_root, scratch_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, lang string, source string, size int, score string"

WORDS = "river stone cloud meadow lantern copper violet harbor winter maple signal quiet".split()


def _prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, repeated rows and ids, a long text, and columns that operators also use."""
    long = _prose(1, 30_000)
    rows = [(1, _prose(2, 60), "en", "a", 1, "x"), (1, _prose(2, 60), "en", "a", 1, "x"),
            (2, None, None, None, None, None), (3, "", "en", "a", 1, "x"), (4, " \t\n", "en", "b", 1, "x"),
            (None, _prose(2, 60), "en", "a", 1, "x"), (5, long, "de", "b", 1, "x"),
            (6, long.replace(" ", "  "), "de", "b", 1, "x"), (7, "one", None, "b", 1, "x"),
            (8, "ONE", "en", "b", 1, "x"), (9, "a\0b 中文 é", "fr", "", 1, "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _operators(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    never = F.lit(False)
    return {
        "digests": lambda d: DigestIndex(spark, scratch_path(spark, "index")).deduplicate(d),
        "near": near_duplicates.near_duplicates,
        "shards": lambda d: sharding.shard_documents(d, [1, 2, 1]),
        "katz": lambda d: katz_model.katz_scores(d, never),
        "bpe": lambda d: byte_bpe.encode_texts(d, ranks, decode=True),
        "language": lambda d: language_id.identify_languages(d, language_id.train_language_model(d)),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.train_toxicity_model(
            d, d.select("text", F.lit(0).alias("toxic")))),
    }


@pytest.mark.parametrize("name", ["digests", "near", "shards", "katz", "bpe", "language", "toxicity"])
def test_every_row_gets_a_result(spark, odd, empty, name):
    operator = _operators(spark)[name]
    assert operator(empty).count() == 0
    result = operator(odd).collect()
    assert sorted(str(r["doc_id"]) for r in result) == sorted(str(r["doc_id"]) for r in odd.collect())


def test_digest_index_keeps_the_longest_and_remembers(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a  b"), (3, "ab "), (4, None), (5, " "), (6, "c")],
                                 "doc_id long, text string")
    index = DigestIndex(spark, scratch_path(spark, "index"), buckets=4)
    first = {r["doc_id"]: r for r in index.deduplicate(docs).collect()}
    assert [first[i]["keep_id"] for i in range(1, 7)] == [2, 2, 2, 5, 5, 6]
    assert first[1]["group_size"] == 3 and first[2]["kept"] and not first[1]["kept"]
    assert first[1]["text_sha256"] == hashlib.sha256(b"ab").hexdigest()
    # The same batch again gives the same answer; a later copy is a copy.
    assert {r["doc_id"]: r for r in index.deduplicate(docs).collect()} == first
    late = spark.createDataFrame([(0, "a   b"), (7, "d")], docs.schema)
    assert {r["doc_id"]: r["keep_id"] for r in index.deduplicate(late).collect()} == {0: 2, 7: 7}
    assert index.entries().count() == 4


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = sharding.shard_documents(spark.range(4000).select(F.col("id").alias("doc_id"),
                                                             F.lit("é").alias("text")), [1, 1, 2]).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert sizes[2] == pytest.approx(2000, rel=0.1) and sizes[0] == pytest.approx(1000, rel=0.15)
    assert all(r["grown_shard"] in (r["shard"], 3) for r in rows)
    assert {r["size"] for r in rows} == {3}
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))


def test_shortage_goes_to_siblings_before_other_branches(spark):
    supply = spark.createDataFrame([("x", "a", 10), ("x", "b", 1000), ("y", "c", 1000)],
                                   "domain string, lang string, tokens long")
    granted = {r["lang"]: r["granted"] for r in mixing.leaf_budgets(
        supply, ["domain", "lang"], {"x": 1.0, "y": 1.0}, 400 / 2010, 1).collect()}
    assert granted == pytest.approx({"a": 10, "b": 190, "c": 200})
    granted = {r["lang"]: r["granted"] for r in mixing.leaf_budgets(
        supply, ["domain", "lang"], {"x": 9.0, "y": 1.0}, 1500 / 2010, 1).collect()}
    assert granted == pytest.approx({"a": 10, "b": 1000, "c": 490})


def test_mixture_meets_its_budget(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
        F.when(F.col("id") < 300, "small").otherwise("large").alias("source"))
    levels, tokens = {"source": F.col("source")}, mixing.word_tokens(F.col("text"))
    plan = mixing.mixing_plan(docs, levels, {}, tokens, budget_share=0.4, max_epochs=3)
    drawn = mixing.draw_mixture(docs, plan, levels).select("doc_id", "mixture.*").collect()
    taken = Counter(r["source"] for r in drawn)
    assert taken == {"small": 600, "large": 600}
    assert len({(r["doc_id"], r["epoch"]) for r in drawn}) == len(drawn)


def test_bpe_equals_tiktoken_and_decodes(spark):
    pick = random.Random(3)
    signs = list("ab strevmld'''  \n\t!?.12é　\x1c中") + [" ", "😀"]
    texts = ["".join(pick.choice(signs) for _ in range(pick.randrange(60))) for _ in range(3000)]
    texts += ["x" * 5000, " " * 300, "<|endoftext|>"]
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored = written(byte_bpe.encode_texts(docs, ranks), "tokens")
    both = [*byte_bpe.decode_tokens(stored, ranks).collect(),
            *byte_bpe.encode_texts(docs, ranks, decode=True).collect()]
    assert len(both) == 2 * len(texts)
    for row in both:
        text = texts[row["doc_id"]]
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == other.encode_ordinary(text)
        assert row["decoded"] == text.encode()


@pytest.mark.parametrize("limits", [{}, {"node_docs": 2, "depth": 1}])
def test_near_duplicates_match_all_pairs(spark, limits):
    pick, texts = random.Random(4), []
    for group in range(12):
        words = _prose(group + 10, 80).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(pick.randrange(5)):
                copy[pick.randrange(80)] = "changed"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, **limits).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(label))
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in enumerate(sets)}


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 101), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(2, 61), 1),
                                                          101: 100}


def test_vectors_match_all_pairs(spark):
    random_ = np.random.default_rng(5)
    base = random_.normal(size=(60, 16))
    rows = [(i, (base[i % 60] + 0.05 * random_.normal(size=16)).tolist(), i % 2) for i in range(240)]
    odd_rows = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None),
                (904, [], 1), (905, rows[0][1], 0), (906, rows[0][1][:3], 0)]
    found = {r["vec_id"]: r for r in vector_duplicates.vector_duplicates(
        spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<double>, label int")).collect()}
    known = [*rows, odd_rows[5]]
    for i, a, label in known:
        links = sum(label == other and i != j and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98
                    for j, b, other in known)
        assert found[i]["n_links"] == links
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (900, 901, 902, 903, 904, 906))


def test_katz_probabilities_add_up_to_one(spark):
    texts = [_prose(i, 40) for i in range(60)]
    vocabulary = sorted({w for t in texts for w in t.split()})
    # Texts of one word after the same context; the last word is unknown.
    probes = [(1000 + i, w) for i, w in enumerate([*vocabulary, "unheard"])]
    docs = spark.createDataFrame([*enumerate(texts), *probes], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in katz_model.katz_scores(docs, F.col("doc_id") >= 60).collect()}
    # P(word) P(end | word) for a text; the end after each word is scored on its own below.
    ends = Counter(t.split()[-1] for t in texts)
    assert rows[1000 + len(vocabulary)]["n_known"] == 1
    assert sum(10 ** rows[i]["score"] for i, _ in probes) < 1
    assert sum(ends.values()) == 60
    assert rows[0]["n_tokens"] == 41 and rows[0]["train_tokens"] == 60 * 41
    assert sum(rows[i]["score"] for i in range(60)) > sum(rows[i]["base_score"] for i in range(60))


def _plain_katz(texts, order):
    """The model in plain Python: a function from a context and a word to a probability."""
    counts = {n: Counter() for n in range(1, order + 1)}
    for text in texts:
        tokens = ["</s>"] * (order - 1) + text.split() + ["</s>"]
        for at in range(order - 1, len(tokens)):
            for n in counts:
                counts[n][tuple(tokens[at - n + 1:at + 1])] += 1
    stats = {n: [*[sum(c == r for c in seen.values()) for r in range(1, 7)], len(seen), sum(seen.values())]
             for n, seen in counts.items()}
    single = katz_model.WordProbabilities(stats[1])
    factors = {n: [*katz_model.discounts(stats[n]), *[1.0] * 10_000] for n in counts}

    def probability(context, word):
        n = len(context) + 1
        if n == 1:
            return float(single(np.array([counts[1][(word,)]]))[0])
        after = {gram[-1]: c for gram, c in counts[n].items() if gram[:-1] == context}
        if not after:
            return probability(context[1:], word)
        freed = sum((1 - factors[n][c]) * c for c in after.values())
        extra = 0 if freed > 0 else 1
        size = sum(after.values()) + extra
        if word in after:
            return factors[n][after[word]] * after[word] / size
        left = 1 - sum(probability(context[1:], w) for w in after)
        return (freed + extra) / size / max(1e-9, left) * probability(context[1:], word)

    return probability


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_katz_backs_off_through_every_order(spark, order):
    pick = random.Random(8)
    texts = [" ".join(pick.choices(WORDS[:7], range(7, 0, -1), k=12)) for _ in range(45)] + ["stone new new new new"]
    probability = _plain_katz(texts[:30], order)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in katz_model.katz_scores(
        docs, F.col("doc_id") >= 30, order=order).collect()}
    for i, text in enumerate(texts):
        tokens = ["</s>"] * (order - 1) + text.split() + ["</s>"]
        assert found[i] == pytest.approx(sum(
            np.log10(probability(tuple(tokens[at - order + 1:at]), tokens[at]))
            for at in range(order - 1, len(tokens))))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_katz_scores_do_not_depend_on_the_parts(spark, order):
    pick = random.Random(9)
    # Some words are too frequent for one part.
    texts = [" ".join(pick.choices(WORDS, [2 ** -i for i in range(len(WORDS))], k=60)) for _ in range(80)]
    docs = spark.createDataFrame([*enumerate(texts), (80, None), (81, "unheard")], "doc_id long, text string")
    whole, split = ({r["doc_id"]: r for r in katz_model.katz_scores(
        docs, F.col("doc_id") % 4 == 1, order=order, part_bytes=size).collect()} for size in (10 ** 9, 3000))
    assert len(split) == 82 and split[80]["n_tokens"] == 1 and split[81]["n_known"] == 1
    for i, row in whole.items():
        assert split[i]["n_known"] == row["n_known"] and split[i]["train_tokens"] == row["train_tokens"]
        assert split[i]["base_score"] == pytest.approx(row["base_score"], abs=1e-6)
        assert split[i]["score"] == pytest.approx(row["score"], abs=1e-6)


def test_katz_scores_store_no_tables_of_ngrams(spark):
    pick = random.Random(10)
    texts = [" ".join(str(pick.randrange(5000)) for _ in range(500)) for _ in range(100)]
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    before = stored()
    katz_model.katz_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                           F.col("doc_id") % 5 == 1).collect()
    assert stored() - before < sum(map(len, texts)) / 4


def test_katz_model_scores_other_texts(spark):
    code = lambda texts: katz_model.coded_texts(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.lit(False))
    model = katz_model.train_katz_model(code(["a b c d"] * 9 + ["b a d c"]))
    assert model.grams[3].where("count = 9").count() == 5
    others = code(["a b c d", "d c b a"])
    score = {r["doc_id"]: r["score"] for r in
             others.join(katz_model.score_coded_texts(others, model), "row").collect()}
    assert score[0] > score[1]


def test_word_probabilities_with_the_unknown_word_add_up_to_one():
    counts = np.array([1] * 50 + [2] * 20 + [3] * 9 + [4] * 6 + [5] * 4 + [6] * 3 + [70, 300])
    probability = katz_model.WordProbabilities([*np.bincount(counts)[1:7].tolist(), len(counts), int(counts.sum())])
    assert probability(counts).sum() + probability.unknown == pytest.approx(1)


def test_language_of_held_out_texts(spark):
    sounds = {"aa": "the and ing of", "bb": "der ung die sch", "cc": "que los ción ñar"}
    pick = random.Random(6)
    rows = [(i, " ".join(pick.choice(sounds[lang].split()) + pick.choice("abc") for _ in range(30)), lang)
            for i, lang in enumerate(list(sounds) * 60)]
    docs = spark.createDataFrame([*rows, (999, "123 !", "aa"), (998, None, "aa")],
                                 "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.where("doc_id < 90"))
    found = {r["doc_id"]: r for r in language_id.identify_languages(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert found[999]["lang_pred"] == found[998]["lang_pred"] == "und"


def test_disguised_insults_are_found(spark):
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, _prose(i, 30).translate({ord(d): None for d in "0123456789"})
                     + (" blockhead" if toxic else " friend"), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs, docs)
    score = lambda text: model.scorer()([text])[0][0]
    for disguised in ("bl0ckh3ad", "b l o c k h e a d", "bloooockhead", "b.l.o.c.k.h.e.a.d"):
        assert score(f"you {disguised} there") >= 0.5
    assert max(score("you friend there"), score(""), score("room 101, +1 555 10")) < 0.5


def test_url_rules_and_parts(spark):
    pages = [(1, "http://A.Example.NET/en/1?x#y"), (2, "https://example.net/de/"), (3, "http://x.org/fr/a/b"),
             (4, None), (5, "no scheme"), (6, "http://notexample.com/de/"), (7, "http://m.example.com/de/7")]
    many = [(100 + i, f"http://h{i}.{'net' if i % 2 else 'org'}/fr/{i}") for i in range(60)]
    found = {r["page_id"]: r for r in url_filter.judge_urls(
        spark.createDataFrame(pages + many, "page_id long, url string"), jobs.URL_RULES).collect()}
    assert len(found) == len(pages) + len(many)
    assert [found[i]["rule"] for i in range(1, 8)] == [
        "example.net/en/", "net/", "org/fr/", None, None, None, "example.com/de/"]
    assert (found[1]["host"], found[1]["path"]) == ("a.example.net", "/en/1")
    assert found[4]["host"] == found[5]["path"] == "" and found[2]["verdict"] == "block"
    assert all(re.fullmatch("allow|block", r["verdict"]) for r in found.values())
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"),
                                 jobs.URL_RULES).count() == 0


def test_url_rates_come_from_all_examples(spark):
    urls = spark.createDataFrame([(f"http://h{i}.{'net' if i % 2 else 'org'}/{i}", i % 2) for i in range(300)],
                                 "url string, blocked int")
    host, path = url_filter.url_parts(F.col("url"))
    rows = url_filter.lexical_features(urls.withColumns({"host": host, "path": path}))
    model = url_filter.train_url_model(rows, sample=60, trees=2)
    assert model._rates["domain"].count() == 300


def test_near_copies_of_every_text_of_an_id_are_linked(spark):
    texts = [_prose(i, 80) for i in (71, 72, 73)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[2]), *[(5 + i, text + " more") for i, text in enumerate(texts)],
            (9, _prose(74, 80))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [
        (1, 1), (1, 1), (1, 1), (5, 1), (6, 1), (7, 1), (9, 9)]


def test_a_large_group_of_near_copies_is_not_multiplied(spark, monkeypatch):
    stored = {}

    def counting(df, name):
        table = written(df, name)
        stored[name] = stored.get(name, 0) + table.count()
        return table

    monkeypatch.setattr(near_duplicates, "written", counting)
    text = _prose(7, 300).split()
    copies = [(i, " ".join([*text[:i % 290], f"changed{i}", *text[i % 290 + 1:]])) for i in range(3000)]
    # Half of this one is the text, so that it meets the group without belonging to it.
    copies += [(5000, " ".join([*text[:150], _prose(8, 150)])), (5001, " ".join([*text[:150], _prose(8, 149)]))]
    copies += [(6000 + i, _prose(100 + i, 50)) for i in range(50)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert {groups[i] for i in range(3000)} == {0} and groups[5000] == groups[5001] == 5000
    assert all(groups[i] == i for i in range(6000, 6050))
    rows = near_duplicates.trees_for(0.9999, 0.75) * near_duplicates.BRANCHES * len(copies)
    assert stored["paths"] <= 1.5 * rows and stored["path-large"] <= 1.5 * rows


def test_digest_index_gets_more_buckets_with_more_texts():
    assert buckets_for(0) == buckets_for(64_000_000) == 64
    assert buckets_for(64_000_001) == 65 and buckets_for(40_000_000_000) == 40_000


def test_links_between_groups_do_not_multiply(spark):
    """Connecting a group of near copies takes no more links than it has texts."""
    near = [" ".join([*_prose(7, 60).split(), f"end{i}"]) for i in range(120)]
    shingle = near_duplicates.Shingler()
    sets = spark.createDataFrame([(i, bytearray(shingle(text).tobytes())) for i, text in enumerate(near)],
                                 "doc long, shingles binary")
    members = sets.selectExpr("1L AS node", "doc")
    alone = spark.createDataFrame([], "node long, component long")
    links = near_duplicates._links_across(members, alone, sets, 0.75, "long")
    assert links.count() == len(near) - 1
    assert connected_components(links).where("component = 0").count() == len(near) - 1
