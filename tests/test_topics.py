"""Topics against themes that made-up books are drawn from."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from sparktally.plans.topics import book_topics


def _line(pick, book):
    theme = pick.choice([book % 4, (book // 4) % 4])
    return " ".join(f"theme{theme}word{int(pick.random() ** 2 * 40)}" for _ in range(8))


def test_topics_foretell_unseen_lines(spark):
    pick = random.Random(2)
    learned = [(f"b{b}", _line(pick, b)) for b in range(16) for _ in range(40)] + [("blank", "..."), ("one", "theme0word1")]
    found = book_topics(spark.createDataFrame(learned, "book string, line string"), k=5, passes=15).collect()
    shares, words, topics = defaultdict(dict), defaultdict(dict), Counter()
    for kind, name, topic, weight in found:
        (shares if kind == "book" else words)[name][topic] = weight
        topics[topic] += weight if kind == "word" else 0
    assert set(shares) == {book for book, _ in learned} - {"blank"}
    assert set(words) == {word for _, line in learned for word in line.split()} - {"..."}
    assert all(sum(s.values()) == pytest.approx(1) and len(s) == 5 for s in shares.values())
    assert all(topics[t] == pytest.approx(1) for t in range(5))
    common = Counter(word for _, line in learned for word in line.split())
    gains = [math.log(sum(shares[f"b{b}"][t] * words[word][t] for t in range(5)) / (common[word] / common.total()))
             for b in range(16) for _ in range(10) for word in _line(pick, b).split() if word in words]
    assert sum(gains) / len(gains) > 0.5


def test_no_words_give_no_topics(spark):
    assert book_topics(spark.createDataFrame([("b", "--")], "book string, line string"), k=2, passes=1).count() == 0
