"""Finding words in disguised spelling.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from sparktally.llm import toxicity as T


def test_disguised_spans_are_pieces_with_signs_among_letters():
    text = "st0ne 2024 sooo fine-day a\tb@d　kl!p 😀😀😀 éée ééé " + "x1" * 40 + " it's @$$ $5 !! and/or"
    assert T._disguised_spans(text) == {"st0ne", "sooo", "fine-day", "b@d", "kl!p", "ééé", "x1" * 40, "@$$", "and/or"}
    assert T._disguised_spans("") == T._disguised_spans("a") == T._disguised_spans(" \n ") == set()


def test_spaced_spans_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices("ab1@ .-_*é\n/(\u200b", k=rng.randint(0, 40)))
        assert T._spaced_spans(text) == {m[0] for m in re.finditer(T._SPACED, text)}, text


@pytest.fixture(scope="module")
def score(spark):
    """Scores by a model that knows a few insults in plain spelling."""
    rng, insults = random.Random(7), ["idiot", "moron", "jackass", "ass"]
    plain = "he is a you there i know the old garden and our letter was on time class good food".split()
    rows = [(" ".join([*rng.choices(plain, k=25), insults[i // 4 % 4] if i % 4 == 0 else "friend",
                       *rng.choices(plain, k=5)]), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "text string, toxic int")
    scorer = T.train_toxicity_model(docs, docs).scorer()
    return lambda text: scorer([text])[0][0]


@pytest.mark.parametrize("text", [
    "idi" + "o" * 60 + "t", "m0r" + "0" * 500 + "n", "see/the/old/garden/and/our/letter/m0r0n/was/on/time",
    "!d!0+", "a$$", "@$$", "m****", "mo-ron", "you mo_ron", "mo.ron", "id.iot", "i/d/i/o/t", "i,d,i,o,t", "(m)(o)(r)(o)(n)",
    "m\no\nr\no\nn", "m\to\tr\to\tn", "m\u200bo\u200br\u200bo\u200bn", "iiddiioott", "moronn", "you m*r*n there"])
def test_insults_are_found_in_long_signed_and_doubled_spelling(score, text):
    assert score(text) >= 0.5


@pytest.mark.parametrize("text", [
    "you are there", "well-known and/or class.food", "a, b, c (d) 1/2/3", "$455 +49 5!", "good food class letter", "5****", "**good** - food!!", "class1c a5", "x1" * 4000])
def test_plain_texts_with_signs_stay_clean(score, text):
    assert score(text) < 0.5


@pytest.mark.parametrize("text", [
    "He is a m o r o n", "y o u m o r o n", "I  i d i o t", "h e i s a n i d i o t a n d i k n o w t h e g a r d e n"])
def test_spaced_insults_are_found_beside_other_single_letters(score, text):
    assert score(text) >= 0.5


def test_gaps_may_end_words(score):
    assert score("c l a s s") < 0.5
    # In this model any letter is as likely as any other, but words end after "on".
    model = [[[-3.0] * 28 for _ in range(28)] for _ in range(28)]
    model[15][14] = [-0.1, *[-9.0] * 27]
    assert T.restore("o n t o p", model, apart=True) == "on top"
    assert T.restore("o n t o p", model) == "ontop"
