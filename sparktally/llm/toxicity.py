"""Toxicity scores that see through disguised spelling.

Insults are often written with digits for letters, repeated letters or spaces in between.
Spans that look like that are read as the output of a noisy channel: every sign could stand
for a few letters, or for none, and the most likely word under a character language
model of the corpus is found with the Viterbi algorithm.  Texts are then scored by the words
they hold in plain and in restored spelling.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.tables import written
from sparktally.llm.text_batches import map_texts

#: Letters that other signs are written for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
              "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
              "*": "aeiou"}
#: Signs put between letters.
BETWEEN = frozenset(" .-_*!'\n\t")
#: Each sign's letters with their symbols, and the letters themselves.
_LETTERS = {sign: [(ord(c) - 96, c) for c in letters]
            for sign, letters in [*STANDS_FOR.items(), *((c, c) for c in string.ascii_lowercase)]}
#: Longer spans hardly occur twice, so what they stand for is not kept.
KEPT_SPAN = 40

#: What may stand between letters set apart: white space, brackets, punctuation and signs without width.
_GAPS = frozenset(set(map(chr, range(0x21))) | set(string.punctuation) - set("@$!") | set("\u200b\u200c\u200d\u2060\ufeff"))
_GAP, _PLAIN_GAP = (f"[{re.escape(''.join(sorted(signs)))}]" for signs in (_GAPS, _GAPS - set(STANDS_FOR)))
_SPACED = re.compile(rf"(?<![^\W_])[a-z0-9@$!](?:{_GAP}+[a-z0-9@$!](?![^\W_])){{2,}}")
#: The second sign of a spaced span, with the gap before it: faster to look for than its start.
_SECOND = re.compile(rf"{_GAP}[a-z0-9@$!](?={_GAP}+[a-z0-9@$!](?![^\W_]))")
_WORD = re.compile(r"[^\W\d_]+")
_DOUBLED = re.compile(r"(.)\1+")
_PARTS = re.compile(r"[^\W_][\W_]+[^\W_]")
_LONG_RUN = re.compile(r"([^*])\1{3,}")

# Symbols of the language model: 0 outside words, 1 to 26 a to z, 27 any other letter.
_SYMBOLS = 28


def _symbols(text: bytes) -> np.ndarray:
    return _symbol_table()[np.frombuffer(text, np.uint8)]


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for first in (ord("a"), ord("A")):
        table[first:first + 26] = range(1, 27)
    table[128:] = 27
    return table


def _symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter else 0


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability of each symbol after each two others, from all texts."""
    size = _SYMBOLS ** 3

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for text in batch.column(0):
                s = _symbols(text.as_buffer())
                total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["at", "n"])

    # Padding gives every text, the empty one too, a first and a last symbol.
    padded = F.concat(F.lit("  "), F.coalesce(F.col(text_col), F.lit("")), F.lit(" "))
    rows = (docs.select(padded.alias("text")).mapInArrow(count, "at long, n long")
            .groupBy("at").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(size)
    counts[rows["at"]] = rows["n"]
    triples = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    pairs = (triples.sum(axis=0) + 1) / (triples.sum(axis=(0, 2))[:, None] + _SYMBOLS)
    return np.log((triples + 5 * pairs) / (triples.sum(axis=2, keepdims=True) + 5))


def restore(span: str, model: list, apart: bool = False) -> str:
    """The most likely plain spelling of a disguised, lower-cased span.

    The path through the lattice keeps the best way to each pair of last letters.  A sign that
    repeats the one before it may stand for nothing.  With ``apart``, signs between letters may
    also end a word, and the words come back with blanks between them.
    """
    # Where every letter stands alone, a single gap says nothing about where words end.
    free = apart and _SPACED.fullmatch(span) is not None
    paths, last = {(0, 0): (0.0, None)}, ""
    for sign in span:
        letters = _LETTERS.get(sign, ())
        other = not letters and sign.isalpha()
        gap = sign in BETWEEN or not (letters or other)
        skipped = sign == last or gap
        loss = 0.0 if free and gap and last not in BETWEEN else 2.0
        step: dict = {}
        for (a, b), (score, word) in paths.items():
            after = model[a][b]
            ways = [((b, k), score + after[k], (word, c)) for k, c in letters]
            if other:  # two bytes in the language model
                ways.append(((27, 27), score + after[27] + model[b][27][27], (word, sign)))
            if skipped:
                ways.append(((a, b), score - (loss if b else 0.0), word))
            if apart and gap and b:
                ways.append(((b, 0), score + after[0], (word, " ")))
            for state, value, spelled in ways:
                if state not in step or value > step[state][0]:
                    step[state] = (value, spelled)
        paths, last = step, sign
    ends = [(score + (model[a][b][0] if b else 0.0), word) for (a, b), (score, word) in paths.items()]
    word, found = max(ends, key=lambda end: end[0])[1], []
    while word:
        word, letter = word
        found.append(letter)
    return "".join(reversed(found))


def _any_spelling(words: list[str]) -> re.Pattern:
    """Finds each of ``words`` in a span, however disguised, as the group with its number.

    Letters may be repeated, apart or written as other signs, and a star hides any but the first.
    """
    signs = {c: c + "".join(s for s, letters in STANDS_FOR.items() if c in letters and s != "*")
             for c in string.ascii_lowercase}

    def spelled(word: str) -> str:
        kinds = [f"[{re.escape(signs.get(c, c))}]+" for c in word]
        return f"{_PLAIN_GAP}*".join([kinds[0], *[rf"(?:{kind}|\*)" for kind in kinds[1:]]])

    return re.compile(r"(?<![^\W_])(?:" + "|".join(f"({spelled(word)})" for word in words) + r")(?![^\W_])")


class Words:
    """Distinct lower-cased words of a text, in plain and in restored spelling.

    The words in ``known`` are found in disguised spans even where another reading is more likely.
    """

    def __init__(self, model: np.ndarray, known: Sequence[str] = ()):
        self._model = model.tolist()
        self._known = sorted(known, key=len, reverse=True)
        self._spelled = _any_spelling(self._known) if known else None
        self._restored = lru_cache(maxsize=50_000)(self._restore)
        self._single = lru_cache(maxsize=200_000)(self._undoubled)

    def __call__(self, text: str) -> set[str]:
        text = text.lower()
        words = set(_WORD.findall(text))
        words.update(list(map(self._single, words)))
        for span in _spaced_spans(text) | _disguised_spans(text):
            # A long run of one sign says no more than a short one, except how many letters stars hide.
            span = _LONG_RUN.sub(r"\1\1\1", span)
            words.update((self._restored if len(span) <= KEPT_SPAN else self._restore)(span))
        return words

    def _undoubled(self, word: str) -> str:
        """The word with each repeated letter once or twice, whichever is more likely.

        The letters on both sides decide, so this is what the lattice finds, without the other signs.
        """
        def letters(run: re.Match) -> str:
            a, b, c = (_symbol(word[at:at + 1]) for at in (run.start() - 1, run.start(), run.end()))
            after = self._model[a][b]
            return run[1] if after[c] - 2.0 > after[b] + self._model[b][b][c] else 2 * run[1]

        return _DOUBLED.sub(letters, word)

    def _restore(self, span: str) -> list[str]:
        """The span read as one word and, if it has gaps, as several, and the known words in it."""
        words = [restore(span, self._model)]
        if _PARTS.search(span):
            words += restore(span, self._model, apart=True).split()
        if self._spelled:
            spaced = _SPACED.fullmatch(span) is not None
            for found in self._spelled.finditer(span):
                word = self._known[found.lastindex - 1]
                # Three letters in a row are part of many spaced words.
                if any(map(str.isalpha, found[0])) and (len(word) > 3 or not spaced or found[0] == span):
                    words.append(word)
        return words


def _spaced_spans(text: str) -> set[str]:
    """Runs of at least three single signs with gaps between them."""
    spans, end = set(), 0
    for second in _SECOND.finditer(text):
        start = second.start()
        while start >= end and text[start] in _GAPS:
            start -= 1
        if start >= end and (found := _SPACED.match(text, start)):
            spans.add(found[0])
            end = found.end()
    return spans


@lru_cache(maxsize=1)
def _sign_kinds() -> np.ndarray:
    """For each character of the basic plane: 1 for a to z, 2 for signs that stand for letters, 4
    for white space, 8 for other signs that may stand within a word, else 0.

    An apostrophe belongs to many plain words.
    """
    kinds = np.zeros(65536, np.uint8)
    kinds[ord("a"):ord("z") + 1] = 1
    kinds[[ord(sign) for sign in STANDS_FOR]] = 2
    kinds[[ord(sign) for sign in _GAPS - set("'") if sign not in STANDS_FOR]] = 8
    kinds[[code for code in range(65536) if chr(code).isspace()]] = 4
    return kinds


def _disguised_spans(text: str) -> set[str]:
    """Pieces between white space that may be disguised words.

    They have a sign that stands for a letter beside a letter, or two different ones that are no digits, or
    letters on both sides of another sign, or a letter three times in a row.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _sign_kinds()[np.minimum(codes, 65535)]
    same = codes[1:] == codes[:-1]
    signs = (kinds == 2) & ((codes < ord("0")) | (codes > ord("9"))) & (codes != ord("*"))
    beside = np.flatnonzero((kinds[1:] + kinds[:-1] == 3) | (signs[1:] & signs[:-1] & ~same))
    within = np.flatnonzero((kinds[1:-1] == 8) & (kinds[:-2] == 1) & (kinds[2:] == 1))
    tripled = [at for at in np.flatnonzero(same[1:] & same[:-1]).tolist() if _WORD.match(text[at])]
    gaps = np.concatenate([[-1], np.flatnonzero(kinds == 4), [len(text)]])
    after = np.unique(np.searchsorted(gaps, np.concatenate([beside, within, np.array(tripled, np.int64)])))
    starts, ends = gaps[after - 1] + 1, gaps[after]
    return {text[start:end] for start, end in zip(starts.tolist(), ends.tolist())}


def _terms(word: str) -> list[int]:
    """A word and its beginnings, hashed: many languages inflect and compound at the end."""
    return [xxhash.xxh3_64_intdigest(word) >> 1,
            *[xxhash.xxh3_64_intdigest(f"{word[:n]}*") >> 1 for n in (4, 5, 6) if len(word) >= n]]


def _text_terms(words: set[str]) -> np.ndarray:
    return np.unique(np.array([t for word in words for t in _terms(word)], np.int64))


def _toxic_terms(texts: list[np.ndarray], names: np.ndarray, clean: np.ndarray,
                 least: int) -> dict[int, float]:
    """Terms that mark toxic texts, with the share of texts holding them that are toxic.

    ``texts`` has the numbers of the terms in each toxic text, and ``clean`` says how many clean texts
    hold a term.  The term that explains the most toxic texts is taken first, and those texts then
    count half, so that words which merely stand beside it gain little.
    """
    ids, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    found: dict[int, float] = {}
    weight, open_ = np.ones(len(texts)), np.ones(len(names), bool)
    while True:
        # A clean text weighs as much as several toxic ones.
        value = (np.bincount(ids, weight[owner], minlength=len(names)) - 5.0 * clean) * open_
        best = int(np.argmax(value))
        if value[best] < least:
            return found
        holding = owner[ids == best]
        found[int(names[best])] = (len(holding) + 0.5) / (len(holding) + clean[best] + 1)
        weight[holding] /= 2
        open_[best] = False


def _word_value(terms: dict[int, float], word: str) -> float:
    return max((terms.get(t, 0.0) for t in _terms(word)), default=0.0)


class ToxicityModel:
    """The character model, the terms that mark toxic texts, and the words they mark by themselves."""

    def __init__(self, characters: np.ndarray, terms: dict[int, float], base: float,
                 words: Sequence[str] = ()):
        self.characters, self.terms, self.base, self.words = characters, terms, base, words

    def scorer(self):
        """A function from texts to scores from 0 to 1."""
        words_of = Words(self.characters, self.words)
        value = lru_cache(maxsize=200_000)(lambda word: _word_value(self.terms, word))

        def score(texts: list[str]):
            out = []
            for text in texts:
                clean = 1 - self.base
                for word in words_of(text):
                    if share := value(word):
                        clean *= 1 - share
                out.append(1 - clean)
            return (out,)

        return score


def train_toxicity_model(docs: DataFrame, labelled: DataFrame, sample: int = 12_000,
                         least: int = 3, text_col: str = "text") -> ToxicityModel:
    """Learn from about ``sample`` of the texts in ``labelled``, chosen by a hash.

    ``labelled`` has the columns ``text`` and ``toxic`` (0 or 1); the character model is
    counted over all texts of ``docs``.  Of equal texts one is used.  Without toxic texts
    every score is 0.
    """
    characters = character_model(docs, text_col)
    labelled = labelled.where("text is not null and toxic in (0, 1)")
    share = int(1_000_000 * min(1.0, sample / max(1, labelled.count())))
    chosen = written(labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
                     .select("text", "toxic").distinct(), "labelled-texts")
    shared = docs.sparkSession.sparkContext.broadcast(characters)

    def all_terms():
        words_of = Words(shared.value)
        return lambda texts: ([_text_terms(words_of(text)).tobytes() for text in texts],)

    rows = map_texts(chosen.where("toxic = 1"), all_terms, "terms binary", keep=()).toPandas()
    toxic = [np.frombuffer(t, np.int64) for t in rows["terms"]]
    names, counts = np.unique(np.concatenate([*toxic, np.empty(0, np.int64)]), return_counts=True)
    names = names[counts >= least]
    if not len(names):
        return ToxicityModel(characters, {}, 0.0)
    known = docs.sparkSession.sparkContext.broadcast(names)

    def known_terms():
        words_of = Words(shared.value)
        return lambda texts: ([np.flatnonzero(np.isin(known.value, _text_terms(words_of(text)),
                                                      assume_unique=True)) for text in texts],)

    counted = (map_texts(chosen.where("toxic = 0"), known_terms, "terms array<int>", keep=())
               .select(F.explode("terms").alias("term")).groupBy("term").count().toPandas())
    clean = np.zeros(len(names))
    clean[counted["term"].to_numpy(int)] = counted["count"]
    places = [np.flatnonzero(np.isin(names, t, assume_unique=True)) for t in toxic]
    found = _toxic_terms(places, names, clean, least)
    missed = sum(not any(x in found for x in names[place].tolist()) for place in places)

    def marked_words():
        return lambda texts: ([[word for word in set(_WORD.findall(text.lower()))
                                if _word_value(found, word) >= 0.5] for text in texts],)

    marked = map_texts(chosen.where("toxic = 1"), marked_words, "words array<string>", keep=())
    words = [row["word"] for row in marked.select(F.explode("words").alias("word")).groupBy("word")
             .count().where(F.col("count") >= least).collect()]
    return ToxicityModel(characters, found, min(0.4, missed / chosen.count()), words)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep=("doc_id",),
                   text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to the columns in ``keep``, for every whole text.

    A null text counts as empty, and an empty text gets the lowest score there is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda: shared.value.scorer(), "score double", keep, text_col)
