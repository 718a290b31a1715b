"""Language identification with a string kernel.

Two texts are as similar as the sets of characters, pairs and triples of characters
that occur in them: the number of shared ones over the geometric mean of both counts.
A bounded sample of labelled texts gives landmarks and a ridge regression per language in
the space they span (the Nyström method).  Scoring a batch of texts is then two matrix
products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.text_batches import map_texts

#: Character sequences of 1 to this length are looked at.
LENGTHS = 3
#: They are hashed to so many places.
PLACES = 8192
#: Texts compared at once.
ROWS = 512


def presence(texts: list[str]) -> np.ndarray:
    """A row per text with 1 where one of its character sequences is hashed to."""
    joined = "\0".join([*texts, ""]).lower()
    if joined.count("\0") != len(texts):  # a text holds the separator itself
        joined = "\0".join([*(t.replace("\0", " ") for t in texts), ""]).lower()
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = points == 0
    owner = np.cumsum(ends) - ends
    out = np.zeros((len(texts), PLACES), np.float32)
    hashed, crosses = np.zeros(len(points), np.uint64), np.zeros(len(points), bool)
    for n in range(LENGTHS):
        m = len(points) - n
        hashed = (hashed[:m] + points[n:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(31)
        crosses = crosses[:m] | ends[n:]
        inside = ~crosses
        out[owner[:m][inside], (hashed[inside] % np.uint64(PLACES)).astype(np.int64)] = 1
    return out


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    size = lambda x: np.sqrt(np.maximum(x.sum(axis=1), 1))
    return (a @ b.T) / size(a)[:, None] / size(b)


@dataclass
class LanguageModel:
    """Landmarks and, for each language, the weights of similarities to them."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The best language of every text and how sure it is, from 0 to 1."""
        best, score = [], []
        for i in range(0, len(texts), ROWS):
            values = _kernel(presence(texts[i:i + ROWS]), self.landmarks) @ self.weights
            best += [self.languages[j] for j in values.argmax(axis=1)]
            score += ((np.clip(values.max(axis=1), -1, 1) + 1) / 2).tolist()
        return best, score


def train_language_model(docs: DataFrame, per_language: int = 500, landmarks: int = 60,
                         ridge: float = 1e-3, text_col: str = "text",
                         lang_col: str = "lang") -> LanguageModel | None:
    """Learn from about ``per_language`` labelled texts of every language.

    The sample is chosen by a hash of the text; ``landmarks`` of each language's texts become
    landmarks.  Returns None if no row has both a text and a language.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    docs = docs.where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / F.lit(1e6)
    # A small corpus is used whole, whatever its hashes are.
    sample = docs.where((share[F.col("lang")] >= 1) | (place < share[F.col("lang")]))

    def make_work():
        return lambda texts: ([row.tobytes() for row in np.packbits(presence(texts) > 0, axis=1)],)

    rows = map_texts(sample, make_work, "bits binary", keep=("lang",)).toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["lang", "bits"], ignore_index=True)
    x = np.unpackbits(np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), -1),
                      axis=1).astype(np.float32)
    languages = sorted(set(rows["lang"]))
    y = np.where(rows["lang"].to_numpy()[:, None] == np.array(languages, object), 1.0, -1.0)
    chosen = rows.groupby("lang").sample(frac=1, random_state=0).groupby("lang").head(landmarks).index
    near, among = _kernel(x, x[chosen]).astype(float), _kernel(x[chosen], x[chosen]).astype(float)
    # Languages count alike, however many rows of each were drawn.
    weight = 1 / rows.groupby("lang")["lang"].transform("size").to_numpy(float)[:, None]
    left = near.T @ (weight * near) + ridge * (among + 1e-6 * np.eye(len(chosen)))
    weights = np.linalg.lstsq(left, near.T @ (weight * y), rcond=None)[0]
    return LanguageModel(languages, x[chosen], weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel | None, keep=("doc_id",),
                       text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the columns in ``keep``, for every whole text.

    A null text, a text without a letter, and every text when there is no model are ``und``
    with a score of 0.
    """
    if model is None:
        return docs.select(*keep, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = map_texts(docs.select(*keep, F.col(text_col).alias("text"), known.alias("_known")),
                      lambda: shared.value.predict, "lang_pred string, score double",
                      keep=(*keep, "_known"))
    return (found.withColumn("lang_pred", F.when(F.col("_known"), F.col("lang_pred")).otherwise("und"))
            .withColumn("score", F.when(F.col("_known"), F.col("score")).otherwise(0.0)).drop("_known"))
