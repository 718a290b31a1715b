"""Token tables: one row per token of a text column, other columns kept.

The built-in tokenizers are JVM regular expressions evaluated in the scan
stage; only ``tokenize_with`` (a caller-supplied analyzer) runs Python, and
it does so batch-wise through Arrow.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.functions.text import (
    ENGLISH_STOP_WORDS,
    letter_tokens,
    pipe_list,
    split_like_java,
    split_pieces,
    standard_tokens,
)


def _explode(df: DataFrame, tokens: Column, out: str, position: str | None,
             drop: Iterable[str] = ()) -> DataFrame:
    keep = [c for c in df.columns if c not in set(drop)]
    if position is None:
        return df.select(*keep, F.explode(tokens).alias(out))
    return (df.select(*keep, F.posexplode(tokens).alias("_pos", out))
              .withColumn(position, (F.col("_pos") + 1).cast("int"))
              .select(*keep, position, out))


def tokenize_letters(df: DataFrame, col: str = "line", out: str = "word",
                     position: str | None = None, drop_text: bool = True) -> DataFrame:
    """Lower-cased letter runs, one row each; null or letterless text gives none."""
    return _explode(df, letter_tokens(F.col(col)), out, position, [col] if drop_text else [])


def tokenize_standard(df: DataFrame, col: str = "line", out: str = "word",
                      stop_words=ENGLISH_STOP_WORDS, position: str | None = None,
                      drop_text: bool = True) -> DataFrame:
    """Lower-cased Unicode word segments with stop words removed, one row each."""
    return _explode(df, standard_tokens(F.col(col), stop_words), out, position,
                    [col] if drop_text else [])


def tokenize_split(df: DataFrame, col: str = "line", out: str = "word",
                   pattern: str | None = None, position: str | None = None,
                   drop_text: bool = True) -> DataFrame:
    """Case-kept pieces between separator runs (Java ``split`` rules)."""
    tokens = split_pieces(F.col(col)) if pattern is None else split_like_java(F.col(col), pattern)
    return _explode(df, tokens, out, position, [col] if drop_text else [])


def explode_delimited(df: DataFrame, col: str, out: str, sep: str = "|") -> DataFrame:
    """Turn a separated list column into one row per value, dropping the list.

    Pieces are not trimmed; trailing empty pieces are dropped, an empty
    string gives one empty value and null gives no row.
    """
    import re

    tokens = pipe_list(F.col(col)) if sep == "|" else split_like_java(F.col(col), re.escape(sep))
    return _explode(df, tokens, out, None, [col])


Analyzer = Callable[[str], Iterable[str]]


def tokenize_with(df: DataFrame, col: str, analyzer: Analyzer, out: str = "word",
                  position: str | None = None, drop_text: bool = True) -> DataFrame:
    """Run a caller-supplied analyzer (text -> tokens) over a text column.

    The analyzer is any picklable callable, usually configured by its
    constructor arguments; it runs inside a pandas UDF on Arrow batches and
    its token lists are exploded by Spark.  Null text gives no tokens.
    Analyzers defined in this package are shipped by value, so Python
    workers do not need the package installed.
    """
    module = sys.modules.get(type(analyzer).__module__)
    if module is not None and module.__name__.startswith("sparktally."):
        cloudpickle.register_pickle_by_value(module)

    @F.pandas_udf("array<string>")
    def analyze(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [] if t is None else [str(x) for x in analyzer(t)])

    return _explode(df, analyze(F.col(col)), out, position, [col] if drop_text else [])


class PatternAnalyzer:
    """A configurable analyzer: regex tokens, optional case folding and stop words.

    Example of the callable ``tokenize_with`` expects; any object with
    ``__call__(text) -> iterable of str`` works.
    """

    def __init__(self, pattern: str = r"\w+", lower: bool = True,
                 stop_words: Iterable[str] = (), min_length: int = 1,
                 max_length: int = 255):
        self.pattern = pattern
        self.lower = lower
        self.stop_words = frozenset(stop_words)
        self.min_length = min_length
        self.max_length = max_length

    def __call__(self, text: str) -> list[str]:
        import regex

        tokens = regex.findall(self.pattern, text)
        if self.lower:
            tokens = [t.lower() for t in tokens]
        return [t for t in tokens
                if self.min_length <= len(t) <= self.max_length and t not in self.stop_words]
