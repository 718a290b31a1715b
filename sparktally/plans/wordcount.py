"""Word-count jobs over tables of text lines.

Counting is a hash aggregate on the word with map-side partial counts, so a
very frequent word costs one partial row per task, never one task holding
all its occurrences.  Tokenizing runs in the JVM in the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.functions.text import ENGLISH_STOP_WORDS
from sparktally.operators.relational import (
    group_count,
    group_sum,
    top_k,
    top_k_per_group,
    with_global_position,
)
from sparktally.operators.tokenize import tokenize_letters, tokenize_split, tokenize_standard
from sparktally.sources.sinks import read_tsv, write_tsv
from sparktally.sources.text import read_lines

WORD_COUNT_SCHEMA = "word string, count bigint"


# --------------------------------------------------------------------------
# Token tables (one row per token, keeping the line's identity)


def letter_tokens(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(…line keys, position, word)``: lower-cased letter runs of each line."""
    return tokenize_letters(lines, col, position="position")


def standard_tokens(lines: DataFrame, col: str = "line",
                    stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """``(…line keys, position, word)``: word segments without stop words."""
    return tokenize_standard(lines, col, stop_words=stop_words, position="position")


def split_tokens(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(…line keys, position, word)``: pieces between comma/stop/space runs."""
    return tokenize_split(lines, col, position="position")


# --------------------------------------------------------------------------
# Whole-text counts


def _tokens(lines: DataFrame, col: str, stop: bool) -> DataFrame:
    text = lines.select(col)
    return tokenize_standard(text, col) if stop else tokenize_letters(text, col)


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(word, count)`` over letter tokens: case folded, stop words kept."""
    return group_count(tokenize_letters(lines.select(col), col), "word")


def word_count_stop(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(word, count)`` over standard tokens with English stop words removed."""
    return group_count(tokenize_standard(lines.select(col), col), "word")


def word_count_split(lines: DataFrame, col: str = "line") -> DataFrame:
    """Case-sensitive ``(word, count)`` over split pieces (empty piece included)."""
    return group_count(tokenize_split(lines.select(col), col), "word")


def word_count_sorted(lines: DataFrame, col: str = "line", stop: bool = False) -> DataFrame:
    """``(word, count)`` in code-point order of the word (a range-partitioned sort).

    Letter tokens by default; ``stop=True`` counts standard tokens without
    English stop words.
    """
    counts = word_count_stop(lines, col) if stop else word_count(lines, col)
    return counts.orderBy("word")


def sorted_word_counts(lines: DataFrame, col: str = "line", stop: bool = False) -> DataFrame:
    """``(position, word, count)`` in code-point order of the word, 1..n.

    The order is a range-partitioned sort; positions come from per-partition
    offsets, so no single task sees every word.  Numbering keeps the stored order, so
    the rows are sorted only once.
    """
    counts = word_count_stop(lines, col) if stop else word_count(lines, col)
    return (with_global_position(counts, ["word"])
            .select("position", "word", "count"))


def write_sorted_listing(lines: DataFrame, path: str, stop: bool = False) -> DataFrame:
    """Write ``word<TAB>count`` in word order under ``path``; return the rows with positions.

    The part files in the order of their names are the listing.
    """
    rows = sorted_word_counts(lines, stop=stop)
    write_tsv(rows.select("word", "count"), path)
    return rows


def preview_first_words(lines: DataFrame, col: str = "line", stop: bool = False,
                        n: int = 20) -> DataFrame:
    """The ``n`` smallest words with their full counts and positions 1..n."""
    counts = word_count_stop(lines, col) if stop else word_count(lines, col)
    first = top_k(counts, [F.col("word")], n)
    # The window numbers at most n rows, left after the bounded take.
    position = F.row_number().over(Window.orderBy("word")).cast("long")
    return first.select(position.alias("position"), "word", "count")


# --------------------------------------------------------------------------
# Per-book counts


def word_counts_per_book(lines: DataFrame, book: str = "book", col: str = "line") -> DataFrame:
    """``(book, word, count)``: letter-token frequencies of each book path."""
    return group_count(tokenize_letters(lines.select(book, col), col), [book, "word"])


def top_words_per_book(lines: DataFrame, k: int = 10, book: str = "book",
                       col: str = "line") -> DataFrame:
    """The ``k`` most frequent letter tokens of each book, ties to the smaller word."""
    counts = word_counts_per_book(lines, book, col)
    ranked = top_k_per_group(counts, book, [F.desc("count"), F.asc("word")], k,
                             rank_col="rank")
    return ranked.select(book, F.col("rank").cast("int").alias("rank"), "word", "count")


def characteristic_words_per_book(lines: DataFrame, k: int = 10, book: str = "book",
                                  col: str = "line") -> DataFrame:
    """The ``k`` words that set each book apart: frequent in it, found in few others.

    ``(book, rank, word, count, books_with, score)`` over standard tokens without stop words.
    The score is ``(1 + ln count) * ln(books / books_with)``; a word of every book scores 0
    and is left out.  Scores that agree to six decimals are ties, broken by the word.
    """
    counts = group_count(tokenize_standard(lines.select(book, col), col), [book, "word"])
    spread = group_count(counts, "word", "books_with")
    books = counts.agg(F.count_distinct(book).alias("books"))
    # An ungrouped aggregate is one row, so this join adds a column and no rows.
    scored = (counts.join(spread, "word").join(F.broadcast(books))
              .withColumn("score", (1 + F.log("count")) * F.log(F.col("books") / F.col("books_with")))
              .withColumn("_score", F.round("score", 6)).where(F.col("_score") > 0))
    ranked = top_k_per_group(scored, book, [F.desc("_score"), F.asc("word")], k, rank_col="rank")
    return ranked.select(book, F.col("rank").cast("int").alias("rank"), "word", "count",
                         "books_with", "score")


def approx_distinct_words_per_book(lines: DataFrame, book: str = "book", col: str = "line",
                                   rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct letter tokens per book.

    Sketches are merged map-side, so a long book never gathers its tokens in
    one place; ``rsd`` is the relative standard deviation of the estimate.
    """
    tokens = tokenize_letters(lines.select(book, col), col)
    return tokens.groupBy(book).agg(
        F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"))


def approx_top_words(lines: DataFrame, k: int = 100, col: str = "line") -> DataFrame:
    """``(rank, word, count_estimate)``: the ``k`` most frequent letter tokens.

    The counts come from the map-side-combined word aggregate, so the
    estimates carry no error at all; the top ``k`` are then taken with a
    bounded take-ordered (each task keeps at most ``k`` candidates).
    """
    counts = word_count(lines, col)
    best = top_k(counts, [F.desc("count"), F.asc("word")], k)
    return best.select(
        F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).cast("int")
        .alias("rank"),
        "word", F.col("count").alias("count_estimate"))


# --------------------------------------------------------------------------
# Merging partial counts


def merge_word_count_partials(partials: DataFrame) -> DataFrame:
    """One total per word from any number of ``(word, count)`` partial tables.

    Rows with a null word or count are not valid partial rows and are left
    out.  The sum is associative, so grouping and order of partials do not
    matter.
    """
    valid = partials.where(F.col("word").isNotNull() & F.col("count").isNotNull())
    return group_sum(valid, "word", "count", "count")


# --------------------------------------------------------------------------
# File-to-file jobs


def count_words_job(spark: SparkSession, input_path: str, output_path: str,
                    tokenizer: str = "letters", overwrite: bool = False) -> DataFrame:
    """Read text lines, count words, write ``word<TAB>count`` without a header.

    ``tokenizer`` is ``letters`` (the default job), ``standard`` (the stop
    option) or ``split`` (case-sensitive pieces).  Returns the written counts
    read back from the output folder.
    """
    lines = read_lines(spark, input_path)
    counts = {"letters": word_count, "standard": word_count_stop,
              "split": word_count_split}[tokenizer](lines)
    write_tsv(counts, output_path, "overwrite" if overwrite else "errorifexists")
    return read_tsv(spark, output_path, WORD_COUNT_SCHEMA)


EXAMPLE_JOBS = ("sorted_listing", "map_reduce", "flow", "fields")


def run_word_count_examples(spark: SparkSession, lines: DataFrame, out_dir: str,
                            col: str = "line") -> DataFrame:
    """Run the four example word-count jobs one after another.

    All count standard tokens with stop words removed, each in its own
    style, and each replaces its own output folder under ``out_dir``:

    * ``sorted_listing``: counts in word order, as one ordered listing;
    * ``map_reduce``: ``(word, 1)`` pairs summed with partial sums;
    * ``flow``: a group-and-count over the token stream;
    * ``fields``: tokens as a named field, grouped and sized.

    A failing job raises and stops the rest.  Returns ``(job, word, count)``
    read back from the four outputs.
    """
    text = lines.select(col)
    outputs = {}
    for job in EXAMPLE_JOBS:
        path = f"{out_dir.rstrip('/')}/{job}"
        if job == "sorted_listing":
            result = sorted_word_counts(text, col, stop=True).select("word", "count")
        elif job == "map_reduce":
            pairs = tokenize_standard(text, col).withColumn("one", F.lit(1))
            result = group_sum(pairs, "word", "one", "count")
        elif job == "flow":
            result = group_count(tokenize_standard(text, col), "word", "count")
        else:
            result = (tokenize_standard(text, col, out="token")
                      .groupBy("token").agg(F.count(F.lit(1)).alias("size"))
                      .select(F.col("token").alias("word"), F.col("size").alias("count")))
        write_tsv(result, path, "overwrite")
        outputs[job] = path
    parts = [read_tsv(spark, p, WORD_COUNT_SCHEMA).select(F.lit(job).alias("job"), "word", "count")
             for job, p in outputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
