"""Words in their order: an index that finds phrases, and pairs of words that belong together.

The words of a book are its letter tokens in the order of its lines.  They follow each other across
line breaks, and what stands between them does not count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sparktally.functions.text import letter_tokens

MIN_COUNT = 5
#: The log-likelihood ratio that chance exceeds once in a thousand pairs.
MIN_SCORE = 10.83


def lines_of_words(lines: DataFrame) -> DataFrame:
    """``(book, line_offset, words)`` for every line that has words."""
    return (lines.select("book", "line_offset", letter_tokens(F.col("line")).alias("words"))
            .where(F.size("words") > 0))


def word_collocations(lines: DataFrame, min_count: int = MIN_COUNT, min_score: float = MIN_SCORE) -> DataFrame:
    """``(first_word, second_word, count, score)``: pairs that are neighbours more often than by chance.

    The score is Dunning's log-likelihood ratio of the pair, the first word and the second word.
    Pairs within a line are made where the line is read; only its first and last word meet those of
    other lines.
    """
    rows = lines_of_words(lines)
    order = Window.partitionBy("book").orderBy("line_offset")
    within = rows.select(F.explode(F.arrays_zip(
        F.slice("words", 1, F.size("words") - 1).alias("a"), F.slice("words", 2, F.size("words")).alias("b"))).alias("pair"))
    across = rows.select("book", "line_offset", F.element_at("words", -1).alias("a"), F.element_at("words", 1).alias("first")
                         ).select("a", F.lead("first").over(order).alias("b")).where("b is not null")
    pairs = (within.select(F.col("pair.a").alias("first_word"), F.col("pair.b").alias("second_word")).unionAll(across)
             .groupBy("first_word", "second_word").agg(F.count("*").alias("count")))
    starts = pairs.groupBy("first_word").agg(F.sum("count").alias("r"))
    ends = pairs.groupBy("second_word").agg(F.sum("count").alias("c"))
    # An ungrouped aggregate is one row, so this join adds a column and no rows.
    total = pairs.agg(F.sum("count").alias("n"))
    joined = (pairs.where(F.col("count") >= min_count).join(starts, "first_word").join(ends, "second_word")
              .join(F.broadcast(total)))
    n, r, c, both = (F.col(x).cast("double") for x in ("n", "r", "c", "count"))

    def part(cell, row, column):
        return F.when(cell > 0, cell * F.log(cell * n / (row * column))).otherwise(0.0)

    score = 2 * (part(both, r, c) + part(r - both, r, n - c) + part(c - both, n - r, c)
                 + part(n - r - c + both, n - r, n - c))
    return (joined.where(both * n > r * c).withColumn("score", score).where(F.round("score", 6) >= min_score)
            .select("first_word", "second_word", "count", "score"))


class PhraseIndex:
    """Every word of every book with its place, stored in the order of the words.

    Layout under ``path``: ``words/batch=<id>`` has ``(word, book, line_offset, position, place)``, with ``place``
    counting the words of a book, and ``books/batch=<id>`` lists the books of a batch and is written last.  A book
    that is listed is not added again, and a batch that was interrupted is written anew under its old id.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _listed(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.path}/books").select("book", "batch")
        except AnalysisException:
            return self.spark.createDataFrame([], "book string, batch string")

    def _write(self, df: DataFrame, name: str, batch: str) -> None:
        (df.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{self.path}/{name}"))

    def add(self, lines: DataFrame) -> int:
        """Index the books of ``lines`` that are not in the index yet, and return their number."""
        books = lines.select("book").distinct().join(self._listed(), "book", "left_anti")
        count, names = books.agg(F.count("*"), F.bit_xor(F.xxhash64("book"))).first()
        if count:
            rows = lines_of_words(lines.join(books, "book", "left_semi"))
            earlier = Window.partitionBy("book").orderBy("line_offset").rowsBetween(Window.unboundedPreceding, -1)
            sizes = rows.select("book", "line_offset", F.size("words").alias("n")).select(
                "book", "line_offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
            words = rows.join(sizes, ["book", "line_offset"]).select(
                "book", "line_offset", "before", F.posexplode("words").alias("at", "word"))
            # In word order, so that a search skips the parts of the files without its words.
            placed = words.select("word", "book", "line_offset", (F.col("at") + 1).alias("position"),
                                  (F.col("before") + F.col("at")).alias("place"))
            batch = f"{count}-{names & 0xFFFFFFFFFFFFFFFF:016x}"
            self._write(placed.repartitionByRange("word", "book").sortWithinPartitions("word", "book"), "words", batch)
            self._write(books, "books", batch)
        return count

    def find(self, phrases: Sequence[str]) -> DataFrame:
        """``(phrase, book, line_offset, position)`` of the first word of every occurrence."""
        asked = self.spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
        asked = asked.select("phrase", letter_tokens(F.col("phrase")).alias("words"))
        asked = asked.select("phrase", F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
        wanted = [row.word for row in asked.select("word").distinct().collect()]
        if not wanted:
            return self.spark.createDataFrame([], "phrase string, book string, line_offset long, position int")
        batches = self._listed().select("batch").distinct()
        hits = (self.spark.read.parquet(f"{self.path}/words").where(F.col("word").isin(wanted))
                .join(F.broadcast(batches), "batch", "left_semi").join(F.broadcast(asked), "word"))
        # Every word of an occurrence names the place where it begins.
        first = F.max(F.when(F.col("i") == 0, F.struct("line_offset", "position")))
        return (hits.groupBy("phrase", "n", "book", (F.col("place") - F.col("i")).alias("start"))
                .agg(F.count("*").alias("found"), first.alias("first")).where("found = n")
                .select("phrase", "book", "first.line_offset", "first.position"))
