"""Themes of a collection of books, learned from which words the books use.

A topic is a distribution over words, and every book is a mixture of topics.  Expectation maximisation
alternates between two steps: the occurrences of each word in each book are dealt out to the topics in
proportion to their chance, and both distributions are taken again from these shares.  The counts per book and
word stay partitioned by word for all passes, and one aggregation gives both distributions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.operators.tokenize import tokenize_standard
from sparktally.session import scratch_path

#: Share of every topic that follows the whole collection, so that no word is impossible in any book.
COMMON_SHARE = 0.02
#: Occurrences that every book has in every topic besides its own.
EXTRA = 0.05


def book_topics(lines: DataFrame, k: int = 20, passes: int = 15) -> DataFrame:
    """``(kind, name, topic, weight)``: how much of each topic a book holds, and each word's part in a topic.

    Rows of kind ``book`` add up to 1 for each book, and those of kind ``word`` for each topic.  Topics are
    numbered from 0.  ``lines`` has the columns ``book`` and ``line``.
    """
    if k < 1 or passes < 1:
        raise ValueError("k and passes must be at least 1")
    spark = lines.sparkSession
    topics = range(k)
    counts = (tokenize_standard(lines.select("book", "line")).groupBy("book", "word").agg(F.count("*").alias("n"))
              .repartition("word").persist(StorageLevel.MEMORY_AND_DISK))
    total = counts.agg(F.sum("n")).first()[0] or 0
    # Books start with uneven shares drawn from their names, and words fit every topic alike.
    draws = [F.pow(F.pmod(F.xxhash64("book", F.lit(t)), F.lit(1000)) / 1000, F.lit(4)) + 0.01 for t in topics]
    books = counts.select("book").distinct().select("book", *[draw.alias(f"s{t}") for t, draw in enumerate(draws)])
    words = counts.select("word").distinct().select("word", *[F.lit(1.0).alias(f"p{t}") for t in topics])
    for _ in range(passes):
        parts = [(F.col(f"s{t}") * F.col(f"p{t}")).alias(f"c{t}") for t in topics]
        dealt = (counts.join(words, "word").join(books, "book")
                 .select("book", "word", "n", *parts)
                 .withColumn("each", F.col("n") / reduce(add, [F.col(f"c{t}") for t in topics])))
        sums = (dealt.groupingSets([["book"], ["word"]], "book", "word")
                .agg(F.sum("n").alias("n"), *[F.sum(F.col("each") * F.col(f"c{t}")).alias(f"c{t}") for t in topics]))
        # A stored table has a known size, by which Spark decides whether the next pass broadcasts it.
        path = scratch_path(spark, "topics")
        sums.write.parquet(path)
        sums = spark.read.schema(sums.schema).parquet(path)
        of_books, of_words = sums.where("book is not null"), sums.where("word is not null")
        sizes = of_books.agg(*[F.sum(f"c{t}") for t in topics]).first()
        books = of_books.select("book", *[((F.col(f"c{t}") + EXTRA) / (F.col("n") + k * EXTRA)).alias(f"s{t}") for t in topics])
        words = of_words.select("word", *[
            ((1 - COMMON_SHARE) * F.col(f"c{t}") / F.lit(sizes[t] or 1.0) + COMMON_SHARE * F.col("n") / F.lit(total or 1)).alias(f"p{t}")
            for t in topics])
    counts.unpersist()

    def rows(table: DataFrame, kind: str, column: str) -> DataFrame:
        weights = F.posexplode(F.array(*[F.col(f"{column}{t}") for t in topics])).alias("topic", "weight")
        return table.select(F.lit(kind).alias("kind"), F.col(kind).alias("name"), weights)

    return rows(books, "book", "s").unionAll(rows(words, "word", "p"))
