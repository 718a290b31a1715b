"""Prepare a corpus of documents for training, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one before
kept, and returns documents with the same columns; the last returns their tokens.
``folder`` holds the tables that a stage learns from.  A row without an id cannot be compared
by id with others; the stages that remove copies keep it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm import jobs
from sparktally.llm.near_duplicates import near_duplicates
from sparktally.llm.tables import written
from sparktally.llm.toxicity import score_toxicity


def _without(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents that ``decisions`` does not mark for removal."""
    dropped = decisions.where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(written(dropped, "dropped"), "doc_id", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = jobs.toxicity_model(spark, docs, folder)
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return score_toxicity(rows, model, keep=("row",)).where("score < 0.5").select("row.*")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents that differ in white space only."""
    return _without(docs, jobs.new_digest_index(docs).deduplicate(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by target weights; one used in several epochs occurs in each."""
    return jobs.mixed_documents(docs).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents as byte-level BPE tokens."""
    return jobs.token_digests(docs)


STAGES = [
    ("remove toxic documents", remove_toxic),
    ("remove exact copies", remove_exact_copies),
    ("remove near copies", remove_near_copies),
    ("mix sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, folder), f"stage-{number}")
    return docs
