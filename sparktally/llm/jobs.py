"""The operators with production parameters, applied to a folder of tables.

Every job is a function of ``(spark, folder)``, reads the whole ``<folder>/<name>.parquet`` and
returns one row per row it judges.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm import (byte_bpe, katz_model, language_id, mixing, near_duplicates, packing,
                            sharding, toxicity, url_filter, vector_duplicates)
from sparktally.llm.conversations import conversation_digests, repair_conversations
from sparktally.llm.digest_index import DigestIndex, buckets_for
from sparktally.llm.hard_negatives import hard_negatives
from sparktally.session import scratch_path

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
             "org/fr/": "allow"}
SHARDS = 16
#: Weight of each node among its siblings; nodes not named weigh 1.
MIXTURE = {"long": 0.4, "short": 0.6,
           **{f"{domain}/{lang}": weight for domain in ("long", "short")
              for lang, weight in (("en", 0.4), ("de", 0.2), ("es", 0.2), ("fr", 0.2),
                                  ("(none)", 0.02))}}
#: Texts with at least this many words belong to the domain ``long``.
LONG_WORDS = 1000
TOKENIZER = "byte_bpe_multi_50k.tiktoken"
#: Vocabulary, length and closing id of packed sequences.
PACKING_TOKENIZER = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048
END_ID = 0


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part,
                      F.lit(False))


def mixture_levels() -> dict[str, Column]:
    """Labels from the root of the mixture's tree to its leaves."""
    domain = F.when(mixing.word_tokens(F.col("text")) >= LONG_WORDS, "long").otherwise("short")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mixture uses them, with the struct ``mixture``."""
    levels = mixture_levels()
    plan = mixing.mixing_plan(docs, levels, MIXTURE, mixing.word_tokens(F.col("text")))
    return mixing.draw_mixture(docs, plan, levels)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mixture by domain, language and source takes, and in which epochs."""
    return mixed_documents(_table(spark, folder, "documents")).select("doc_id", "mixture.*")


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents that are not held out."""
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    labelled = docs.where(~held_out(5, 0)).select("doc_id", "text").join(labels, "doc_id")
    return toxicity.train_toxicity_model(docs, labelled.select("text", "toxic"))


def score_documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, folder))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def score_documents_katz(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document by a word model learned from those not held out."""
    return katz_model.katz_scores(_table(spark, folder, "documents"), held_out(5, 1))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for equal shards."""
    return sharding.shard_documents(_table(spark, folder, "documents"), [1.0] * SHARDS)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.98."""
    return vector_duplicates.vector_duplicates(_table(spark, folder, "embeddings"), 0.98)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), 0.75)


def new_digest_index(docs: DataFrame) -> DigestIndex:
    """An empty index with room for the texts of ``docs``."""
    spark = docs.sparkSession
    return DigestIndex(spark, scratch_path(spark, "digest-index"), buckets_for(docs.count()))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that differ in white space only, judged against a new index."""
    docs = _table(spark, folder, "documents")
    return new_digest_index(docs).deduplicate(docs)


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    docs = _table(spark, folder, "documents")
    model = language_id.train_language_model(docs.where(~held_out(4, 2)))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the tokens again, and return digests of both."""
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    # One Python function does both: two in a row can block each other within a task.
    return byte_bpe.encode_texts(docs, ranks, decode=True).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document."""
    return token_digests(_table(spark, folder, "documents"))


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document, or piece of one, in sequences of ``SEQUENCE_TOKENS`` tokens."""
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER))
    pieces = packing.cut_pieces(packing.encode_documents(docs, ranks, end=[END_ID]), SEQUENCE_TOKENS)
    return packing.pack_sequences(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and offset of every document, for training on sequences of equal length."""
    return packed_documents(_table(spark, folder, "documents"))


def mine_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector, for vectors with whole components."""
    mined = hard_negatives(vectors, F.col("vec_id") % 100 == 0)
    return mined.withColumns({side: F.col(side).cast("long") for side in ("positive_score", "negative_score")})


def repair_audit(turns: DataFrame) -> DataFrame:
    """Faults of every conversation, the edits that repair it, and a digest of the result."""
    repaired, audit = repair_conversations(turns)
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))
    return audit.join(conversation_digests(repaired), "conv_id", "left").withColumn("repaired_sha256", digest)
