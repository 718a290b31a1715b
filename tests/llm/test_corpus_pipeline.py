"""The stages one after the other on the odd documents and on an empty table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    folder = str(data_root / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "'x' AS score")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        result = stage(spark, docs, folder).cache()
        assert result.columns == docs.columns
        sizes.append(result.count())
        docs = result
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0.7 * sizes[0]


def test_stages_accept_an_empty_table(spark, data_root):
    folder = str(data_root / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
