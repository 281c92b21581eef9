"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.conftest import data_root


def test_stages(spark):
    root = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    before, columns = docs.count(), docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
    packed = corpus_pipeline.run(spark, root)
    ids = packed.select("doc_id").distinct().count()
    assert 0.6 * before < ids < before
