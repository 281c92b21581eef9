"""Shards: whole groups, near-equal loads and gapless slots."""

from __future__ import annotations

import zlib

import numpy as np

from stationflow.llm.sharding import assign_shards, least_loaded

DOCS = "doc_id BIGINT, text STRING, key INT, place INT, unit INT"


def test_least_loaded():
    assert dict(least_loaded([("a", 5), ("b", 4), ("c", 3), ("d", 3), ("e", 3)], 2)) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}
    assert least_loaded([], 3) == []


def test_shards(spark):
    rng = np.random.default_rng(4)
    texts = ["x" * int(n) + str(i) for i, n in enumerate(rng.integers(0, 900, 3000))] + ["copied " * 9] * 400 + [None, "", "é", "z" * 30_000]
    docs = spark.createDataFrame([(None if i == 7 else i, t, 1, 1, 1) for i, t in enumerate(texts)], DOCS).repartition(7)
    rows = assign_shards(docs, 6).toPandas()
    assert len(rows) == len(texts)
    for r in rows.dropna(subset="doc_id").itertuples():
        text = (texts[int(r.doc_id)] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert (rows.groupby("text_crc32")["shard"].nunique() == 1).all()
    loads = rows.groupby("shard")["size"].sum()
    assert len(loads) == 6 and loads.max() - loads.min() < 100


def test_one_group_larger_than_a_shard(spark):
    texts = ["same text"] * 500 + [f"text {i}" for i in range(300)]
    loads = assign_shards(spark.createDataFrame([(i, t, 1, 1, 1) for i, t in enumerate(texts)], DOCS), 4).groupBy("shard").count().toPandas()
    assert sorted(loads["count"]) == [100, 100, 100, 500]


def test_no_documents(spark):
    assert assign_shards(spark.createDataFrame([], DOCS), 4).count() == 0
