"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the one before it kept.  The stages are ordered from
cheap filters to costly work on what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.batches import stored
from stationflow.llm.credentials import redact_secrets
from stationflow.llm.decontamination import drop_leaks
from stationflow.llm.packing import pack_documents
from stationflow.llm.quality import drop_poor
from stationflow.llm.queries import QUALITY_THRESHOLD, SEQUENCE_LENGTH, SIMHASH_BITS, SIMHASH_WORDS, learnable, tokenizer_text
from stationflow.llm.simhash import drop_near_copies
from stationflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_poor(docs, learnable(read_table(spark, sf_dir, "labels")), QUALITY_THRESHOLD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs, SIMHASH_WORDS, SIMHASH_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_text("word_bpe_49k.json"), SEQUENCE_LENGTH, with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
