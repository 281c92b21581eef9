"""Jobs over the tables of a folder, each one operator with its production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.collocations import mine_collocations
from stationflow.llm.decontamination import find_leaks
from stationflow.llm.licenses import scan_licenses
from stationflow.llm.packing import pack_documents
from stationflow.llm.quality import score_quality
from stationflow.llm.chat import format_conversations, read_back
from stationflow.llm.credentials import listed, scan_secrets
from stationflow.llm.repeats import remove_repeats
from stationflow.llm.sharding import assign_shards
from stationflow.llm.simhash import near_copies
from stationflow.llm.tokens import count_tokens
from stationflow.llm.vectors import near_vectors
from stationflow.sources.tables import read_table

# Context length that document token counts are held against.
TOKEN_LIMIT = 512

# Score from which a document counts as good.
QUALITY_THRESHOLD = 0.7

# Tokens of a chat training window, and of the earlier turns it may repeat.
CHAT_BUDGET, CHAT_HISTORY = 1024, 256

# Ids of a packed training sequence.
SEQUENCE_LENGTH = 2048

# Length from which a repeated passage is removed.
PASSAGE_BYTES = 200

# Cosine from which two embeddings are near copies.
COSINE = 0.95

# Shards of a training corpus.
SHARDS = 24

# SimHash runs of words, and the bits in which near copies may differ.
SIMHASH_WORDS, SIMHASH_BITS = 4, 4


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return near_copies(read_table(spark, sf_dir, "documents"), SIMHASH_WORDS, SIMHASH_BITS)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, to plan budgets and find over-long texts."""
    return count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_text("byte_bpe_50k.json"), TOKEN_LIMIT)


def learnable(labels: DataFrame) -> DataFrame:
    """Labels that models may learn from; a quarter of all ids is held out for tests."""
    return labels.where(~held_out())


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, with the rows marked that the model never learned from."""
    scores = score_quality(read_table(spark, sf_dir, "documents"), learnable(read_table(spark, sf_dir, "labels")), QUALITY_THRESHOLD)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest to compare scans, and all spans."""
    found = scan_secrets(read_table(spark, sf_dir, "documents")).select("doc_id", "spans")
    fixed = F.filter("spans", lambda s: s["kind"] != "novel")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations for training, and digest what the formatted text gives back."""
    return read_back(format_conversations(conversations, tokenizer_text("byte_bpe_50k.json"), CHAT_BUDGET, CHAT_HISTORY))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed training sequences."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_text("word_bpe_49k.json"), SEQUENCE_LENGTH)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the share of each item they hold."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that documents state, to keep texts out that may not be used."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without the passages that it shares, as counts and a digest."""
    kept = remove_repeats(read_table(spark, sf_dir, "documents"), PASSAGE_BYTES)
    removed = F.col("n_bytes") - F.length("kept")
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of near copies among all embeddings."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"), COSINE)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, with shards of nearly equal size."""
    placed = assign_shards(read_table(spark, sf_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together, over all documents."""
    return mine_collocations(read_table(spark, sf_dir, "documents"))
