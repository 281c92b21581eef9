"""Benchmark items that leaked into documents."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import spare_name, stored
from stationflow.llm.shingles import SIMILARITY, find_passages, shingle_hashes

# Hashes per item.  A window is at most 1.9 times as long as its items, so an
# item that it holds to four fifths has a Jaccard similarity of 0.38 or more,
# and all 24 hashes miss it with probability 0.00001.
BANDS = 24

# Items whose lengths differ by less than this ratio share their windows.
SIZE_RATIO = 1.5

# Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 4000


def _items(benchmark: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Items with their shingles and the window length of their size class."""
    # In a struct, null ids are equal to each other.
    items = benchmark.select(F.struct(F.col(id_column).alias("item")).alias("passage"), shingle_hashes(F.col(text_column)).alias("part")).where("size(part) > 0")
    longest = F.ceil(F.pow(F.lit(SIZE_RATIO), F.ceil(F.log(F.size("part")) / F.log(F.lit(SIZE_RATIO)) - 1e-9)))
    return items.distinct().withColumn("width", F.ceil(longest * 1.25).cast("int"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id",
               text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item it holds, whole or nearly so.

    MinHash containment search over size classes: items of about one length
    are compared with overlapping windows a little longer than themselves,
    so that a short item is found inside a document of any length.  A window
    can agree with an item only through the item's own smallest shingles;
    these are looked up first, and only windows around them are hashed.
    Every pair found is verified by exact containment of word shingles.

    Returns the document's id, ``item`` and ``containment``, one row per
    pair; other columns are ignored.  Null and empty texts match nothing,
    items without words are skipped, items shorter than a shingle match only
    a document of just these words.  Rows with a null id match as a null id,
    on either side; repeated rows give one pair, and empty tables give an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = stored(_items(benchmark, item_id_column, item_text_column), "items")
    passes = math.ceil(items.count() / ITEMS_PER_PASS) or 1
    found = [find_passages(texts, items.where(F.pmod(F.xxhash64("part"), F.lit(passes)) == k), BANDS, similarity) for k in range(passes)]
    return reduce(DataFrame.unionByName, found).select(F.col("id").alias(id_column), "passage.item", "containment")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Documents are told apart by id and text, so a row without id goes only
    when its own text leaks.
    """
    key = spare_name(docs, "key")
    keyed = docs.withColumn(key, F.struct(F.col(id_column), F.xxhash64(text_column)))
    leaks = find_leaks(keyed, benchmark, similarity, id_column=key, text_column=text_column)
    return keyed.join(leaks.select(key).distinct(), key, "left_anti").select(docs.columns)
