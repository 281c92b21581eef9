"""Exact token counts of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import map_texts

# How byte-level BPE splits a text before merging: contractions, words,
# numbers and signs, each with the space before it, and remaining white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A text is cut before every space first, so that splitting and merging run
# once for each distinct piece.  That is exact unless white space is doubled
# or the text holds the cutting sign itself.
_CUT = "\0"
_NOT_BY_SPACE = re.compile(r"\s\s|\0")

# Pieces whose counts a task remembers from one batch to the next.
REMEMBERED = 300_000


def token_counter(tokenizer_json: str) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A function from batches with ``id`` and ``text`` to batches with ``id`` and ``n_tokens``."""
    import regex

    from stationflow.llm.bpe import RankMerger

    merger = RankMerger(tokenizer_json)
    special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
    cut = regex.compile("|".join(regex.escape(s) for s in special)) if special else None
    find = regex.compile(SPLIT_PATTERN).findall
    known: dict[str, int] = {}

    def pieces(text: str) -> list[str]:
        return find(text) if _NOT_BY_SPACE.search(text) else text.replace(" ", _CUT + " ").split(_CUT)

    def sizes(new: list[str]) -> np.ndarray:
        words: dict[str, int] = {}
        flat, ends = [], [0]
        for piece in new:
            flat += [words.setdefault(word, len(words)) for word in find(piece)]
            ends.append(len(flat))
        counts = merger.counts([word.encode("utf-8") for word in words])
        return np.diff(np.append(0, np.cumsum(counts[np.array(flat, dtype=np.int64)]))[ends])

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        nonlocal known
        seen: dict[str, int] = {}
        flat: list[int] = []
        ends, extra = [], []
        for text in batch.column("text").to_pylist():
            parts = cut.split(text or "") if cut else [text or ""]
            extra.append(len(parts) - 1)
            for part in parts:
                flat += [seen.setdefault(piece, len(seen)) for piece in pieces(part)]
            ends.append(len(flat))
        new = [piece for piece in seen if piece not in known]
        fresh = dict(zip(new, sizes(new).tolist(), strict=True))
        counts = np.array([fresh[p] if p in fresh else known[p] for p in seen] or [0], dtype=np.int64)
        known = known | fresh if len(known) + len(fresh) <= REMEMBERED else fresh
        total = np.append(0, np.cumsum(counts[np.array(flat, dtype=np.int64)]))
        tokens = np.diff(total[np.array([0, *ends])]) + np.array(extra, dtype=np.int64)
        return pa.record_batch([batch.column("id"), pa.array(tokens, pa.int64())], names=["id", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more tokens than ``limit``.

    Rank-synchronous merging: the pre-tokens of a batch form one ragged
    array, and every pre-token applies its lowest-ranked pair in the same
    round, until none has a pair left; the surviving symbols are counted.
    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.
    Special strings inside a text count as one token each, as that file's
    library treats them.  No text is cut.

    One row per input row.  A null or empty text has 0 bytes and 0 tokens; a
    null id stays null; repeated rows are counted each; other columns are
    ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = texts.select("id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = texts.schema["id"].dataType.simpleString()

    def make():
        count = token_counter(tokenizer_json)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            counted = count(batch)
            return pa.record_batch([batch.column("id"), batch.column("n_bytes"), counted.column("n_tokens")],
                                   names=["id", "n_bytes", "n_tokens"])
        return apply

    counted = map_texts(rows, make, f"id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
