"""Document quality from supervised subword embeddings."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import map_texts

# Hashed vectors, their width, and the character n-grams that have one beside the words.
BUCKET_BITS, WIDTH, GRAMS = 18, 8, (3, 4)

# Labelled documents of each class that one model learns from, at most.
TRAIN_PER_CLASS = 1000

EPOCHS, RATE = 8, 2.0
_MIX = np.uint64(0x9E3779B97F4A7C15)

# Stands for every word that repeats the one before it.
_AGAIN = b"\0again"


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its character n-grams, and how many each word has."""
    marked = [b"<" + word + b">" for word in words]
    sizes = np.array([len(word) for word in marked], dtype=np.int64)
    data = np.frombuffer(b"".join(marked), dtype=np.uint8).astype(np.uint64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    left = np.repeat(ends, sizes) - np.arange(len(data))
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    power = np.cumprod(np.full(int(sizes.max(initial=1)), 1099511628211, dtype=np.uint64))
    hashes = [np.add.reduceat((data + np.uint64(1)) * power[place], starts) if len(words) else data]
    owners = [np.arange(len(words))]
    for n in GRAMS:
        at = np.flatnonzero(left >= n)
        gram = np.full(len(at), n, dtype=np.uint64)
        for i in range(n):
            gram = gram << np.uint64(8) | data[at + i]
        hashes.append(gram)
        owners.append(np.repeat(np.arange(len(words)), np.maximum(0, sizes - n + 1)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    buckets = np.concatenate(hashes)[order] * _MIX >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.bincount(owner, minlength=len(words))


def _words(text: str) -> list[bytes]:
    words = text.encode("utf-8").split()
    return [_AGAIN if word == before else word for before, word in zip([b"", *words], words, strict=False)]


def _document(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the share each has in its average."""
    counts = Counter(_words(text))
    buckets, sizes = _features(list(counts))
    weight = np.repeat(np.fromiter(counts.values(), dtype=np.float64, count=len(counts)), sizes)
    distinct, at = np.unique(buckets, return_inverse=True)
    return distinct, np.bincount(at, weight) / max(1.0, weight.sum())


def train(texts: list[str], labels: list[int], seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax output by stochastic gradient descent.

    Returns what each bucket adds to the log-odds of label 1 when it makes
    up a whole document, and the constant: the output layer is linear in the
    averaged vectors, so scoring needs only this one number per bucket.
    """
    share = np.mean(labels) if labels else 0.5
    if share in (0.0, 1.0) or not labels:
        return np.zeros(1 << BUCKET_BITS, dtype=np.float32), float(np.log((share + 0.01) / (1.01 - share)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    output, bias = np.zeros((2, WIDTH), dtype=np.float32), np.zeros(2, dtype=np.float32)
    documents = [_document(text) for text in texts]
    steps, done = EPOCHS * len(documents), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(documents)):
            rate = RATE * (1 - done / steps)
            done += 1
            buckets, weight = documents[i]
            mean = weight.astype(np.float32) @ vectors[buckets]
            logits = output @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            vectors[buckets] -= (rate * weight[:, None] * (error @ output)).astype(np.float32)
            output -= rate * np.outer(error, mean)
            bias -= rate * 0.1 * error
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def _model(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[np.ndarray, float]:
    """Fit a model in one task on at most ``per_class`` labelled rows of each class."""
    usable = labels.where("id IS NOT NULL AND label IN (0, 1)")
    picked = [usable.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]
    sample = docs.join(F.broadcast(picked[0].unionByName(picked[1])), "id").select("id", "text", "label")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["id"], r["text"] or "", r["label"]) for b in batches for r in b.to_pylist())
        slopes, bias = train([r[1] for r in rows], [r[2] for r in rows])
        yield pa.record_batch([pa.array([slopes.astype(np.float32).tobytes()]), pa.array([bias])], names=["slopes", "bias"])
    model = sample.repartition(1).mapInArrow(fit, "slopes binary, bias double").first()
    if model is None:  # Spark runs no task over an empty sample
        return train([], [])
    # The sample holds the classes in equal parts; the constant returns to their shares.
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    used = {k: min(n, per_class) for k, n in counts.items()}
    shift = np.log(counts[1] * used[0] / (counts[0] * used[1])) if len(counts) == 2 else 0.0
    return np.frombuffer(model["slopes"], dtype=np.float32), model["bias"] + float(shift)


def _scorer(slopes: np.ndarray, bias: float):
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen: dict[bytes, int] = {}
        flat: list[int] = []
        ends = [0]
        for text in batch.column("text").to_pylist():
            flat += [seen.setdefault(word, len(seen)) for word in _words(text or "")]
            ends.append(len(flat))
        buckets, sizes = _features(list(seen))
        starts = np.append(0, np.cumsum(sizes))
        sums = np.diff(np.append(0.0, np.cumsum(slopes[buckets], dtype=np.float64))[starts])
        at = np.array(flat, dtype=np.int64)
        total = np.diff(np.append(0.0, np.cumsum(sums[at]))[ends])
        count = np.diff(np.append(0, np.cumsum(sizes[at]))[ends])
        odds = total / np.maximum(1, count) + bias
        return pa.record_batch([batch.column("id"), pa.array(1 / (1 + np.exp(-odds)))], names=["id", "score"])
    return score


def _fitted(docs: DataFrame, labels: DataFrame, per_class: int, id_column: str, text_column: str, label_column: str) -> Broadcast:
    model = _model(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
                   labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")), per_class)
    return docs.sparkSession.sparkContext.broadcast(model)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float, per_class: int = TRAIN_PER_CLASS,
                  id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Probability that each whole text has label 1, from its words alone.

    Words and their character n-grams have hashed vectors, which are learned
    together with a softmax output over their average per document.  The
    model learns from at most ``per_class`` labelled documents of each
    class, picked by a hash of the id; every document is scored.  ``labels``
    holds the rows to learn from: keep rows for testing out of it.

    One row per input row with ``score`` and ``predicted`` (1 from
    ``threshold`` on); other columns are ignored.  A null or empty text gets
    the model's constant, a null id stays null, repeated rows get equal
    scores.  Null or unknown labels are skipped; without labels of both
    classes every score follows the labels' mean (0.5 without any).
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    model = _fitted(docs, labels, per_class, id_column, text_column, label_column)
    scored = map_texts(texts, lambda: _scorer(*model.value), f"id {texts.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_column), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float, per_class: int = TRAIN_PER_CLASS, id_column: str = "doc_id",
              text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """The documents that ``score_quality`` gives ``threshold`` or more, with all their columns.

    Rows are filtered where they are read.  Null and empty texts, which have
    nothing to judge, follow the model's constant; repeated rows share their fate.
    """
    model = _fitted(docs, labels, per_class, id_column, text_column, label_column)

    def make():
        score = _scorer(*model.value)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column(text_column)
            scores = score(pa.record_batch([pa.nulls(len(texts)), texts], names=["id", "text"])).column("score")
            return batch.filter(pc.greater_equal(scores, threshold))
        return apply
    return map_texts(docs, make, docs.schema, column=text_column)
