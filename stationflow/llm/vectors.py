"""Near copies among embeddings: a neighbour graph, its links and their groups."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationflow.llm.batches import stored
from stationflow.llm.components import components, local_roots

# Neighbours that a list starts with; lists whose members are all links grow while rounds find nothing new.
NEIGHBOURS = 8

# Vectors per leaf of a random partition, and partitions per round.
LEAF, TREES = 512, 6

# Vectors whose links are counted in one matrix product.
BLOCK = 2048

# The audit compares about this many vectors at a time with all others, until
# it has seen enough that have links, and asks for this share of their links.
AUDITED, ENOUGH, RECALL = 1000, 200, 0.98
# Where links are rare it ends after this many vectors.  If none of them has a
# link, fewer than one vector in 10,000 has any (with 95 % confidence).
MOST_AUDITED = 31 * AUDITED

# Rounds in a row that may find nothing new while the audit still misses links.
IDLE_ROUNDS = 8


def _units(vectors: DataFrame) -> DataFrame:
    """``id``, ``dim`` and the unit vector (as bytes of doubles) of all usable vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, dims, units = [], [], []
            for key, values in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist(), strict=True):
                if key is None or not values or None in values:
                    continue
                vector = np.array(values, dtype=np.float64)
                length = np.linalg.norm(vector)
                if np.isfinite(length) and length > 0:
                    ids.append(key)
                    dims.append(len(values))
                    units.append((vector / length).tobytes())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(dims, pa.int32()), pa.array(units, pa.binary())],
                                  names=["id", "dim", "unit"])
    return vectors.mapInArrow(run, "id bigint, dim int, unit binary")


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units), dtype=np.float64).reshape(len(units), -1)


def _compare(ids: np.ndarray, unit: np.ndarray, keep: int, least: float) -> tuple[np.ndarray, ...]:
    """Nearest ``keep`` of each vector among the others: ids, neighbours and cosines."""
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    keep = min(keep, len(ids) - 1)
    near = np.argpartition(-cosine, keep - 1, axis=1)[:, :keep] if keep else np.zeros((len(ids), 0), dtype=np.int64)
    # Links beyond the list still connect: one to the smallest vector that each reaches.
    a, b = np.nonzero(np.triu(cosine >= least, 1))
    nodes, roots = local_roots(a, b)
    owner = np.concatenate([np.repeat(np.arange(len(ids)), keep), nodes])
    other = np.concatenate([near.ravel(), roots])
    chain = np.concatenate([np.zeros(near.size, dtype=bool), np.ones(len(nodes), dtype=bool)])
    return ids[owner], ids[other], cosine[owner, other], chain


_EDGES = "v bigint, u bigint, cosine double, chain boolean"


def _edges(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0)] * 4
    return pd.DataFrame(dict(zip(("v", "u", "cosine", "chain"), columns, strict=True))).drop_duplicates()


def _partitions(nodes: DataFrame, count: int, round_: int, least: float) -> DataFrame:
    """Neighbours within the leaves of random partitions by hyperplanes."""
    planes = max(0, math.ceil(math.log2(max(1, count) / LEAF)))

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for dim, own in rows.groupby("dim"):
                unit = _matrix(own["unit"])
                for tree in range(TREES):
                    sides = unit @ np.random.default_rng([round_, tree, dim]).standard_normal((dim, planes)) > 0
                    leaf = sides @ (1 << np.arange(planes))
                    yield pa.RecordBatch.from_pandas(own.assign(tree=np.int32(tree), leaf=leaf.astype(np.int64)), preserve_index=False)
    dealt = nodes.select("id", "dim", "unit").mapInArrow(leaves, "id bigint, dim int, unit binary, tree int, leaf bigint")
    # A leaf that near copies fill is split at random; the other partitions and the joins meet across the cuts.
    key = ["dim", "tree", "leaf"]
    sizes = dealt.groupBy(*key).count()
    cut = F.pmod(F.xxhash64("id", "tree"), F.ceil(F.col("count") / (4 * LEAF)))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return _edges([_compare(rows["id"].to_numpy(), _matrix(rows["unit"]), NEIGHBOURS, least)])
    return dealt.join(sizes, key).withColumn("cut", cut).groupBy(*key, "cut").applyInPandas(search, _EDGES)


def _neighbours_of_neighbours(graph: DataFrame, nodes: DataFrame, count: int, keep: int, least: float) -> DataFrame:
    """Compare the members of every neighbour list, its owner included, with each other."""
    members = graph.select("v", "u").unionByName(nodes.select(F.col("id").alias("v"), F.col("id").alias("u")))
    lists = members.join(nodes.select(F.col("id").alias("u"), "dim", "unit"), "u")
    buckets = math.ceil(count / LEAF) or 1

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("v")
        ids, unit = rows["u"].to_numpy(), _matrix(rows["unit"])
        first = np.flatnonzero(np.diff(rows["v"].to_numpy(), prepend=rows["v"].iloc[0] - 1))
        found = _edges([_compare(ids[a:b], unit[a:b], keep, least) for a, b in zip(first, np.append(first[1:], len(ids)), strict=True)])
        best = found.sort_values("cosine", ascending=False)
        return best[(best.groupby("v").cumcount() < keep) | best["chain"]]
    return lists.groupBy("dim", F.pmod(F.xxhash64("v"), F.lit(buckets))).applyInPandas(search, _EDGES)


def _nearest(edges: DataFrame, keep: int, least: float) -> DataFrame:
    """The best neighbours per vector; a list saturated with links may hold ``keep`` of them."""
    rank = F.row_number().over(Window.partitionBy("v").orderBy(F.desc("cosine"), "u"))
    best = edges.groupBy("v", "u").agg(F.max("cosine").alias("cosine")).withColumn("rank", rank).where(F.col("rank") <= keep)
    return best.where((F.col("rank") <= NEIGHBOURS) | (F.col("cosine") >= least)).drop("rank")


def _audit(members: DataFrame, sample: pd.DataFrame, least: float) -> pd.DataFrame:
    """``links`` of each vector of a sample that has any, and how many of them its group holds (``found``)."""
    audited = {dim: (own["id"].to_numpy(), _matrix(own["unit"]), own["component"].to_numpy()) for dim, own in sample.groupby("dim")}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, own in batch.to_pandas().groupby("dim"):
                if dim in audited:
                    ids, unit, groups = audited[dim]
                    near = (_matrix(own["unit"]) @ unit.T >= least) & (own["id"].to_numpy()[:, None] != ids[None, :])
                    links, found = near.sum(axis=0), (near & (own["component"].to_numpy()[:, None] == groups[None, :])).sum(axis=0)
                    some = links > 0
                    yield pa.record_batch([pa.array(ids[some]), pa.array(links[some]), pa.array(found[some])], names=["id", "links", "found"])
    counts = members.select("id", "dim", "unit", "component").mapInArrow(count, "id bigint, links bigint, found bigint")
    return counts.groupBy("id").agg(F.sum("links").alias("links"), F.sum("found").alias("found")).toPandas()


def _recall(members: DataFrame, count: int, least: float) -> float:
    """Share of its links that a group of near copies holds, on average over groups.

    A vector weighs the less the more links it has, so that a large group
    counts no more than a pair.  Tables with few links are audited further,
    up to ``MOST_AUDITED`` vectors, so that the number of passes has a bound.
    """
    slices = math.ceil(count / AUDITED) or 1
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(slices))
    seen, first, width = [], 0, 1
    while first < min(slices, MOST_AUDITED // AUDITED) and sum(map(len, seen)) < ENOUGH:
        sample = members.where((own >= first) & (own < first + width)).select("id", "dim", "unit", "component").toPandas()
        seen.append(_audit(members, sample, least))
        first, width = first + width, min(2 * width, 16)
    linked = pd.concat(seen)
    return float(np.average(linked["found"] / linked["links"], weights=1 / linked["links"])) if len(linked) else 1.0


def _count_links(members: DataFrame, count: int, least: float) -> DataFrame:
    """Links of every vector: all of them lie within its group, which is compared block by block."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 0")
    placed = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "unit", "copies", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    tasks = F.when(F.col("blocks") > 1, F.xxhash64("component", "low", "high"))
    buckets = math.ceil(count / LEAF) or 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, low, high), own in rows.groupby(["component", "low", "high"]):
            unit, copies, ids = _matrix(own["unit"]), own["copies"].to_numpy(), own["id"].to_numpy()
            a, b = own["own"].to_numpy() == low, own["own"].to_numpy() == high
            near = unit[a] @ unit[b].T >= least
            found.append((ids[a], near @ copies[b]))
            if low != high:
                found.append((ids[b], copies[a] @ near))
        return pd.DataFrame({"node": np.concatenate([f[0] for f in found]), "links": np.concatenate([f[1] for f in found])})
    dealt = pairs.join(sizes, "component").withColumn("task", F.coalesce(tasks, F.pmod(F.xxhash64("component"), F.lit(buckets))))
    return dealt.groupBy("task").applyInPandas(compare, "node bigint, links bigint").groupBy("node").agg(F.sum("links").alias("links"))


def near_vectors(vectors: DataFrame, least: float, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Links and groups of near copies among vectors, by cosine in double precision.

    NN-descent: lists of nearest neighbours start within random partitions
    and improve by joining neighbours of neighbours.  A list whose members
    all pass the threshold is saturated and may grow.  Pairs from ``least``
    on are links.  Rounds go on, with new partitions, until one joins no
    more groups; then an audit compares a sample of vectors with all others,
    and rounds go on unless small and large groups alike hold nearly all
    their links.  The links of each vector are then counted over its whole
    group.

    One row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (it is
    its own).  Equal vectors are compared once and all count.  Vectors that
    are null, empty, zero, or hold null or non-finite values link with
    nothing, nor do rows without id, whose component is null and which are
    kept.  Vectors link only with those of their own length.  Rows with one
    id are one vector: if they differ, the smallest by length and bytes of its
    unit vector stands for the id.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    units = stored(_units(rows).groupBy("id").agg(F.min(F.struct("dim", "unit")).alias("one")).select("id", "one.*"), "units")
    nodes = stored(units.groupBy("dim", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "nodes")
    count, graph, chains = nodes.count(), None, None
    n_groups, idle = count, 0
    for round_ in itertools.count():
        keep = NEIGHBOURS << idle
        start = _partitions(nodes, count, round_, least)
        start = stored(start if graph is None else start.unionByName(graph), "start")
        better = stored(_neighbours_of_neighbours(_nearest(start, keep, least), nodes, count, keep, least).unionByName(start), "better")
        graph = _nearest(better, keep, least).withColumn("chain", F.lit(False))
        new = better.where(F.col("cosine") >= least).select(F.col("v").alias("a"), F.col("u").alias("b"))
        chains = new if chains is None else chains.unionByName(new)
        groups = components(chains)
        members = stored(nodes.join(groups, F.col("id") == F.col("node"), "left").select(
            "id", "dim", "unit", "copies", F.coalesce("component", "id").alias("component")), "members")
        before, n_groups = n_groups, members.where("component = id").count()
        if n_groups < before:
            idle = 0
            continue
        if _recall(members, count, least) >= RECALL:
            break
        idle += 1
        if idle == IDLE_ROUNDS:
            raise RuntimeError(f"the neighbour graph still misses links after {IDLE_ROUNDS} rounds without a new one")
    linked = members.join(_count_links(members, count, least), F.col("id") == F.col("node")).select("unit", "component", (F.col("links") - 1).alias("links"))
    named = units.join(linked, "unit").select(F.col("id").alias("own"), "links", "component").distinct()
    return rows.select("id").join(named, F.col("id") == F.col("own"), "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))
