"""Nearest vectors by inner product, with a navigable small-world graph per shard.

Vectors are dealt to shards of a bounded size.  Each shard holds a hierarchy of
layers, every layer a sixteenth of the one below, whose nodes are linked to
near and mutually distant neighbours; the layers are stored as flat neighbour
arrays in one file.  A query walks each shard from its top layer down, and the
shards' results are merged.

Equal vectors are one node, so a vector with very many copies costs no more
than any other.  An added coordinate gives all vectors the same length; the
largest inner product is then the nearest neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.files import create_file, locate
from kestrel.session import run_dir

SHARD_ROWS = 8192
LINKS = 16  # neighbours that a node chooses; as many may choose it
LAYER_SHARE = 16
BREADTH = 96  # candidates that a search keeps
QUERY_BLOCK = 256


def _choose(near: np.ndarray, closeness: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Of each node's nearest points (best first) those not closer to one already chosen; then the nearest others."""
    between = np.einsum("nid,njd->nij", points[near], points[near])
    chosen = np.zeros(near.shape, dtype=bool)
    for i in range(near.shape[1]):
        rival = np.where(chosen[:, :i], between[:, i, :i], -np.inf).max(axis=1, initial=-np.inf)
        chosen[:, i] = closeness[:, i] > rival
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
    return np.take_along_axis(near, order, axis=1)


def link_layer(points: np.ndarray) -> np.ndarray:
    """Neighbours of every point: a row of up to 2 * LINKS places, filled up with the point itself."""
    n = len(points)
    out = np.repeat(np.arange(n, dtype=np.int32)[:, None], 2 * LINKS, axis=1)
    width = min(2 * LINKS, n - 1)
    if width < 1:
        return out
    for low in range(0, n, 512):
        own = np.arange(low, min(n, low + 512))
        closeness = points[own] @ points.T
        closeness[np.arange(len(own)), own] = -np.inf
        near = np.argpartition(-closeness, width - 1, axis=1)[:, :width]
        score = np.take_along_axis(closeness, near, axis=1)
        order = np.argsort(-score, axis=1)
        near, score = np.take_along_axis(near, order, axis=1), np.take_along_axis(score, order, axis=1)
        picked = _choose(near, score, points)
        out[own, : picked.shape[1]] = picked
    # Links back, so that every node can be reached from those it chose.
    source = np.repeat(np.arange(n), LINKS)
    target = out[:, :LINKS].ravel()
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < LINKS
    out[target[fits], LINKS + place[fits]] = source[fits]
    return out


class ShardGraph:
    """Vectors of a shard and its layers, each a list of nodes and their neighbours (as places in that list)."""

    def __init__(self, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> ShardGraph:
        length = (vectors.astype(np.float64) ** 2).sum(axis=1)
        extra = np.sqrt(np.maximum(length.max() - length, 0))
        points = np.column_stack([vectors, extra]).astype(np.float32)
        order = np.random.default_rng(0).permutation(len(points))
        layers, size = [], len(points)
        while size > LAYER_SHARE or not layers:
            nodes = np.sort(order[:size])
            layers.append((nodes, link_layer(points[nodes])))
            size //= LAYER_SHARE
        return cls(vectors, layers)

    def search(self, queries: np.ndarray, breadth: int = BREADTH) -> tuple[np.ndarray, np.ndarray]:
        """The best nodes found for each query and their inner products, best first; -1 where there are fewer."""
        start = None
        for nodes, links in reversed(self.layers):
            if start is None:
                first = np.arange(min(len(nodes), breadth))
                entry = np.tile(first, (len(queries), 1))
            else:
                entry = np.where(start >= 0, np.searchsorted(nodes, start), -1)
            found, score = self._walk(self.vectors[nodes], links, queries, entry, breadth)
            start = np.where(found >= 0, nodes[found], -1)
        return start, score

    @staticmethod
    def _walk(points, links, queries, entry, breadth):
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(points)), dtype=bool)
        best = np.full((len(queries), breadth), -1)
        score = np.full((len(queries), breadth), -np.inf, dtype=np.float32)
        best[:, : entry.shape[1]] = entry
        given = np.einsum("nkd,nd->nk", points[entry], queries)
        score[:, : entry.shape[1]] = np.where(entry >= 0, given, -np.inf)
        seen[np.broadcast_to(rows, entry.shape)[entry >= 0], entry[entry >= 0]] = True
        done = best < 0
        while not done.all():
            at = np.where(done, -np.inf, score).argmax(axis=1)
            active = ~done[rows[:, 0], at]
            done[rows[:, 0], at] = True
            near = links[best[rows[:, 0], at]]
            near = np.sort(near, axis=1)
            fresh = ~seen[rows, near] & active[:, None]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[np.broadcast_to(rows, near.shape)[fresh], near[fresh]] = True
            value = np.where(fresh, np.einsum("nkd,nd->nk", points[near], queries), -np.inf)
            best, score = np.hstack([best, np.where(fresh, near, -1)]), np.hstack([score, value])
            done = np.hstack([done, ~fresh])
            top = np.argpartition(-score, breadth - 1, axis=1)[:, :breadth]
            best, score, done = (np.take_along_axis(x, top, axis=1) for x in (best, score, done))
        order = np.argsort(-score, axis=1, kind="stable")
        return np.take_along_axis(best, order, axis=1), np.take_along_axis(score, order, axis=1)


def _save(folder: str, graph: ShardGraph, ids: np.ndarray) -> str:
    file, out = create_file(folder, ".graph")
    with out:
        for array in (np.array([len(graph.layers)]), graph.vectors, ids, *(a for layer in graph.layers for a in layer)):
            np.save(out, array, allow_pickle=False)
    return file


@lru_cache(maxsize=1)
def _load(file: str) -> tuple[ShardGraph, np.ndarray]:
    fs, inner = locate(file)
    with fs.open_input_file(inner) as source:
        layers, vectors, ids = (np.load(source, allow_pickle=False) for _ in range(3))
        pairs = [(np.load(source, allow_pickle=False), np.load(source, allow_pickle=False)) for _ in range(int(layers[0]))]
    return ShardGraph(vectors, pairs), ids


def valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part: no nulls, only finite components, not all zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(df[id_col].cast("long").alias("id"), df[vector_col].cast("array<float>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_vectors(
    df: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20
) -> DataFrame:
    """The ``k`` vectors of ``df`` with the largest inner product with each of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the product in
    double precision; ties go to the smaller id, and a row is never its own
    neighbour.  Rows without a usable vector (null, zero, or with a null or
    non-finite component) take no part.  All vectors have the same number of
    components.  Other columns are ignored; an empty table gives no rows.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "vectors")
    # Of equal vectors only the k + 1 smallest ids can ever be listed (one may be the query itself).
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = (
        valid_vectors(df, id_col, vector_col)
        .withColumn("nth", nth)
        .where(F.col("nth") <= k + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_set("id")).alias("ids"))
    )
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    shards = -(-nodes.count() // SHARD_ROWS)

    def build(rows: pa.Table) -> pa.Table:
        ids = np.full((rows.num_rows, k + 1), -1, dtype=np.int64)
        for i, own in enumerate(rows["ids"].to_pylist()):
            ids[i, : len(own)] = own
        vectors = np.array(rows["vector"].to_pylist(), dtype=np.float32)
        return pa.table({"shard": rows["shard"][:1], "file": [_save(f"{folder}/graphs", ShardGraph.build(vectors), ids)]})

    def search(rows: pa.Table) -> pa.Table:
        graph, ids = _load(rows["file"][0].as_py())
        own = np.array(rows["vector"].to_pylist(), dtype=np.float32)
        node, _ = graph.search(own)
        out = []
        for query, vector, found in zip(rows["id"].to_pylist(), own.astype(np.float64), node):
            found = found[found >= 0]
            score = np.repeat(graph.vectors[found].astype(np.float64) @ vector, k + 1)
            other = ids[found].ravel()
            usable = (other >= 0) & (other != query)
            other, score = other[usable], score[usable]
            order = np.lexsort((other, -score))[:k]
            out.append((np.full(len(order), query), other[order], score[order]))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))

    if not shards:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards))
    nodes.withColumn("shard", shard).repartition(shards, "shard").groupBy("shard").applyInArrow(
        build, "shard long, file string"
    ).write.parquet(f"{folder}/shards")
    files = spark.read.parquet(f"{folder}/shards")

    asked = valid_vectors(queries, id_col, vector_col)
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    return (
        asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
        .join(files, "shard")
        .repartition(shards * blocks, "file", "block")
        .groupBy("file", "block")
        .applyInArrow(search, "query_id long, id long, score double")
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
