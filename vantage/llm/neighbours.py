"""Approximate nearest vectors by cosine, over pruned neighbour graphs.

The vectors are dealt into shards, and each shard becomes a directed graph. Greedy
searches over the graph so far propose neighbours for every vector. Pruning keeps
a neighbour only if no nearer one that was kept lies much closer to it, which
leaves some long edges to travel by. A query walks every shard with a beam of its
best finds, and the shards' results are merged.

Equal vectors are one node of the graph that carries their smallest ids, as many
as a query can return. Vectors that are null, zero or hold null or non-finite components take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.session import new_run_dir

DEGREE = 24
BEAM = 48
#: Vectors in a shard, and queries that one task takes to it.
SHARD = 4_096
QUERIES = 50_000
_STEP = 1_024


def usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def walk(units: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes that a greedy search finds for each query, nearest first, and their cosines (-2: none)."""
    count, nodes = len(queries), len(units)
    rows = np.arange(count)[:, None]
    first = np.linspace(0, nodes - 1, min(nodes, beam // 2)).astype(np.int64)
    found = np.broadcast_to(first, (count, len(first)))
    near = queries @ units[first].T
    seen = np.zeros((count, nodes + 1), bool)
    seen[:, first] = seen[:, nodes] = True
    open_ = np.ones(found.shape, bool)
    while open_.any():
        ahead = np.argsort(np.where(open_, -near, np.inf), 1)[:, :4]
        usable_ = np.take_along_axis(open_, ahead, 1)
        nodes_ahead = np.where(usable_, np.take_along_axis(found, ahead, 1), nodes)
        open_ = open_.copy()
        np.put_along_axis(open_, ahead, False, 1)
        new = np.sort(graph[nodes_ahead].reshape(count, -1), 1)
        fresh = ~seen[rows, new]
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        seen[rows, new] = True
        new = np.where(fresh, new, 0)
        cosines = np.where(fresh, np.einsum("qnd,qd->qn", units[new], queries), -2)
        found, near, open_ = np.concatenate((found, new), 1), np.concatenate((near, cosines), 1), np.concatenate((open_, fresh), 1)
        best = np.argsort(-near, 1)[:, :beam]
        found, near, open_ = (np.take_along_axis(x, best, 1) for x in (found, near, open_))
    return found, near


def prune(units: np.ndarray, owners: np.ndarray, candidates: np.ndarray, relax: float) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for each owner among its candidates (-1: none)."""
    count, nodes = len(owners), len(units)
    candidates = np.where(candidates == owners[:, None], -1, candidates)
    candidates = np.sort(candidates, 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    vectors = units[candidates]
    far = np.where(candidates < 0, np.inf, 1 - np.einsum("ncd,nd->nc", vectors, units[owners]))
    order = np.argsort(far, 1)
    far, candidates = np.take_along_axis(far, order, 1), np.take_along_axis(candidates, order, 1)
    vectors = np.take_along_axis(vectors, order[:, :, None], 1)
    apart = 1 - vectors @ vectors.transpose(0, 2, 1)
    alive, kept = np.isfinite(far), np.full((count, DEGREE), nodes, np.int64)
    rows = np.arange(count)
    for place in range(DEGREE):
        pick = alive.argmax(1)
        some = alive[rows, pick]
        if not some.any():
            break
        kept[some, place] = candidates[rows, pick][some]
        alive &= relax * apart[rows, pick] > far
        alive[rows, pick] = False
    return kept


def build_graph(units: np.ndarray) -> np.ndarray:
    """Neighbours of each vector, ``len(units)`` where it has fewer than ``DEGREE``."""
    nodes = len(units)
    graph = np.random.default_rng(1).integers(0, nodes, (nodes + 1, DEGREE))
    graph[nodes] = nodes
    for relax in (1.0, 1.2):
        for low in range(0, nodes, _STEP):
            owners = np.arange(low, min(nodes, low + _STEP))
            found, near = walk(units, graph, units[owners], BEAM)
            mine = np.where(graph[owners] < nodes, graph[owners], -1)
            graph[owners] = prune(units, owners, np.concatenate((np.where(near > -2, found, -1), mine), 1), relax)
        starts, ends = np.repeat(np.arange(nodes), DEGREE), graph[:nodes].ravel()
        starts, ends = starts[ends < nodes], ends[ends < nodes]
        order = np.argsort(ends, kind="stable")
        starts, ends = starts[order], ends[order]
        turn = np.arange(len(ends)) - np.searchsorted(ends, ends)
        for round_ in range(0, int(turn.max(initial=-1)) + 1, DEGREE):
            now = (turn >= round_) & (turn < round_ + DEGREE)
            back = np.full((nodes, DEGREE), -1)
            back[ends[now], turn[now] - round_] = starts[now]
            touched = np.flatnonzero(back[:, 0] >= 0)
            for low in range(0, len(touched), _STEP):
                owners = touched[low : low + _STEP]
                mine = np.where(graph[owners] < nodes, graph[owners], -1)
                graph[owners] = prune(units, owners, np.concatenate((mine, back[owners]), 1), relax)
    return graph[:nodes]


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(kind)


def _units(rows: np.ndarray) -> np.ndarray:
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def _index(shard: pa.Table) -> pa.Table:
    graph = build_graph(_units(_matrix(shard["vector"], np.float64)))
    lists = pa.FixedSizeListArray.from_arrays(pa.array(graph.ravel()), DEGREE).cast(pa.list_(pa.int64()))
    return shard.append_column("node", pa.array(np.arange(len(shard)))).append_column("edges", lists)


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both ``vec_id, embedding``).

    Returns ``query_id, rank, vec_id, score``: the cosine in double precision,
    ties to the smaller ``vec_id``. A query is never its own neighbour. Vectors are compared with those of their own length.
    """
    folder = new_run_dir(spark, "neighbours")
    fit = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = fit.distinct().withColumn("copy", copy).filter(F.col("copy") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    shards = -(-distinct.count() // SHARD) or 1
    placed = distinct.withColumn("length", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    schema = "vector array<double>, ids array<long>, length int, shard long, node long, edges array<long>"
    placed.groupBy("shard", "length").applyInArrow(_index, schema).write.parquet(f"{folder}/index")
    asked = queries.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("query")).distinct()
    blocks = -(-asked.count() // QUERIES) or 1
    asked = asked.withColumn("length", F.size("query")).withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    index = spark.read.schema(schema).parquet(f"{folder}/index").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def search(key: tuple, shard: pa.Table, queries: pa.Table) -> pa.Table:
        names, out = ["query_id", "ids", "score"], []
        if len(shard) and len(queries):
            shard = shard.sort_by("node")
            rows, wanted = _matrix(shard["vector"], np.float64), _matrix(queries["query"], np.float64)
            units, graph = _units(rows), np.concatenate((_matrix(shard["edges"], np.int64), np.full((1, DEGREE), len(shard))))
            for low in range(0, len(wanted), _STEP):
                part = wanted[low : low + _STEP]
                found, near = walk(units, graph, _units(part), BEAM)
                found, near = found[:, : k + 3], near[:, : k + 3]
                asker, place = np.nonzero(near > -2)
                own, other = part[asker], rows[found[asker, place]]
                score = (own * other).sum(1) / (np.sqrt((own * own).sum(1)) * np.sqrt((other * other).sum(1)))
                out.append(pa.table([queries["query_id"].take(pa.array(asker + low)), shard["ids"].take(pa.array(found[asker, place])), pa.array(score)], names))
        return pa.concat_tables(out) if out else pa.table([pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64())), pa.array([], pa.float64())], names)

    keys = ["shard", "length", "block"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, ids array<long>, score double")
    pairs = found.select("query_id", F.explode("ids").alias("vec_id"), "score").filter("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
