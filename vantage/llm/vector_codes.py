"""Vectors compressed to one byte for each of their parts, by k-means over two trees.

Vectors become integers and are cut into parts. Each part position has a codebook, and a
vector's code names the nearest entry for every part. Lloyd's rounds assign all parts and move
every entry to the floored mean of its own.

Parts and entries both lie in trees of bounding boxes. A round walks the two trees together: where
the distances between two boxes show that no part of one can be nearest to an entry of the other,
the combination is dropped. A node of parts that is left with one entry is assigned as a whole,
its sum taken from running sums. Only the parts of leaves that stay uncertain are compared with
their last candidates. All of it is integer arithmetic, so results don't depend on how rows are dealt.

The trees of the parts are grown once, for some thousand vectors at a time, and written to the
shared folder; every round reads them again.

Vectors that are null or hold null or non-finite components take no part. All others must have the
length of the one with the smallest ``vec_id``; those of another length, empty ones too, get a null code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm.hashing import ranges
from vantage.session import new_run_dir

PARTS, ENTRIES, SCALE = 16, 64, 256
#: Vectors whose parts share a tree, and parts in a leaf.
VECTORS, LEAF = 10_000, 8
#: Scaled components must stay below this, so that squared distances fit in 64 bits.
LARGEST = 1 << 27


def _cuts(size: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin in tree order, and the end."""
    return (np.arange((1 << level) + 1) * size) >> level


def _depth(size: int, leaf: int) -> int:
    return max(0, (size // leaf).bit_length() - 1)


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """The points' order in a tree whose every node is cut in half along its widest side."""
    order = np.arange(len(points))
    for level in range(_depth(len(points), leaf)):
        cuts, now = _cuts(len(points), level), points[order]
        widest = (np.maximum.reduceat(now, cuts[:-1]) - np.minimum.reduceat(now, cuts[:-1])).argmax(1)
        node = np.repeat(np.arange(1 << level), np.diff(cuts))
        order = order[np.lexsort((now[np.arange(len(now)), widest[node]], node))]
    return order


def _boxes(points: np.ndarray, leaf: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Lower and upper corners of every node, level by level, of points in tree order."""
    starts = [_cuts(len(points), level)[:-1] for level in range(_depth(len(points), leaf) + 1)]
    return [(np.minimum.reduceat(points, s), np.maximum.reduceat(points, s)) for s in starts]


def _undecided(low: np.ndarray, high: np.ndarray, least: np.ndarray, most: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Which pairs of a box and an entry remain once each box's most central entry has ruled others out.

    An entry is out if even the corner of the box that suits it best is nearer to the central one.
    """
    far = ((low + high - 2 * least) ** 2).sum(1)
    starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    champion = np.lexsort((far, node))[starts]
    central = np.repeat(champion, np.diff(np.append(starts, len(node))))
    corner = np.where(least > least[central], high, low)
    beaten = ((corner - least[central]) ** 2).sum(1) < ((corner - least) ** 2).sum(1)
    single = (least == most).all(1)
    return ~(beaten & single & single[central])


def assign(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every point, ties to the lower index; the points are in tree order.

    Returns node starts, node ends and entries; uncertain points come as nodes of their own.
    """
    order = tree_order(entries, 1)
    mine, theirs = _boxes(points, LEAF), _boxes(entries[order], 1)
    node, group = np.zeros(1, np.int64), np.zeros(1, np.int64)
    whole, step = [], 0
    while True:
        level, deep = min(step, len(mine) - 1), min(step, len(theirs) - 1)
        (low, high), (least, most) = (x[node] for x in mine[level]), (x[group] for x in theirs[deep])
        gap = np.maximum(0, np.maximum(least - high, low - most))
        reach = np.maximum(high - least, most - low)
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        bound = np.repeat(np.minimum.reduceat((reach * reach).sum(1), starts), np.diff(np.append(starts, len(node))))
        near = (gap * gap).sum(1) <= bound
        node, group = node[near], group[near]
        last = deep == len(theirs) - 1
        if last:
            near = _undecided(*(x[node] for x in mine[level]), *(x[group] for x in theirs[deep]), node)
            node, group = node[near], group[near]
            alone = np.append(True, node[1:] != node[:-1]) & np.append(node[1:] != node[:-1], True)
            alone &= np.diff(_cuts(len(entries), deep))[group] == 1
            cuts = _cuts(len(points), level)
            whole.append((cuts[node[alone]], cuts[node[alone] + 1], order[_cuts(len(entries), deep)[group[alone]]]))
            node, group = node[~alone], group[~alone]
        if not len(node) or (last and level == len(mine) - 1):
            break
        if level < len(mine) - 1:
            node, group = np.stack((2 * node, 2 * node + 1), 1).ravel(), np.repeat(group, 2)
        if not last:
            node, group = np.repeat(node, 2), np.stack((2 * group, 2 * group + 1), 1).ravel()
        sort = np.lexsort((group, node))
        node, group = node[sort], group[sort]
        step += 1
    if len(node):
        whole.append(_compare(points, entries, _cuts(len(points), level), node, group, order, _cuts(len(entries), deep)))
    return tuple(np.concatenate(x) for x in zip(*whole, strict=True))


def _compare(points: np.ndarray, entries: np.ndarray, cuts: np.ndarray, node: np.ndarray, group: np.ndarray, order: np.ndarray, cuts_too: np.ndarray) -> tuple[np.ndarray, ...]:
    """Exact distances between the points of uncertain leaves and the entries these are left with."""
    sizes = np.diff(cuts_too)[group]
    node, entry = np.repeat(node, sizes), order[ranges(cuts_too[group], sizes)]
    sort = np.lexsort((entry, node))
    node, entry = node[sort], entry[sort]
    leaves, first, many = np.unique(node, return_index=True, return_counts=True)
    best, found = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    for turn in range(int(many.max())):
        now = many > turn
        leaf, candidate = leaves[now], entry[first[now] + turn]
        inside = np.diff(cuts)[leaf]
        at, candidate = ranges(cuts[leaf], inside), np.repeat(candidate, inside)
        far = ((points[at] - entries[candidate]) ** 2).sum(1)
        nearer = far < best[at]
        best[at[nearer]], found[at[nearer]] = far[nearer], candidate[nearer]
    at = ranges(cuts[leaves], np.diff(cuts)[leaves])
    return at, at + 1, found[at]


def _plant(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Grow the trees of every part position over some thousand vectors at a time."""
    for batch in batches:
        for low in range(0, len(batch), VECTORS):
            part = batch.slice(low, VECTORS)
            rows = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(part), PARTS, size).astype(np.int64)
            orders = [tree_order(rows[:, k], LEAF) for k in range(PARTS)]
            points = np.stack([rows[order, k] for k, order in enumerate(orders)])
            lists = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part[name]) for name in ("vec_id", "label")]
            packed = [pa.array([np.asarray(x, np.int32).tobytes()], pa.binary()) for x in (orders, points)]
            yield pa.RecordBatch.from_arrays([*lists, *packed], ["vec_id", "label", "places", "points"])


def _trees(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            places, points = (np.frombuffer(batch[name][row].as_py(), np.int32) for name in ("places", "points"))
            yield batch.slice(row, 1), places.reshape(PARTS, -1), points.reshape(PARTS, -1, size).astype(np.int64)


def _sum(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per part position, entry and component: the sum and number of the parts assigned."""
    sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
    for _, _, points in _trees(batches, books.shape[2]):
        for k in range(PARTS):
            start, end, entry = assign(points[k], books[k])
            running = np.concatenate((np.zeros((1, books.shape[2]), np.int64), points[k].cumsum(0)))
            np.add.at(sums[k], entry, running[end] - running[start])
            np.add.at(counts[k], entry, end - start)
    cell = np.arange(sums.size)
    yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums.ravel()), pa.array(np.repeat(counts.ravel(), books.shape[2]))], ["cell", "total", "parts"])


def _encode(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for row, places, points in _trees(batches, books.shape[2]):
        codes, error = np.zeros((places.shape[1], PARTS), np.uint8), np.zeros(places.shape[1], np.int64)
        for k in range(PARTS):
            start, end, entry = assign(points[k], books[k])
            at, entry = places[k][ranges(start, end - start)], np.repeat(entry, end - start)
            codes[at, k] = entry
            error[at] += ((points[k][ranges(start, end - start)] - books[k][entry]) ** 2).sum(1)
        text = codes.tobytes().hex()
        names = [text[i : i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)]
        yield pa.RecordBatch.from_arrays([row["vec_id"].flatten(), row["label"].flatten(), pa.array(names, pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])


def vector_codes(spark: SparkSession, vectors: DataFrame, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` for every usable vector, and the codebooks by part, entry and component.

    ``code`` has two hex digits for each part, ``error`` is the squared distance to what it stands for.
    The codebooks start as the parts of the vectors with the smallest ``vec_id``. An entry that nothing is assigned to stays.
    """
    folder = new_run_dir(spark, "vector_codes")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = vectors.filter(F.coalesce(fine, F.lit(False))).select("vec_id", "label", scaled.alias("vector"))
    first = usable.select("vec_id", "vector").filter(F.size("vector") > 0).orderBy(F.asc_nulls_last("vec_id"), "vector")
    length = len(head.vector) if (head := first.first()) else 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    fits = F.size("vector") == length
    start, size = first.filter(fits).limit(ENTRIES).collect(), length // PARTS
    books = np.array([r.vector for r in start], np.int64).reshape(len(start), PARTS, size).transpose(1, 0, 2).copy()
    label = vectors.schema["label"].dataType.simpleString()
    inside = F.forall("vector", lambda x: F.abs(x) < LARGEST)
    checked = usable.filter(fits).withColumn("vector", F.when(inside, F.col("vector")).otherwise(F.raise_error(F.lit(f"a component times {SCALE} exceeds {LARGEST}"))))
    trees = f"vec_id array<long>, label array<{label}>, places binary, points binary"
    checked.mapInArrow(partial(_plant, size=size), trees).write.parquet(f"{folder}/trees")
    planted = spark.read.schema(trees).parquet(f"{folder}/trees")
    for _ in range(rounds if start else 0):
        sums = planted.select("places", "points").mapInArrow(partial(_sum, books=books), "cell long, total long, parts long")
        moved = sums.groupBy("cell").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts")).filter("parts > 0").collect()
        for cell, total, parts in moved:
            books.reshape(-1)[cell] = total // parts
    codes = planted.mapInArrow(partial(_encode, books=books), f"vec_id long, label {label}, code string, error long")
    others = usable.filter(~fits).select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    codes.unionAll(others).write.parquet(f"{folder}/codes")
    return spark.read.parquet(f"{folder}/codes"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error of all vectors with the same label; those without one count together."""
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    few = sums.count() <= 100_000
    return codes.join(F.broadcast(sums) if few else sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
