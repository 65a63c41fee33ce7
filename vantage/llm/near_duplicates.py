"""Near-duplicate texts: SuperMinHash signatures, banding, exact checks and grouping.

A text is the set of its runs of five words. In a SuperMinHash signature each
element visits all slots in an order of its own, and its first visits carry the
smallest values, which spreads elements more evenly than independent hashes do.
It also lets the computation stop once no later visit can change a slot.

Texts with equal sets are one class. Classes that agree in one band of their
signatures meet around the smallest id there, and their full sets are compared in
the task they meet in, so only true links leave it.

A null or blank text has an empty set and is linked with nothing. Rows without
``doc_id`` are linked with nothing either. Rows that share a ``doc_id`` are one document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from vantage.llm.components import UnionFind, components
from vantage.llm.hashing import mix, release_memory, shingle_hashes, word_hashes
from vantage.session import new_run_dir

WIDTH = 5
#: A prime number of slots: steps of any size then visit all of them.
SLOTS = 127
#: 31 bands of 4 slots miss a pair of similarity 0.75 once in 100,000 times.
ROWS = 4
BANDS = SLOTS // ROWS
#: Bytes of text that one comparison takes from either side of a large meeting.
PART = 4 << 20
#: Ids that are sent to every task to pick texts by, at most; beyond them the join moves the texts first.
BROADCAST = 2_000_000


def shingles(text: str | None) -> np.ndarray:
    """The sorted set of hashed five-word runs."""
    return np.unique(shingle_hashes(word_hashes(text), WIDTH))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` values for each set."""
    slots = np.full((len(sets), SLOTS), 2**64 - 1, np.uint64)
    flat = slots.reshape(-1)
    owner, items = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate([*sets, np.empty(0, np.uint64)])
    place, stride = (items % np.uint64(SLOTS)).astype(np.int64), (1 + (items >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64)
    for visit in range(SLOTS):
        value = (mix(items + np.uint64(visit)) >> np.uint64(32)) | np.uint64(visit << 32)
        np.minimum.at(flat, owner * SLOTS + place, value)
        place = (place + stride) % SLOTS
        still = (slots.max(1) >= np.uint64((visit + 1) << 32))[owner]
        if not still.all():
            owner, items, place, stride = owner[still], items[still], place[still], stride[still]
        if not len(items):
            break
    return slots


def _bands(slots: np.ndarray) -> np.ndarray:
    rows = slots[:, : BANDS * ROWS].reshape(len(slots), BANDS, ROWS)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        total = mix(total * np.uint64(31) + rows[:, :, k])
    return total.view(np.int64)


@F.arrow_udf(StructType().add("n_shingles", LongType()).add("digest", BinaryType()).add("bands", ArrayType(LongType())))
def _sketch(texts: pa.Array) -> pa.Array:
    counts, digests, bands, waiting, size = [], [], [], [], 0
    for at, text in enumerate(texts, 1):
        waiting.append(shingles(text.as_py()))
        size += len(waiting[-1])
        if size > 200_000 or at == len(texts):
            counts += map(len, waiting)
            digests += [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in waiting]
            bands.append(_bands(signatures(waiting)).ravel())
            waiting, size = [], 0
    values = pa.array(np.concatenate([*bands, np.empty(0, np.int64)]))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * BANDS), values)
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), lists], ["n_shingles", "digest", "bands"])


def _alike(shared: np.ndarray | int, a: np.ndarray | int, b: int, percent: int) -> np.ndarray | bool:
    return 100 * shared >= percent * (a + b - shared)


def linked(ids: list[int], sets: list[np.ndarray], percent: int) -> UnionFind:
    """Join the ids whose sets are alike.

    Each set is compared with all others at once. Members of the largest group so
    far need no comparison of their own: whoever is outside it looks at everyone.
    """
    found = UnionFind()
    if len(ids) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        if _alike(shared, len(sets[0]), len(sets[1]), percent):
            found.union(*ids)
        return found
    sizes = np.array([len(s) for s in sets])
    used, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    here = np.zeros(len(used), np.int64)
    hub = ids.index(min(ids))
    for turn, at in enumerate([hub, *(x for x in range(len(ids)) if x != hub)]):
        if turn and found.find(ids[at]) == found.find(ids[hub]):
            continue
        own = flat[starts[at] : starts[at + 1]]
        here[own] = 1
        shared = np.add.reduceat(here[flat], starts[:-1])
        here[own] = 0
        for other in np.flatnonzero(_alike(shared, sizes, len(own), percent)):
            found.union(ids[at], ids[other])
    return found


def near_duplicates(spark: SparkSession, documents: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, one row per document.

    Documents are linked when their sets share ``percent`` of their union.
    ``component_id`` is the smallest ``doc_id`` reachable over links, and the
    document that bears it is the one to keep.
    """
    folder = new_run_dir(spark, "near_duplicates")
    sketched = documents.select("doc_id", F.octet_length("text").alias("size"), _sketch("text").alias("s"))
    sketched.select("doc_id", "size", "s.*").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    usable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy("digest").agg(F.min(F.struct("doc_id", "size", "bands")).alias("c"))
    banded = classes.select(F.col("c.doc_id").alias("node"), F.col("c.size").alias("size"), F.explode("c.bands").alias("band"))
    meetings = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub != last")
    banded.join(meetings.drop("last"), "band").select("hub", "node", "size").distinct().write.parquet(f"{folder}/meetings")
    met = spark.read.parquet(f"{folder}/meetings")
    parts = met.groupBy("hub").agg(F.ceil(F.sum("size") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    halves = met.join(parts, "hub").withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, greatest(parts, 1) - 1)")))
    halves = halves.select("hub", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    # Only the texts of documents that met another one are compared, and so moved.
    compared = met.select("node").distinct()
    few = compared.count() <= BROADCAST
    texts = documents.select(F.col("doc_id").alias("node"), "text").join(F.broadcast(compared) if few else compared, "node", "left_semi")

    def compare(group: pa.Table) -> pa.Table:
        ids, sets = [], []
        for node, text in zip(group["node"], group["text"], strict=True):
            own = shingles(text.as_py())
            if len(own):
                ids.append(node.as_py())
                sets.append(own)
        found = linked(ids, sets, percent) if len(ids) > 1 else UnionFind()
        ends = [(x, found.find(x)) for x in list(found.parent)]
        release_memory()
        return pa.table({"a": pa.array([a for a, _ in ends], pa.int64()), "b": pa.array([b for _, b in ends], pa.int64())})

    links = halves.join(texts, "node").groupBy("hub", "low", "high").applyInArrow(compare, "a long, b long")
    groups = components(links)
    node = F.col("c.doc_id").alias("node")
    named = classes.select("digest", node).join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("class"))
    result = sketches.join(named, "digest", "left").withColumn("component_id", F.when(F.col("n_shingles") > 0, F.least("class", "doc_id")))
    result = result.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return result.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
