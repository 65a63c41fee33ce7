"""Test items that leaked into training texts, word for word or edited.

Runs of one to three words of an item that few texts hold are its seeds. A first pass over
the texts counts them. An edited copy is found as long as one seed is left of it, even if
no two words stay together. Where a text holds a seed, the words around it give a bound on
the score; only where that is high enough does Smith-Waterman alignment score them against the item.

Case and punctuation are ignored. Null and blank texts match nothing. Items without an id are
sought too. Items go through in blocks of bounded size, so their number is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.hashing import LOWER, ranges, shingle_hashes, word_hashes

WIDTHS = (1, 2, 3)
#: A run is common if more than ``FEW`` texts hold it, more than this share of all texts, and over twice as many as hold
#: a usual run of its item (all runs of an item that leaked often are frequent, but no more than each other).
FEW, COMMON = 100, 0.001
#: Bytes of items that are sent to every task at a time.
BLOCK = 4 << 20
#: Seeds or words that one step over a text looks at together, which bounds its memory.
HITS = 1 << 20
WORDS = LOWER.translate(bytes(0x20 if chr(b) in ".,;:!?\"'()[]{}*_#%$&|-" else b for b in range(256)))


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word sequences: its score and the text position after it.

    An equal word earns 2; a replaced, added or missing one costs 1.
    """
    ramp = np.arange(len(item) + 1)
    row, best, end = np.zeros(len(item) + 1, np.int64), 0, 0
    for at, word in enumerate(text, 1):
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(item == word, 2, -1))
        row = np.maximum.accumulate(new + ramp) - ramp
        if (top := int(row.max())) > best:
            best, end = top, at
    return best, end


def _window(begin, size, least: float):
    """First word, and the one after the last, of the text in which a copy is sought.

    ``begin`` is where it would begin had no word been added. With more words added than here allowed for, no copy scores ``least``.
    """
    added = np.int64(np.ceil(2 * size * (1 - least)))
    return begin - added, begin + size + added


def _unique_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of exactly ``width`` words."""
    return words if width == 1 else shingle_hashes(words, width) if len(words) >= width else words[:0]


class Seeds:
    """Short runs of the items' words, looked up in texts."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.items = [(item, words) for item, text in items if len(words := word_hashes(text, WORDS))]
        self.sizes = np.array([len(words) for _, words in self.items], np.int64)
        self.words = np.concatenate([*(words for _, words in self.items), np.empty(0, np.uint64)])
        runs = [(owner, _runs(words, width)) for owner, (_, words) in enumerate(self.items) for width in WIDTHS]
        owner = np.repeat(np.array([o for o, _ in runs], np.int64), [len(r) for _, r in runs])
        self._hold(np.concatenate([*(r for _, r in runs), np.empty(0, np.uint64)]), owner, np.concatenate([*(np.arange(len(r)) for _, r in runs), np.empty(0, np.int64)]))

    def _hold(self, hashes: np.ndarray, owner: np.ndarray, place: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner, self.place = hashes[order], owner[order], place[order]
        self.equal = np.searchsorted(self.hashes, self.hashes, "right") - np.arange(len(order))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def keep_rare(self, holders: dict[int, int], texts: int) -> None:
        """Drop common runs. ``holders`` tells how many texts hold a run, by the place of the first one equal to it."""
        first = np.searchsorted(self.hashes, self.hashes)
        held = np.bincount(list(holders), list(holders.values()), len(first))[first] if holders else np.zeros(len(first))
        order = np.lexsort((held, self.owner))
        begins, count = np.searchsorted(self.owner[order], np.arange(len(self.items))), np.bincount(self.owner, minlength=len(self.items))
        usual = held[order][begins + count // 2] if len(order) else held
        rare = held <= np.maximum(max(FEW, COMMON * texts), 2 * usual[self.owner])
        self._hold(self.hashes[rare], self.owner[rare], self.place[rare])

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text positions that hold a seed, and the first seed equal to each."""
        places, seeds = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for width in WIDTHS if len(self.hashes) else ():
            runs = _runs(words, width)
            at = np.flatnonzero(self.maybe[runs >> np.uint64(44)])
            seed = np.searchsorted(self.hashes, runs[at])
            found = self.hashes[np.minimum(seed, len(self.hashes) - 1)] == runs[at]
            places.append(at[found])
            seeds.append(seed[found])
        return np.concatenate(places), np.concatenate(seeds)

    def candidates(self, words: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items that may score ``least``, and where in the text each would begin."""
        at, seed = self.find(words)
        if not len(at):
            return
        known, rank = np.unique(words, return_inverse=True)
        places = np.sort(rank * len(words) + np.arange(len(words)))
        ends = np.cumsum(self.equal[seed])
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(ends // HITS)) + 1):
            owner, begin = _unique_pairs(*self._owners(at[part], seed[part]))
            step = max(1, HITS // int(self.sizes[owner].max()))
            for k in range(0, len(owner), step):
                o, b = owner[k : k + step], begin[k : k + step]
                fits = self._bound(known, places, len(words), o, b, least) / (2 * self.sizes[o]) >= least
                yield o[fits], b[fits]

    def _owners(self, at: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every item that holds one of the seeds, and where it would begin."""
        every = ranges(seed, self.equal[seed])
        return self.owner[every], np.repeat(at, self.equal[seed]) - self.place[every]

    def _bound(self, known: np.ndarray, places: np.ndarray, length: int, owner: np.ndarray, begin: np.ndarray, least: float) -> np.ndarray:
        """A score that no alignment of the item around ``begin`` exceeds.

        A word of the item that is near in the text earns 2 at most, any other costs 1
        at least. The best stretch of the item under these terms is the bound.
        """
        sizes = self.sizes[owner]
        low, high = (np.repeat(np.clip(x, 0, length), sizes) for x in _window(begin, sizes, least))
        own = self.words[ranges((np.cumsum(self.sizes) - self.sizes)[owner], sizes)]
        rank = np.minimum(np.searchsorted(known, own), len(known) - 1)
        after = np.searchsorted(places, rank * length + low)
        near = (known[rank] == own) & (after < len(places)) & (places[np.minimum(after, len(places) - 1)] < rank * length + high)
        gain = np.where(near, 2, -1)
        # Each item's sums lie below all of the item before it, so that the running minimum starts anew.
        total = np.cumsum(gain) - np.repeat(np.arange(len(sizes)), sizes) * (5 * int(sizes.max()) + 1)
        return np.maximum.reduceat(total - np.minimum.accumulate(total - gain), np.cumsum(sizes) - sizes)

    def leaks(self, words: np.ndarray, least: float) -> Iterator[tuple[int, float, int, int]]:
        """Item, score from 0 to 1, and first and last word of its best copy in the text."""
        near: dict[int, set[int]] = {}
        for owners, begins in self.candidates(words, least):
            for owner, begin in zip(owners.tolist(), begins.tolist(), strict=True):
                near.setdefault(owner, set()).add(begin)
        for owner, begins in near.items():
            item, own = self.items[owner]
            best = (0.0, 0, 0)
            for low, high in _merged([_window(begin, len(own), least) for begin in sorted(begins)]):
                part = words[max(0, low) : high]
                score, end = align(part, own)
                if score / (2 * len(own)) > best[0]:
                    _, length = align(part[:end][::-1], own[::-1])
                    best = score / (2 * len(own)), max(0, low) + end - length, max(0, low) + end - 1
            if best[0] >= least:
                yield item, *best


def _merged(windows: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Sorted windows, those that overlap as one."""
    low, high = windows[0]
    for start, stop in windows[1:]:
        if start > high:
            yield low, high
            low = start
        high = stop
    yield low, high


def leaked_items(documents: DataFrame, benchmark: DataFrame, least: float = 0.45) -> DataFrame:
    """``doc_id, item_id, score, first_word, last_word`` for every text that holds a copy of an item.

    ``least`` is the share of the best possible alignment score from which a passage counts as a copy.
    """
    items = benchmark.filter(F.length("text") > 0).select("item_id", "text").distinct()
    sums = items.agg(F.sum(F.octet_length("text"))).first()
    blocks, texts = (sums[0] or 0) // BLOCK + 1, documents.count()
    parts = [_leaks_of(documents, items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k), least, texts) for k in range(blocks)]
    return reduce(DataFrame.unionAll, parts)


def _leaks_of(documents: DataFrame, benchmark: DataFrame, least: float, texts: int) -> DataFrame:
    seeds = Seeds(sorted(((r.item_id, r.text) for r in benchmark.collect()), key=lambda r: (r[0] is None, r)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(seeds.hashes), np.int64)
        for batch in batches:
            for text in batch["text"]:
                _, found = seeds.find(word_hashes(text.as_py(), WORDS))
                held[np.unique(found)] += 1
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], ["seed", "texts"])

    counts = documents.select("text").mapInArrow(count, "seed long, texts long").groupBy("seed").agg(F.sum("texts").alias("texts"))
    seeds.keep_rare({r.seed: r.texts for r in counts.collect()}, texts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "item_id", "score", "first_word", "last_word"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = [(doc.as_py(), *leak) for doc, text in zip(batch["doc_id"], batch["text"], strict=True) for leak in seeds.leaks(word_hashes(text.as_py(), WORDS), least)]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return documents.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, score double, first_word long, last_word long")
