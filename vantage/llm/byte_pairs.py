"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each task.

A text is split into pieces (words with their leading space, numbers, runs of
symbols or white space). Every piece that a task has not met before becomes rows
of token and position. A recursive query joins neighbouring tokens to the merge
table and contracts the pairs of lowest rank in each piece, from left to right,
until no pair is left. (One step may take all of them, as every token of a trained
vocabulary is what its own bytes merge into.) Decoding joins ids to their bytes and aggregates them in order.

Null texts are empty and have no tokens.
"""

from __future__ import annotations

import base64
import contextlib
import hashlib
import unicodedata
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vantage.llm.hashing import PerProcess, Substrings, ranges, release_memory

#: Bytes that remembered pieces may take, and bytes of text encoded at a time.
REMEMBERED = 64 << 20
BLOCK = 1 << 19
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_LETTER, _NUMBER, _SPACE, _OTHER = range(4)

#: A step gives every token its number in the piece, picks every second pair in each run of the least ones, and joins those.
_CONTRACT = """
WITH RECURSIVE step AS (
  SELECT piece, place, token, following, false AS done FROM start
  UNION ALL
  SELECT piece, place, becomes, CASE WHEN here THEN second_next ELSE next END, least IS NULL
  FROM (SELECT piece, place, becomes, here, least, lag(here, 1, false) OVER near AS gone,
               lead(becomes) OVER near AS next, lead(becomes, 2) OVER near AS second_next
        FROM (SELECT piece, place, least, here, CASE WHEN here THEN merged ELSE token END AS becomes
              FROM (SELECT *, coalesce(merged = least, false)
                              AND (number - max(CASE WHEN merged = least THEN 0 ELSE number END) OVER near) % 2 = 1 AS here
                    FROM (SELECT piece, place, token, merged, min(merged) OVER (PARTITION BY piece) AS least, row_number() OVER near AS number
                          FROM step LEFT JOIN merges ON token = first AND following = second
                          WHERE NOT done
                          WINDOW near AS (PARTITION BY piece ORDER BY place))
                    WINDOW near AS (PARTITION BY piece ORDER BY place)))
        WINDOW near AS (PARTITION BY piece ORDER BY place))
  WHERE NOT gone)
SELECT piece, place, token FROM step WHERE done
"""
_DECODE = "SELECT text, string_agg(letters, '') AS letters FROM (FROM ids ORDER BY text, place) GROUP BY text"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file on the driver."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _character_kinds() -> np.ndarray:
    initials = np.array([ord(unicodedata.category(chr(c))[0]) for c in range(0x110000)], np.uint8)
    kinds = np.full(0x110000, _OTHER, np.uint8)
    kinds[initials == ord("L")] = _LETTER
    kinds[initials == ord("N")] = _NUMBER
    kinds[_WHITE] = _SPACE
    return kinds


_kinds = PerProcess(_character_kinds)


def piece_starts(text: str) -> np.ndarray:
    """Characters at which the pieces of a text begin.

    A piece is a run of letters, of numbers or of symbols with one space before
    it, or white space up to that space. The endings 's 't 're 've 'm 'll 'd stand alone.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.empty(0, np.int64)
    kinds, size = _kinds()[codes], len(codes)
    starts = np.concatenate(([0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1))
    ends = np.append(starts[1:], size)
    begins = np.zeros(size + 3, bool)
    begins[starts] = True
    white = ends[(kinds[starts] == _SPACE) & (ends < size)]
    begins[white] = codes[white - 1] != 32
    begins[white - 1] = True
    quotes = starts[(codes[starts] == ord("'")) & (ends == starts + 1)]
    quotes = quotes[begins[quotes]]
    padded = np.append(codes, [0, 0, 0])
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = (one[:, None] == [ord(c) for c in "stmd"]).any(axis=1)
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    begins[quotes[short | long] + 1] = False
    begins[quotes[short] + 2] = True
    begins[quotes[long] + 3] = True
    return np.flatnonzero(begins[:size])


class Codec:
    """Encodes and decodes the texts of one task with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        merges = pa.table([pa.array(c, pa.int32()) for c in zip(*pairs, strict=True)] if pairs else [pa.array([], pa.int32())] * 3, ["first", "second", "merged"])
        letters = [""] * (max(ranks.values(), default=0) + 1)
        for token, rank in ranks.items():
            letters[rank] = token.decode("latin-1")
        self.letters = pa.array(letters)
        self.duck = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.duck.register("given", merges).execute("CREATE TABLE merges AS SELECT * FROM given")
        self.bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        self._forget()

    def _forget(self) -> None:
        self.known, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)
        self.letters_of, self.lengths = np.empty(0, np.uint8), np.empty(0, np.int64)

    def _learn(self, pieces: list[bytes]) -> np.ndarray:
        """Encode new pieces and remember them; returns their numbers."""
        tokens, sizes = self._contract(pieces)
        numbers = len(self.sizes) + np.arange(len(pieces))
        self.ids, self.sizes = np.concatenate([self.ids, tokens]), np.concatenate([self.sizes, sizes])
        self.letters_of = np.concatenate([self.letters_of, np.frombuffer(b"".join(pieces), np.uint8)])
        self.lengths = np.concatenate([self.lengths, [len(p) for p in pieces]]).astype(np.int64)
        return numbers

    def _differ(self, flat: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Which pieces of the text ``flat`` are not, byte by byte, the remembered ones that share their hashes."""
        begins = (np.cumsum(self.lengths) - self.lengths)[numbers]
        at = np.minimum(ranges(begins, lengths), len(self.letters_of) - 1)
        same = np.logical_and.reduceat(self.letters_of[at] == flat, np.cumsum(lengths) - lengths)
        return np.flatnonzero(~same | (self.lengths[numbers] != lengths))

    def _contract(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the pieces, one after the other, and how many each has."""
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int64)
        rest = np.flatnonzero(whole < 0)
        sizes = np.ones(len(pieces), np.int64)
        if not len(rest):
            return whole.astype(np.int32), sizes
        lengths = np.array([len(pieces[i]) for i in rest])
        token = self.bytes[np.frombuffer(b"".join(pieces[i] for i in rest), np.uint8)]
        ends = np.cumsum(lengths)
        following = np.append(token[1:], -1)
        following[ends - 1] = -1
        place = np.arange(len(token)) - np.repeat(ends - lengths, lengths)
        start = pa.table({k: pa.array(v, pa.int32()) for k, v in (("piece", np.repeat(rest, lengths)), ("place", place), ("token", token), ("following", following))})
        done = self.duck.register("start", start).execute(_CONTRACT).fetchnumpy()
        owner = np.concatenate((np.flatnonzero(whole >= 0), done["piece"]))
        order = np.concatenate((np.zeros((whole >= 0).sum(), np.int64), done["place"])) + (owner.astype(np.int64) << 32)
        tokens = np.concatenate((whole[whole >= 0], done["token"]))[np.argsort(order)]
        return tokens.astype(np.int32), np.bincount(owner, minlength=len(pieces))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if sum(x.nbytes for x in (self.known, self.numbers, self.ids, self.sizes, self.letters_of, self.lengths)) > REMEMBERED:
            self._forget()
        datas, hashes, bounds = [], [], []
        for text in texts:
            data = text.encode("utf-8", "replace")
            raw = np.frombuffer(data, np.uint8)
            starts = piece_starts(text if data.isascii() else data.decode())
            if not data.isascii():
                starts = np.flatnonzero((raw & 0xC0) != 0x80)[starts]
            datas.append(data)
            bounds.append(np.append(starts, len(data)))
            hashes.append(Substrings(raw).between(starts, bounds[-1][1:]) if len(starts) else np.empty(0, np.uint64))
        counts = np.array([len(h) for h in hashes], np.int64)
        if not counts.sum():
            return [np.empty(0, np.int32)] * len(texts)
        flat, lengths = b"".join(datas), np.concatenate([np.diff(b) for b in bounds if len(b) > 1])
        begins = np.cumsum(lengths) - lengths

        def pieces(which: np.ndarray) -> list[bytes]:
            return [flat[a : a + n] for a, n in zip(begins[which].tolist(), lengths[which].tolist(), strict=True)]

        used, first, index = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, used)
        found = np.append(self.numbers, -1)[at]
        found[np.append(self.known, np.uint64(0))[at] != used] = -1
        if len(new := np.flatnonzero(found < 0)):
            found[new] = self._learn(pieces(first[new]))
            self.known, self.numbers = np.insert(self.known, at[new], used[new]), np.insert(self.numbers, at[new], found[new])
        piece = found[index]
        if len(wrong := self._differ(np.frombuffer(flat, np.uint8), lengths, piece)):
            piece[wrong] = self._learn(pieces(wrong))
        size = self.sizes[piece]
        ends = np.append(0, np.cumsum(size))[np.cumsum(counts)]
        return np.split(self.ids[ranges((np.cumsum(self.sizes) - self.sizes)[piece], size)], ends[:-1])

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        out = [b""] * len(ids)
        flat = np.concatenate([*ids, np.empty(0, np.int32)])
        rows = pa.table({"text": np.repeat(np.arange(len(ids), dtype=np.int32), [len(x) for x in ids]), "place": np.arange(len(flat), dtype=np.int32), "letters": pa.DictionaryArray.from_arrays(flat, self.letters)})
        for text, letters in self.duck.register("ids", rows).execute(_DECODE).fetchall():
            out[text] = letters.encode("latin-1")
        return out


@contextlib.contextmanager
def _codec(ranks: tuple[tuple[bytes, int], ...]) -> Iterator[Codec]:
    """The codec of one task, whose memory goes with it."""
    codec = Codec(dict(ranks))
    try:
        yield codec
    finally:
        codec.duck.close()
        codec._forget()
        release_memory()


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    waiting, size = [], 0
    for text in texts:
        waiting.append(text.as_py() or "")
        size += len(waiting[-1])
        if size > BLOCK:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


def _lists(found: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.empty(0, np.int32)]), pa.int32()))


def token_ids(text: Column, ranks: dict[bytes, int]) -> Column:
    """The token ids of a text, as ``array<int>``."""
    vocabulary = tuple(ranks.items())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _codec(vocabulary) as codec:
            for texts in batches:
                yield _lists([ids for block in _blocks(texts) for ids in codec.encode(block)])

    return encode(text)


def verified_ids(text: Column, ranks: dict[bytes, int]) -> Column:
    """The token ids of a text, and whether they decode to exactly its bytes (``ids, exact``)."""
    vocabulary = tuple(ranks.items())

    @F.arrow_udf("ids array<int>, exact boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _codec(vocabulary) as codec:
            for texts in batches:
                ids, exact = [], []
                for block in _blocks(texts):
                    found = codec.encode(block)
                    ids += found
                    exact += [data == text.encode() for data, text in zip(codec.decode(found), block, strict=True)]
                yield pa.StructArray.from_arrays([_lists(ids), pa.array(exact, pa.bool_())], ["ids", "exact"])

    return encode(text)


def round_trip(text: Column, ranks: dict[bytes, int]) -> Column:
    """Encode and decode again: ``n_tokens`` and the SHA-256 of the ids (32-bit little-endian) and of the decoded bytes."""
    vocabulary = tuple(ranks.items())

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _codec(vocabulary) as codec:
            for texts in batches:
                counts, ids, decoded = [], [], []
                for block in _blocks(texts):
                    found = codec.encode(block)
                    counts += map(len, found)
                    ids += [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in found]
                    decoded += [hashlib.sha256(x).hexdigest() for x in codec.decode(found)]
                yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
