"""Vector codes against plain k-means on small vectors made up for the test."""

import hashlib

import numpy as np
import pytest

from vantage.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, rounds=2):
    """Codes, errors and codebooks of ``(vec_id, vector)`` rows by comparing every part with every entry."""
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    parts = np.floor(np.array([rows[i][1] for i in order], np.float32).astype(float) * 256).astype(np.int64).reshape(len(rows), 16, -1)
    books = parts[:64].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((parts[:, k, None] - books[k]) ** 2).sum(2).argmin(1) for k in range(16)], 1)

    for _ in range(rounds):
        chosen = nearest()
        for k in range(16):
            for entry in set(chosen[:, k]):
                books[k, entry] = parts[chosen[:, k] == entry, k].sum(0) // (chosen[:, k] == entry).sum()
    chosen = nearest()
    errors = sum(((parts[:, k] - books[k][chosen[:, k]]) ** 2).sum(1) for k in range(16))
    return {rows[i][0]: ("".join(f"{c:02x}" for c in chosen[at]), int(errors[at])) for at, i in enumerate(order)}, books


@pytest.mark.parametrize(("points", "entries", "size"), [(1, 1, 4), (40, 3, 2), (700, 64, 4), (900, 61, 3), (3_000, 64, 1)])
def test_trees_assign_like_plain_comparison(points, entries, size):
    rng = np.random.default_rng(points)
    parts, book = (np.floor(rng.normal(0, 20, (n, size))).astype(np.int64) for n in (points, entries))
    parts = parts[vector_codes.tree_order(parts, vector_codes.LEAF)]
    start, end, entry = vector_codes.assign(parts, book)
    found = np.full(points, -1)
    for low, high, chosen in zip(start, end, entry, strict=True):
        found[low:high] = chosen
    assert (found == ((parts[:, None] - book) ** 2).sum(2).argmin(1)).all()


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(5)
    rows = [(i * 3, rng.normal(0, 0.2, 32).astype(np.float32).tolist(), [None, 1, 2][i % 3], "x") for i in range(300)]
    rows[7] = (21, rows[8][1], 1, "x")
    odd = [(1, None, 1, "x"), (2, [None] * 32, 1, "x"), (4, [float("nan")] * 32, 1, "x"), (5, [0.1] * 16, None, "x")]
    codes, books = vector_codes.vector_codes(spark, spark.createDataFrame(rows + odd, SCHEMA).repartition(3))
    want, want_books = plain_codes([r[:2] for r in rows])
    found = {r.vec_id: r for r in vector_codes.with_label_error(codes).collect()}
    assert {k: (r.code, r.error) for k, r in found.items() if k != 5} == want and found[5].code is None
    for label in (None, 1, 2):
        total = sum(want[r[0]][1] for r in rows if r[2] == label)
        assert {r.label_error for r in found.values() if r.label == label} == {total}
    assert vector_codes.codebooks_digest(books) == hashlib.sha256(",".join(map(str, want_books.ravel())).encode()).hexdigest()


def test_no_vectors_and_vectors_that_do_not_fit(spark):
    codes, books = vector_codes.vector_codes(spark, spark.createDataFrame([], SCHEMA))
    assert vector_codes.with_label_error(codes).count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.vector_codes(spark, spark.createDataFrame([(1, [0.5] * 5, 1, "x")], SCHEMA))
