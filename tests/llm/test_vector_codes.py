"""Vector codes against a full scan of all entries in every round."""

from __future__ import annotations

import numpy as np

from tabeval.llm import vector_codes


def full_scan(whole, parts, entries, rounds):
    """Codes, errors and codebooks of sorted whole-number vectors, each part compared with every entry."""
    x = whole.reshape(len(whole), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for done in range(rounds + 1):
        far = ((x[:, :, None] - books[None]) ** 2).sum(3)
        codes = far.argmin(2)
        if done < rounds:
            for part in range(parts):
                for entry in set(codes[:, part].tolist()):
                    of = x[codes[:, part] == entry, part]
                    books[part, entry] = of.sum(0) // len(of)
    return codes, far.min(2).sum(1), books


def test_codes_equal_a_full_scan(spark):
    rng = np.random.default_rng(3)
    # Few different values, so that many distances tie.
    vectors = rng.integers(-3, 4, (400, 12)) / 2
    rows = [(int(i), v.tolist(), int(i) % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, "x"), (-2, [1.0, None], 1, "x"), (-3, [float("nan")] * 12, 1, "x"), (-4, [float("-inf")] * 12, None, "x")]
    df = spark.createDataFrame(rows + odd, "id long, v array<double>, kind int, code string").repartition(5)
    found, books = vector_codes.encode(df, "id", "v", "kind", scale=2, parts=4, entries=16, rounds=3)
    codes, errors, want = full_scan(np.floor(vectors * 2).astype(int), 4, 16, 3)
    got = {r["id"]: (list(r["code"]), r["error"]) for r in found.collect()}
    assert got == {i: (c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist()))}
    assert (books == want).all()


def test_uneven_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0], 0), (2, [1.0], 0), (2, [], 0), (3, [1e300], 0)], "id int, v array<double>, kind int")
    found, books = vector_codes.encode(df, "id", "v", "kind", scale=1, parts=2, entries=64, rounds=2)
    assert {r["error"] for r in found.collect()} == {0} and books.shape == (2, 4, 2)
    found, books = vector_codes.encode(df.limit(0), "id", "v", "kind", scale=1, parts=2, entries=64, rounds=2)
    assert found.count() == 0 and books.size == 0
