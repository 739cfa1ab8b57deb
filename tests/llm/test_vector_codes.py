"""Vector codes against a plain search in Python's own integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from actuaria.llm import vector_codes


def plain_codes(rows, entries, rounds):
    """By id: the code and its error; and the final codebooks."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = max((len(v) for _, v in kept), default=0)
    part = -(-width // 4)
    kept = [(i, [(v + [0] * (4 * part - len(v)))[p * part:(p + 1) * part] for p in range(4)]) for i, v in kept]
    books = [[v[p] for _, v in kept[:entries]] for p in range(4)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v, book: min((distance(v, e), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p in range(4):
            members = {}
            for _, v in kept:
                members.setdefault(near(v[p], books[p])[1], []).append(v[p])
            for i, group in members.items():
                books[p][i] = [sum(column) // len(group) for column in zip(*group)]
    found = {i: [near(v[p], books[p]) for p in range(4)] for i, v in kept}
    return {i: (bytes(e for _, e in pairs).hex(), sum(d for d, _ in pairs)) for i, pairs in found.items()}, books


def rows_of(width, count, size=1.0):
    random.seed(width)
    rows = [(i, [random.gauss(0, size) for _ in range(width)]) for i in range(count)]
    copies = [(1000 + i, rows[3][1]) for i in range(count)]
    odd = [(5000, None), (5001, [None] * width), (5002, [math.nan] * width), (5003, [-math.inf] * width), (5004, [0.0] * width)]
    return rows + copies + odd


@pytest.mark.parametrize("rows", [rows_of(16, 60), rows_of(12, 40), rows_of(8, 30, 1e6), rows_of(6, 20), [*rows_of(8, 20), (7000, [1.0, 2.0, 3.0])]])
def test_codes_equal_a_plain_search(spark, rows):
    table = spark.createDataFrame([(i, v, "own") for i, v in rows], "vec_id long, embedding array<double>, code string").repartition(3)
    found, books = vector_codes.encode(table, entries=10, rounds=3)
    expected, plain_books = plain_codes(rows, 10, 3)
    assert {r.row.vec_id: (r.code.hex(), r.error) for r in found.collect()} == expected
    assert books.tolist() == plain_books


def test_transform_multiplies_distances(monkeypatch):
    rng = np.random.default_rng(1)
    vectors, entries = rng.integers(-900, 900, (50, 13)), rng.integers(-900, 900, (20, 13))
    entries[7] = entries[4]  # a tie goes to the lower entry
    squares = ((vectors[:, None] - entries[None]) ** 2).sum(2)
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 7)
    found, distance = vector_codes.nearest(vector_codes.transformed(vectors), vector_codes.transformed(entries))
    assert found.tolist() == squares.argmin(1).tolist() and distance.tolist() == squares.min(1).tolist()


def test_embedding_report(spark, scratch_dir):
    rows = rows_of(8, 30)
    label = lambda i: None if i % 3 == 0 else i % 2
    spark.createDataFrame([(i, v, label(i)) for i, v in rows], "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    expected, books = plain_codes([(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows], 256, 4)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = vector_codes.embedding_codes(spark, scratch_dir).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and {r.codebooks_sha256 for r in found} == {digest}
    assert all(r.label_error == sum(e for i, (_, e) in expected.items() if label(i) == label(r.vec_id)) for r in found)


def test_no_vectors(spark):
    found, books = vector_codes.encode(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert found.count() == 0 and books.size == 0
