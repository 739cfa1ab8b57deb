"""The threshold search against all products."""

import numpy as np
import pytest

from actuaria.llm import top_products as tp


def plain(ids, vectors, own, query, k):
    scores = vectors @ query
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != own][:k]
    return ids[order].tolist(), scores[order].tolist()


@pytest.mark.parametrize("seed", range(12))
def test_lists_find_the_best(seed):
    rng = np.random.default_rng(seed)
    n, dims = int(rng.integers(1, 400)), int(rng.integers(1, 20))
    ids, vectors = rng.permutation(n), np.floor(rng.normal(0, rng.choice([1, 50]), (n, dims)))
    lists = tp.SortedLists(ids, vectors)
    for own in range(-1, min(n, 12)):
        query = np.zeros(dims) if own == 3 else np.floor(rng.normal(0, 3, dims))
        found, scores = lists.best(query, own, 5)
        assert (found.tolist(), scores.tolist()) == plain(ids, vectors, own, query, 5)


def test_search_stops_early():
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.pareto(1, (20_000, 3)) * 100)
    lists = tp.SortedLists(np.arange(20_000), vectors)
    met = []
    lists.vectors = type("Counted", (), {"__getitem__": lambda self, rows: met.extend(rows) or vectors[rows]})()
    found, _ = lists.best(np.array([1.0, 2.0, 1.0]), -1, 5)
    assert found.tolist() == plain(np.arange(20_000), vectors, -1, np.array([1.0, 2.0, 1.0]), 5)[0] and len(met) < 4_000


@pytest.mark.parametrize("blocks", [(1000, 1000), (7, 3)])
def test_tables_in_blocks(spark, blocks):
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(0, 2, (60, 4)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[7], (100, [1.0, 2.0])], "id long, vector array<double>")
    found = tp.top_products(table, table.where("id % 10 = 0"), 5, *blocks).orderBy("query_id", "rank").collect()
    for own in range(0, 60, 10):
        ids, scores = plain(np.arange(60), vectors, own, vectors[own], 5)
        assert [(r["vec_id"], r["score"]) for r in found if r["query_id"] == own] == list(zip(ids, scores))
    assert len(found) == 30 and tp.top_products(table.limit(0), table.limit(0)).count() == 0


def test_odd_vectors_take_no_part(spark, scratch_dir):
    rows = [(0, [0.5, -0.001]), (50, [1.0, 1.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [0.1, 0.1])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = tp.nearest_embeddings(spark, scratch_dir).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 50, 128 * 256 - 256), (0, 2, 6, 128 * 25 - 25), (50, 1, 0, 127 * 256), (50, 2, 6, 50 * 256)]
