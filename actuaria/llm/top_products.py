"""Exact search for the highest inner products with Fagin's threshold algorithm.

For each dimension the vectors of a block are kept in a list sorted by that component. A
query walks all lists from its best end at once and scores every vector it meets. What has
not been met cannot score more than the query times the components reached, so the walk
stops when that bound falls below the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 5
#: Vectors and queries that one task holds at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096


class SortedLists:
    """One list of vectors for each dimension, in ascending order of that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        columns = np.ascontiguousarray(self.vectors.T)
        self.lists = np.argsort(columns, axis=1, kind="stable")
        self.values = np.take_along_axis(columns, self.lists, 1)

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but those with id ``own``; equal scores by id."""
        size, used = len(self.ids), np.flatnonzero(query)
        down = query[used] > 0
        scores = np.full(size, -np.inf)
        left = self.ids != own  # not met yet
        if not len(used):
            scores[left] = 0.0
        depth, step = 0, max(4, size // 512)
        while len(used) and depth < size and left.any():
            end = min(size, depth + step)
            met = np.zeros(size, bool)
            met[self.lists[used[down], size - end:size - depth]] = True
            met[self.lists[used[~down], depth:end]] = True
            new = np.flatnonzero(met & left)
            scores[new] = self.vectors[new] @ query
            left[new] = False
            depth, step = end, 2 * step
            reached = np.where(down, self.values[used, size - end], self.values[used, end - 1])
            if np.isfinite(scores).sum() >= k and np.partition(scores, -k)[-k] > reached @ query[used]:
                break
        found = np.flatnonzero(np.isfinite(scores))
        found = found[np.lexsort((self.ids[found], -scores[found]))[:k]]
        return self.ids[found], scores[found]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = K, block_vectors: int = BLOCK_VECTORS,
                 block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables have id and vector (array of whole numbers as doubles). Equal scores go to the
    smaller id. A query does not meet the row with its own id, and only vectors of its own length.
    Repeated rows count once. Blocks of vectors meet blocks of queries in one task each; a task
    returns ``k`` rows a query, which are merged afterwards.
    """
    vectors, queries = vectors.distinct(), queries.distinct()
    n_vectors, n_queries = vectors.count(), queries.count()
    v_blocks, q_blocks = -(-n_vectors // block_vectors) or 1, -(-n_queries // block_queries) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.select("id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            lists = SortedLists(left.id.to_numpy(), np.stack(left.vector))
            for own, query in zip(right.id, np.stack(right.vector)):
                ids, scores = lists.best(query, own, k)
                out.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    cell = ["length", "v", "q"]
    found = dealt(vectors, "v", v_blocks, "q", q_blocks).groupBy(*cell).cogroup(dealt(queries, "q", q_blocks, "v", v_blocks).groupBy(*cell)) \
        .applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others: query_id, rank, vec_id, score.

    Components become floor(256 x), which makes scores exact. Vectors that are null or hold a null
    or a component that is not finite take no part.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))) \
        .select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return top_products(vectors, vectors.where("id % 50 = 0"))
