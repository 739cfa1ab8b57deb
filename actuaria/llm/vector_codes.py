"""Short codes for vectors: each quarter of a vector is replaced by the number of a similar codebook entry.

All arithmetic is in whole numbers. Parts and entries are padded with zeros to a power of two and
go through a Walsh-Hadamard transform, which multiplies squared distances by that power. With rows
in order of their sign changes, the first few coefficients carry most of the distance between
smooth vectors. Differences are summed in that order, and an entry is dropped as soon as its sum
exceeds the full distance of another one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.session import cut_lineage

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Vectors compared at once: with 256 entries and 4 coefficients, 16 MB.
BLOCK_ROWS = 2048
#: Coefficients added before entries are dropped again.
STEP = 4
#: Larger components would overflow 64 bits in the squares; Python's own integers take over there.
SAFE = 1 << 20


def walsh(size: int) -> np.ndarray:
    """The Hadamard matrix of ``size`` (a power of two), rows by number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix) != 0).sum(1), kind="stable")]


def transformed(parts: np.ndarray) -> np.ndarray:
    """The coefficients of each row of ``parts``."""
    size = 1 << (parts.shape[1] - 1).bit_length() if parts.shape[1] else 1
    return parts @ walsh(size)[:, :parts.shape[1]].T.astype(parts.dtype)  # zeros of the padding add nothing


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the nearest entry (the lower one on ties) and its squared distance. Both are coefficients."""
    found, distance = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), vectors.dtype)
    size = vectors.shape[1]
    for start in range(0, len(vectors), BLOCK_ROWS):
        block = vectors[start:start + BLOCK_ROWS]
        sums = ((block[:, None, :STEP] - entries[None, :, :STEP]) ** 2).sum(2)
        most = ((block - entries[sums.argmin(1)]) ** 2).sum(1)
        row, entry = np.nonzero(sums <= most[:, None])
        sums = sums[row, entry]
        for at in range(STEP, size, STEP):
            sums = sums + ((block[row, at:at + STEP] - entries[entry, at:at + STEP]) ** 2).sum(1)
            near = sums <= most[row]
            row, entry, sums = row[near], entry[near], sums[near]
        first = np.flatnonzero(np.diff(row, prepend=-1))  # rows keep at least the entry that set the limit
        least = np.minimum.reduceat(sums, first)
        best = np.flatnonzero(sums == np.repeat(least, np.diff(np.append(first, len(row)))))
        best = best[np.flatnonzero(np.diff(row[best], prepend=-1))]
        found[start:start + len(block)], distance[start:start + len(block)] = entry[best], sums[best] // size
    return found, distance


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """(rows, PARTS, part width): components times ``SCALE``, rounded down; shorter vectors end in zeros."""
    numbers = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    exact = np.int64 if np.abs(numbers, out=np.zeros_like(numbers), where=True).max(initial=0) <= SAFE else object
    part = -(-width // PARTS)
    padded = np.zeros((len(vectors), PARTS * part), exact)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = numbers.astype(np.int64) if exact is np.int64 else np.array([int(x) for x in numbers], object)
    padded[np.arange(PARTS * part) < sizes[:, None]] = values
    return padded.reshape(len(vectors), PARTS, part)


def assign(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows, PARTS): entry numbers and squared distances."""
    kind = np.result_type(vectors, codebooks)
    pairs = [nearest(transformed(vectors[:, part].astype(kind)), transformed(codebooks[part].astype(kind))) for part in range(PARTS)]
    return np.stack([p[0] for p in pairs], 1), np.stack([p[1] for p in pairs], 1)


def refine(vectors: DataFrame, codebooks: np.ndarray, width: int) -> np.ndarray:
    """``codebooks`` with each entry replaced by the mean, rounded down, of the parts nearest to it."""
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        sums, counts = np.zeros(books.shape, object), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            parts = whole_numbers(batch.column("vector"), width)
            found, _ = assign(parts, books)
            for part in range(PARTS):
                order = np.argsort(found[:, part], kind="stable")
                used, first, n = np.unique(found[order, part], return_index=True, return_counts=True)
                sums[part, used] += np.add.reduceat(parts[order, part], first) if len(first) else 0
                counts[part, used] += n
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([
            pa.array(part * books.shape[1] + entry), pa.array(counts[part, entry]),
            pa.array([[str(x) for x in row] for row in sums[part, entry]], pa.list_(pa.string()))], ["entry", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(summed, "entry long, n long, sums array<string>")
    means = parts.select("entry", "n", F.posexplode(F.col("sums").cast("array<decimal(38,0)>")).alias("at", "sum")) \
        .groupBy("entry", "at").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
    refined = codebooks.reshape(-1, codebooks.shape[2]).copy()
    for row in means.collect():  # at most PARTS * ENTRIES * part width rows
        refined[row.entry, row.at] = int(row["sum"]) // row.n
    return refined.reshape(codebooks.shape)


def fit_codebooks(vectors: DataFrame, width: int, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """(PARTS, entries, part width), learned from all ``vectors`` (id, vector), starting with those of the smallest ids."""
    seeds = vectors.orderBy("id", "vector").limit(entries).select("vector").toArrow().column("vector").combine_chunks()
    codebooks = np.ascontiguousarray(whole_numbers(seeds, width).swapaxes(0, 1))
    for _ in range(rounds if codebooks.size else 0):
        codebooks = refine(vectors, codebooks, width)
    return codebooks


def finite(vector: Column) -> Column:
    """Whether ``vector`` and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def encode(table: DataFrame, key: str = "vec_id", vector: str = "embedding", entries: int = ENTRIES,
           rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(row, code, error) for each row with a finite vector, and the codebooks: (PARTS, entries, part width).

    ``row`` holds all columns of the table, ``code`` one byte for each part, and ``error`` the squared
    distance between the vector, in whole numbers, and what its code stands for. A vector whose
    length is no multiple of 4, or shorter than the longest, counts as ending in zeros. Rows may
    repeat. An empty table has empty codebooks.
    """
    kept = table.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(finite(F.col("vector")))
    width = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    codebooks = fit_codebooks(kept, width, entries, rounds)
    shared = table.sparkSession.sparkContext.broadcast(codebooks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, error = assign(whole_numbers(batch.column("vector"), width), shared.value)
            codes = pa.array([code.tobytes() for code in found.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), codes, pa.array(error.sum(1).tolist(), pa.int64())], ["row", "code", "error"])

    schema = kept.select("row", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return kept.select("row", "vector").mapInArrow(encoded, schema), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of each embedding and its error: vec_id, code (hex), error, label_error, codebooks_sha256.

    ``label_error`` is the error summed over all embeddings with the same label.
    """
    found, codebooks = encode(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = cut_lineage(found.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error"))
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label")), "left") \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
