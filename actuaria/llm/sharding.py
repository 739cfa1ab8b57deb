"""Stable placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size: a
start and a step, both hashed from the shard's name. The shards take turns, each claiming
its first free slot, so they end with equally many slots (give or take one). A row goes to
the shard that owns slot ``hash(key) mod size``. Adding or removing one shard moves about
that shard's part of the rows and few others.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
SHARDS = 256


def shard_names(count: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(count)]


def fill_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the index of the shard that owns it. ``size`` must be prime."""
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be prime, not {size}")
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("name between one and as many different shards as there are slots")
    wish = [xxhash.xxh64_intdigest(name, 1) % size for name in shards]
    step = [1 + xxhash.xxh64_intdigest(name, 2) % (size - 1) for name in shards]
    owner, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while owner[wish[shard]] >= 0:
                wish[shard] = (wish[shard] + step[shard]) % size
            owner[wish[shard]] = shard
            free -= 1
            if not free:
                return owner


def row_hash(df: DataFrame, key: str, apart: Sequence[str] = ()) -> Column:
    """A hash of the key. Rows without one are told apart by their other columns but ``apart``, so they don't pile up on one value."""
    others = [F.col(f"`{c}`") for c, kind in df.dtypes if c not in (key, *apart) and "map<" not in kind and "variant" not in kind]
    return F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(F.lit(0), *others))


def assign_shards(df: DataFrame, shards: Sequence[str], key: str = "doc_id", size: int = TABLE_SIZE,
                  apart: Sequence[str] = ()) -> DataFrame:
    """All rows and columns of ``df`` with ``slot`` (int) and ``shard`` (the shard's name).

    Rows with equal keys share a shard. Rows with a null key are placed by the rest of the
    row without the columns ``apart``, so equal ones stay together. Columns already named ``slot`` or ``shard`` are
    replaced. The lookup table has ``size`` rows whatever the data, so it is broadcast, and
    placing a row is one probe of a hash table without a shuffle.
    """
    owners = [(slot, shards[shard]) for slot, shard in enumerate(fill_slots(shards, size))]
    table = df.sparkSession.createDataFrame(owners, "slot int, shard string")
    rows = df.drop("slot", "shard")
    placed = rows.withColumn("slot", F.pmod(row_hash(rows, key, apart), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*[F.col(f"`{c}`") for c in placed.columns], "shard")


def write_shards(placed: DataFrame, folder: str, files_per_shard: int = 1) -> None:
    """Write each shard to its own subfolder of ``folder``, dealing its rows over ``files_per_shard`` tasks."""
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c, kind in placed.dtypes if "map<" not in kind]), F.lit(files_per_shard))
    placed.repartition(F.col("shard"), part).write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of 256 shards each document goes to: doc_id, slot, shard."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id")
    return assign_shards(documents, shard_names(SHARDS))
