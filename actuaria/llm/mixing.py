"""Mixing of sources to target weights by proportionate fair scheduling.

Each source's texts are dealt into blocks of equal size. The i-th block of a source that
should get the share w may go out from slot (i-1)/w and must by slot i/w. Of the blocks that
may go, the one with the earliest deadline takes the slot. At any point of the result, every
source is then less than one block away from its share.

The schedule repeats after a fixed number of slots. One round is computed and looked up, so
no step of the work depends on the number of texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actuaria.llm.sharding import row_hash

ROUND_SLOTS = 10_000
BLOCK_CHARS = 100_000
#: A source's share of the mix is its share of the characters to this power: small sources gain.
FLATTEN = 0.7
LANES = 4_096


def slots_of_round(weights: Mapping[str, float], slots: int = ROUND_SLOTS) -> dict[str, int]:
    """Whole slots of one round for each source, one at least, by largest remainder."""
    slots = max(slots, 4 * len(weights))
    total = sum(weights.values())
    exact = {name: w / total * (slots - len(weights)) for name, w in weights.items()}
    given = {name: 1 + int(x) for name, x in exact.items()}
    rest = sorted(exact, key=lambda name: (int(exact[name]) - exact[name], name))
    for name in rest[:slots - sum(given.values())]:
        given[name] += 1
    return given


def fair_round(shares: Mapping[str, int]) -> list[str]:
    """The source of each slot of one round, ``sum(shares)`` slots long."""
    slots = sum(shares.values())
    releases = sorted(((i * slots) // n, -(-(i + 1) * slots // n), name) for name, n in shares.items() for i in range(n))
    ready: list[tuple[int, str]] = []
    order, at = [], 0
    for slot in range(slots):
        while at < slots and releases[at][0] <= slot:
            heapq.heappush(ready, releases[at][1:])
            at += 1
        order.append(heapq.heappop(ready)[1])
    return order


def source_label(source: str) -> Column:
    """The source as a key that is never null; an unnamed source is one of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def mix_sources(documents: DataFrame, weights: Mapping[str | None, float] | None = None, source: str = "source", key: str = "doc_id",
                size: Column | None = None, block_chars: int = BLOCK_CHARS, slots: int = ROUND_SLOTS) -> DataFrame:
    """All rows and columns of ``documents`` in mixed order, with block and slot (long).

    ``weights`` gives the target share by source (``None`` for rows without one); a source it
    leaves out gets one slot a round. Without it shares follow the sources' sizes, flattened.
    Blocks hold ``block_chars`` characters; a text belongs to the block it starts in. ``size``
    measures a row, by default the length of its text; null is 0. No row is
    dropped or repeated: when a source runs out, its slots stay empty and the others go on in
    proportion. Rows with a null key draw their place from the rest of the row. Columns already named
    ``block`` or ``slot`` are replaced.
    """
    rows = documents.drop("block", "slot")
    draw = row_hash(rows, key)
    lane = F.pmod(draw, F.lit(LANES))  # splits a large source over many tasks
    label = source_label(source)
    chars = F.coalesce(F.length("text") if size is None else size, F.lit(0)).cast("long")
    lanes = rows.groupBy(label.alias("label"), lane.alias("lane")).agg(F.sum(chars).alias("chars"))
    sizes = {row["label"]: row["chars"] for row in lanes.groupBy("label").agg(F.sum("chars").alias("chars")).collect()}
    if weights is None:
        targets = {name: max(size, 1) ** FLATTEN for name, size in sizes.items()}
    else:
        targets = {name: weights.get(name[1:] if name else None, 0) for name in sizes}
    shares = slots_of_round(targets, slots) if any(targets.values()) else dict.fromkeys(targets, 1)
    turns, seen = [], dict.fromkeys(shares, 0)
    for slot, name in enumerate(fair_round(shares)):
        turns.append((name, seen[name], slot))
        seen[name] += 1
    spark = documents.sparkSession
    turn_table = F.broadcast(spark.createDataFrame(turns, "turn_label string, turn long, turn_slot long"))
    share_table = F.broadcast(spark.createDataFrame(list(shares.items()), "share_label string, share long"))

    before_lane = F.sum("chars").over(Window.partitionBy("label").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1))
    starts = lanes.select("label", "lane", F.coalesce(before_lane, F.lit(0)).alias("lane_start"))
    packed = rows.select(F.struct("*").alias("row"), label.alias("own_label"), lane.alias("own_lane"), F.xxhash64(draw).alias("draw"), chars.alias("own_chars"))
    earlier = Window.partitionBy("own_label", "own_lane").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    at = packed.withColumn("before", F.coalesce(F.sum("own_chars").over(earlier), F.lit(0))) \
        .join(starts, (F.col("own_label") == F.col("label")) & (F.col("own_lane") == F.col("lane"))) \
        .join(share_table, F.col("own_label") == F.col("share_label")) \
        .withColumn("start", F.col("lane_start") + F.col("before")) \
        .withColumn("block", F.floor(F.col("start") / block_chars))
    return at.join(turn_table, (F.col("own_label") == F.col("turn_label")) & (F.pmod("block", "share") == F.col("turn"))) \
        .withColumn("slot", F.floor(F.col("block") / F.col("share")) * sum(shares.values()) + F.col("turn_slot")) \
        .orderBy("slot", "start", "draw").select("row.*", "block", "slot")


def document_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' ids in mixed order, with source, block and slot."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", F.length("text").alias("chars"))
    return mix_sources(documents, size=F.col("chars")).drop("chars")
