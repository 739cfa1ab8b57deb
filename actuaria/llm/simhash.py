"""SimHash near-duplicates: fingerprints that differ in a few bits, found through shared blocks.

A fingerprint of 64 bits is split into blocks. Two fingerprints that differ in at most d bits
differ in at most d blocks, so they agree on all the others. Every choice of blocks to agree
on is one key, and only fingerprints with an equal key are compared. Equal fingerprints are
merged first, and a bucket yields a tree of links instead of all its pairs, so large groups
of copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.llm.components import connected_components
from actuaria.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
#: With d = 4 and 7 blocks: 35 keys of 27 or 28 bits. More blocks make longer keys, for corpora of billions of texts.
BLOCKS = 7
#: Members of a bucket that are compared in one task; a larger bucket is split into pairs of parts.
PART_ROWS = 20_000
SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles.

    A-Z are lower-cased, words are what ASCII white space separates, and repeated shingles count
    each time. Fewer words than a shingle has are hashed as one; a text without words has 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, SLICE):  # bounds the memory that a very long text takes
        part = words[start:start + SLICE + size - 1]
        joined = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        begins = np.concatenate([[0], ends[:-1] + 1])
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(begins[:len(part) - size + 1].tolist(), ends[size - 1:].tolist())]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def block_keys(bits: Column, max_bits: int, blocks: int) -> Column:
    """Array of keys, one for each choice of ``blocks - max_bits`` blocks; its bits outside the choice are zero."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(blocks), blocks - max_bits)]
    return F.array(*[bits.bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks])


def links(fingerprints: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Edges that connect what can be reached over steps of at most ``max_bits`` differing bits.

    Breadth first: each member is compared with those not reached yet, and reached ones leave the
    rest. A dense group is therefore done after a few comparisons of whole arrays.
    """
    a, b = [], []
    rest = np.arange(len(nodes))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            member = queue.pop()
            near = np.bitwise_count(fingerprints[rest] ^ fingerprints[member]) <= max_bits
            reached, rest = rest[near], rest[~near]
            a += [nodes[member]] * len(reached)
            b += nodes[reached].tolist()
            queue += reached.tolist()
    return a, b


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS, part_rows: int = PART_ROWS) -> DataFrame:
    """Edges (a, b) that connect all ``nodes`` (bits, node; bits are unique) within ``max_bits`` of each other."""
    keyed = nodes.select("bits", "node", F.posexplode(block_keys(F.col("bits"), max_bits, blocks)).alias("choice", "key"))
    shared = keyed.groupBy("choice", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / part_rows).cast("int")
    own = F.pmod(F.xxhash64("bits", F.lit(1)), parts).cast("int")
    met = keyed.join(shared, ["choice", "key"]).withColumn("parts", parts).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select("bits", "node", "choice", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    bucket = ["choice", "key", "low", "high"]

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None  # the last bucket may go on in the next batch
        for batch in batches:
            if batch.empty:
                continue
            batch = batch if carried is None else pd.concat([carried, batch], ignore_index=True)
            starts = np.flatnonzero((batch[bucket] != batch[bucket].shift()).any(axis=1).to_numpy())
            carried = batch.iloc[starts[-1]:]
            yield edges_of(batch, starts)
        if carried is not None:
            yield edges_of(carried, np.array([0, len(carried)]))

    def edges_of(batch: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        bits, node = batch.bits.to_numpy(np.int64).view(np.uint64), batch.node.to_numpy(np.int64)
        a, b = [], []
        size = np.diff(starts)
        pairs = starts[:-1][size == 2]  # most buckets
        near = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= max_bits]
        for start, end in zip(starts[:-1][size > 2], starts[1:][size > 2]):
            more = links(bits[start:end], node[start:end], max_bits)
            a += more[0]
            b += more[1]
        return pd.DataFrame({"a": np.concatenate([node[near], np.array(a, np.int64)]),
                             "b": np.concatenate([node[near + 1], np.array(b, np.int64)])})

    return met.repartition(*bucket).sortWithinPartitions(*bucket).mapInPandas(linked, "a long, b long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, blocks: int = BLOCKS, others: Sequence[Column] = ()) -> DataFrame:
    """One row for each row of ``documents``: the integer key, fingerprint (long), component_id, component and ``others``.

    ``component_id`` is the smallest key that can be reached over fingerprints at most ``max_bits``
    apart, ``component`` the smallest fingerprint. Texts link by fingerprint alone, so two texts
    under one key stay apart. Null and empty texts share fingerprint 0 and link like any other. Rows
    with a null key get a component but never name one; the id of a component of such rows alone is null.
    """
    marked = cut_lineage(documents.select(F.col(key).cast("long").alias("id"), fingerprint_column(F.col(text), shingle_words).alias("bits"),
                                          F.struct(F.lit(0), *others).alias("others")))
    nodes = cut_lineage(marked.groupBy("bits").agg(F.min("id").alias("least")))
    groups = connected_components(near_links(nodes.select("bits", F.col("bits").alias("node")), max_bits, blocks))
    placed = cut_lineage(nodes.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits")))
    components = cut_lineage(placed.join(placed.groupBy("component").agg(F.min("least").alias("component_id")), "component").drop("least"))
    return marked.join(components, "bits", "left").select(F.col("id").alias(key), F.col("bits").alias("fingerprint"), "component_id", "component",
                                                         *[F.col("others")[name].alias(name) for name in marked.schema["others"].dataType.names[1:]])


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One row of each group of near duplicates: one with the smallest doc_id. Rows with a null doc_id stay.

    Rows are told apart by doc_id and text, so different texts with one doc_id are judged each by
    its own group.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    same = ["doc_id", "text_hash"]
    found = cut_lineage(near_duplicates(documents, others=[text_hash]))
    first = found.where("doc_id = component_id").groupBy("component", *same).agg(F.count(F.lit(1)).alias("n"))
    several = first.groupBy("component").agg(F.min("text_hash").alias("kept"), F.sum("n").alias("rows")).where("rows > 1")
    several = cut_lineage(first.join(several, "component"))
    copies = found.where("doc_id > component_id").select(same).union(several.where("text_hash <> kept").select(same))
    rest = documents.select(F.struct("*").alias("row"), "doc_id", text_hash).join(copies, same, "left_anti")
    repeated = several.where("text_hash = kept and n > 1").select(same)
    if not repeated.isEmpty():
        rest = rest.join(repeated, same, "left_anti").unionByName(rest.join(repeated, same, "left_semi").dropDuplicates(same))
    return rest.select("row.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document: doc_id, fingerprint (16 hex digits), component_id."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
