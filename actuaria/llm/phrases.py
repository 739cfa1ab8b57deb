"""Phrases whose words stand together more often than their parts suggest, mined with stripes.

A stripe belongs to a prefix of up to three words and counts the words that follow it. Each task
counts the stripes of its texts, and stripes of one prefix are merged element by element. A merged
stripe gives the total of its prefix, all frequent phrases that extend it, and how much of the
prefix they account for.

Most runs of words are rare, and stripes leave them out. Which ones are frequent is found first, by
counting hashes of 40 bits: all runs of one and two words, then longer ones whose shorter parts are
frequent. Frequent runs are marked in a bit set of fixed size. Collisions of hashes cost some
needless counting in the stripes, never a phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.session import cut_lineage

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase goes if a longer one around it has at least this share of its occurrences, in percent.
SUBSUMED_PERCENT = 80
TOP = 2000
#: Bits that mark frequent phrases on the executors: 8 MB, whatever the size of the corpus.
SLOTS = 1 << 26
#: Stripes travel in so many buckets, which bounds what is merged at once.
BUCKETS = 1024
#: A stripe is spread over so many buckets by following word, so that no task merges all of a common prefix.
PARTS = 16
#: Words that are counted at once; the arrays take about 100 bytes a word.
CHUNK_WORDS = 1 << 20
SLICE = 1 << 22
#: A hash and its count share 64 bits; a chunk has fewer words than the count can hold.
COUNT_BITS = 24
STRIPES = "lang string, bucket int, stripes binary"

#: A-Z become a-z, tabs spaces, and all that ends a piece a full stop.
NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz .........")
BREAK = 0


class Codes(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def word_slices(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text in slices of a few MB; ``.`` stands between its pieces and after the last."""
    data, start = (text or b"").translate(NORMAL) + b" .", 0
    while start < len(data):
        end = data.find(b" ", start + SLICE)
        end = len(data) if end < 0 else end
        yield data[start:end].replace(b".", b" . ").split()
        start = end


class Chunk:
    """Words in a row, as numbers, with their languages. The last few only complete the runs before them."""

    def __init__(self, words: np.ndarray, langs: np.ndarray, codes: Codes):
        self.words, self.langs, self.names = words, langs, list(codes)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(word) for word in self.names), np.uint64, len(self.names))

    def runs(self, size: int) -> np.ndarray:
        """Where ``size`` words stand together in one piece."""
        start = np.arange(len(self.words) - MAX_WORDS + 1)
        for i in range(size):
            start = start[self.words[start + i] != BREAK]
        return start

    def run_hash(self, start: np.ndarray, size: int) -> np.ndarray:
        total = self.hashes[self.langs[start]]
        for i in range(size):
            total = (total ^ self.hashes[self.words[start + i]]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        return total >> np.uint64(COUNT_BITS)


def chunks(batches: Iterator[pa.RecordBatch], chunk_words: int) -> Iterator[Chunk]:
    """All texts of ``batches`` (lang, text), cut anywhere."""
    codes, words, langs, waiting, more = Codes({b".": BREAK}), [], [], 0, MAX_WORDS - 1
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            for found in word_slices(text):
                words.append(np.fromiter(map(codes.__getitem__, found), np.int64, len(found)))
                langs.append(np.full(len(found), codes[b"\n" + lang.encode()]))  # no word holds a line break
                waiting += len(found)
                if waiting > chunk_words:
                    chunk = Chunk(np.concatenate(words), np.concatenate(langs), codes)
                    yield chunk
                    codes = Codes({b".": BREAK})  # the last words may start runs that go on in the next chunk
                    again = lambda numbers: [np.array([codes[chunk.names[w]] for w in numbers[-more:]], np.int64)]
                    words, langs, waiting = again(chunk.words), again(chunk.langs), more
    if waiting:
        end = np.full(more, BREAK)
        yield Chunk(np.concatenate([*words, end]), np.concatenate([*langs, end]), codes)


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(len(bits) * 8 - 1)
    return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def mark_frequent(texts: DataFrame, min_count: int, slots: int = SLOTS, chunk_words: int = CHUNK_WORDS) -> np.ndarray:
    """A bit set of the runs of up to ``MAX_WORDS`` words that occur ``min_count`` times in ``texts`` (lang, text).

    At most ``slots`` / 64 rows reach the driver, once for each length.
    """
    frequent = np.zeros(slots // 64, np.int64)
    for size in range(2, MAX_WORDS + 1):
        shared = texts.sparkSession.sparkContext.broadcast(frequent.view(np.uint8))

        def counted(batches: Iterator[pa.RecordBatch], size: int = size, shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, chunk_words):
                start = chunk.runs(size)
                if size == 2:
                    found = np.concatenate([chunk.run_hash(chunk.runs(1), 1), chunk.run_hash(start, 2)])
                else:
                    start = start[marked(shared.value, chunk.run_hash(start, size - 1))]
                    tail = marked(shared.value, chunk.run_hash(start + 1, size - 1))
                    found = chunk.run_hash(start[tail], size)
                found, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array((found << np.uint64(COUNT_BITS) | n.astype(np.uint64)).view(np.int64))], ["packed"])

        run = F.shiftrightunsigned("packed", COUNT_BITS)
        counts = texts.mapInArrow(counted, "packed long").repartition(run) \
            .groupBy(run.alias("run")).agg(F.sum(F.col("packed").bitwiseAND((1 << COUNT_BITS) - 1)).alias("n")).where(F.col("n") >= min_count)
        at = F.col("run").bitwiseAND(slots - 1)
        found = counts.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(run & 63 as int))")).alias("bits")).toPandas()
        frequent[found.word.to_numpy(np.int64)] |= found.bits.to_numpy(np.int64)
    return frequent.view(np.uint8)


def stripes_of(chunk: Chunk, size: int, frequent: np.ndarray) -> pa.RecordBatch:
    """The stripes of frequent prefixes of ``size`` words, as compressed lines: prefix, next word, count.

    The lines of a bucket are in order of their prefix. The count under an empty next word is the prefix's total.
    """
    start = chunk.runs(size)
    if size:
        start = start[marked(frequent, chunk.run_hash(start, size))]
        follows = (chunk.words[start + size] != BREAK) & marked(frequent, chunk.run_hash(start, size + 1))
    else:
        start = chunk.runs(1)
        follows = np.zeros(len(start), bool)
    prefix = chunk.langs[start]
    for i in range(size):
        prefix = np.unique(prefix << 32 | chunk.words[start + i], return_inverse=True)[1]
    _, first, total = np.unique(prefix, return_index=True, return_counts=True)
    _, place, n = np.unique(prefix[follows] << 32 | chunk.words[start + size][follows], return_index=True, return_counts=True)
    place = np.concatenate([first, np.flatnonzero(follows)[place]])
    at, n = start[place], np.concatenate([total, n])
    following = np.concatenate([np.full(len(first), len(chunk.names)), chunk.words[at[len(first):] + size]])
    part = np.append(chunk.hashes, np.uint64(0))[following] % np.uint64(PARTS)
    bucket = ((chunk.run_hash(at, size) + part) % np.uint64(BUCKETS)).astype(np.int64)
    key = chunk.langs[at] * BUCKETS + bucket
    order = np.lexsort((prefix[place], key))
    names = pa.array([*chunk.names, b""], pa.binary())
    text = [names.take(pa.array(chunk.words[at[order] + i])) for i in range(size)]
    prefixes = pc.binary_join_element_wise(*text, b" ") if text else pa.array([b""] * len(order), pa.binary())
    lines = pc.binary_join_element_wise(prefixes, names.take(pa.array(following[order])),
                                        pa.array(n[order]).cast(pa.string()).cast(pa.binary()), b"\t").to_pylist()
    edges = np.flatnonzero(np.diff(key[order], prepend=-1))
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.RecordBatch.from_arrays([
        pa.array([chunk.names[lang][1:].decode() for lang in chunk.langs[at[order][edges]]], pa.string()),
        pa.array(bucket[order][edges].astype(np.int32)),
        pa.array([pack(b"\n".join(lines[i:j])) for i, j in zip(edges.tolist(), [*edges[1:].tolist(), len(lines)])], pa.binary())],
        ["lang", "bucket", "stripes"])


def merge_stripes(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Adds up the stripes of each bucket, whose rows follow one another, and drops what stays rare. Totals of all words stay."""
    def merged() -> pa.RecordBatch:
        rows = [(*line.split(b"\t"), n) for line, n in counts.items() if n >= min_count or line == b"\t"]
        text = lambda i: pa.array([r[i] for r in rows], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array([held[0]] * len(rows), pa.string()), text(0), text(1), pa.array([r[2] for r in rows], pa.int64())],
                                          ["lang", "prefix", "next", "n"])

    held, counts = None, defaultdict(int)
    for batch in batches:
        for lang, bucket, stripes in zip(*(column.to_pylist() for column in batch.columns)):
            if held != (lang, bucket):
                if counts:
                    yield merged()
                held, counts = (lang, bucket), defaultdict(int)
            for line in zstandard.decompress(stripes).split(b"\n"):
                entry, _, n = line.rpartition(b"\t")
                counts[entry] += int(n)
    if counts:
        yield merged()


def count_stripes(texts: DataFrame, frequent: np.ndarray, min_count: int, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Merged stripes of ``texts`` (lang, text): lang, prefix, next, n. The empty prefix has only its total: all words."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_words):
            for size in range(MAX_WORDS):
                yield stripes_of(chunk, size, shared.value)

    return texts.mapInArrow(counted, STRIPES).repartition("lang", "bucket").sortWithinPartitions("lang", "bucket") \
        .mapInArrow(lambda batches: merge_stripes(batches, min_count), "lang string, prefix string, next string, n long")


def best_cut(parts: DataFrame, candidates: DataFrame) -> DataFrame:
    """``candidates`` with the counts l and r of their two ``parts`` at the lowest-scoring cut, and that score."""
    words, cut = F.split("phrase", " "), F.col("cut")
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut")) \
        .select("*", F.array_join(F.slice(words, F.lit(1), cut), " ").alias("head"),
                F.array_join(F.slice(words, cut + 1, F.lit(MAX_WORDS)), " ").alias("tail"))
    heads = parts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = parts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    return cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least")) \
        .select("lang", "phrase", "a", "least.l", "least.r", "least.score")


def highest(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each language, ranked. Each part of a language is cut to ``top`` before they meet."""
    order = "ORDER BY score DESC, a DESC, phrase"
    ranked = lambda rows, groups: rows.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY {groups} {order})")).where(F.col("rank") <= top)
    return ranked(ranked(scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))), "lang, part"), "lang").drop("part")


def collocations(documents: DataFrame, text: str = "text", lang: Column | None = None, min_count: int = MIN_COUNT,
                 top: int = TOP, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language: lang, rank, phrase, a, l, r, n, score.

    A-Z are lower-cased. Phrases never reach over ``. , ; : ! ?`` or a line break. ``a`` counts the
    phrase, ``l`` and ``r`` its two parts, ``n`` all words of the language; the score is
    2,000,000 a / (l + r), rounded down, at the cut where it is lowest. Phrases under ``min_count``
    are left out, and so are those that mostly occur inside a longer one. Null and empty texts have
    no words; a null language is ``und``. Repeated rows count each time. Without phrases, or
    without documents, the result is empty. ``lang`` defaults to the column of that name.
    """
    lang = F.col("lang") if lang is None else lang
    texts = documents.select(F.coalesce(lang.cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    frequent = mark_frequent(texts, min_count, chunk_words=chunk_words)
    stripes = cut_lineage(count_stripes(texts, frequent, min_count, chunk_words))
    totals = stripes.where("next = '' and prefix <> ''").select("lang", F.col("prefix").alias("phrase"), F.col("n").alias("a"))
    phrases = stripes.where("next <> ''").select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), "prefix", F.col("n").alias("a"))
    words = stripes.where("prefix = ''").select("lang", "n")

    tail = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    around = phrases.select("lang", F.explode(F.array("prefix", tail)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    candidates = phrases.join(around, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (100 * F.col("longer") < SUBSUMED_PERCENT * F.col("a")))
    return highest(best_cut(totals, candidates), top).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
