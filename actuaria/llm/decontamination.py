"""Benchmark decontamination with a generalised suffix automaton of the test items' words.

The automaton recognises every run of words that occurs in some item. A document's words
are streamed through it while it tracks the longest run that ends at the current word. A
run of ``window`` words, or a whole item of fewer words, is a hit. Hit spans are cut out of
the text; a document that consists mostly of them is dropped.

A benchmark too large for one automaton is searched with several. One pass over all documents
then sorts out, by a bit table of fixed size, the texts that hold no window of any item; only
the rest goes through the automata.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice, repeat

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.session import cut_lineage

WINDOW = 10
#: Item words in one automaton (about 100 MB).
BLOCK_WORDS = 100_000
#: Bits of the table of windows (64 MB). At ten million windows it lets one in 400,000 others through.
TABLE_BITS = 1 << 29
PROBES = 5
MOST_HIT = 0.5
SLICE = 1 << 22
FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<first:long,last:long>>, clean string"
#: Bytes outside words become spaces; A-Z are lower-cased. Bytes from 0x80 belong to letters beyond ASCII.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def normal_words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in slices of a few MB."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(NORMAL)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + SLICE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


class SuffixAutomaton:
    """Recognises each run of words of the items added, and knows which windows end in each state."""

    def __init__(self, window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: dict[int, dict[int, set[str]]] = {}  # state: {words of a window that ends here: items}
        self.nearest: list[int] = []
        self.shortest = window

    def _state(self, length: int, link: int, next_: dict[int, int]) -> int:
        self.next.append(next_)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the run of ``state`` and ``word``, parted from longer runs that share its state."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _add_run(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def build(self, items: Iterable[tuple[str, list[bytes]]]) -> SuffixAutomaton:
        runs = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for name, words in items if words]
        for _, words in runs:
            self._add_run(words)
        for name, words in runs:
            state, size = 0, min(self.window, len(words))
            self.shortest = min(self.shortest, size)
            for position, word in enumerate(words, 1):
                state = self.next[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if position >= size:
                    self.ends.setdefault(state, {}).setdefault(size, set()).add(name)
        self.nearest = [0] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.ends else self.nearest[self.link[state]]
        return self

    def search(self, text: str | None) -> tuple[int, set[str], list[tuple[int, int]]]:
        """Number of words, items with windows in the text, and the spans of hit words (first, last)."""
        count, items, spans = 0, set(), []
        state = matched = 0
        for words in normal_words(text):
            codes = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
            edges = np.flatnonzero(np.diff(np.concatenate([[False], codes >= 0, [False]])))
            for first, end in edges.reshape(-1, 2).tolist():
                state, matched = (state, matched) if first == 0 else (0, 0)
                if end - first + matched < self.shortest and end < len(codes):
                    continue  # an unknown word ends this run before any window could
                for position, word in enumerate(codes[first:end].tolist(), count + first):
                    while state and word not in self.next[state]:
                        state = self.link[state]
                        matched = self.length[state]
                    state = self.next[state].get(word, 0)
                    matched = matched + 1 if state else 0
                    near, longest = self.nearest[state], 0
                    while near:
                        for size, names in self.ends[near].items():
                            if size <= matched:
                                items |= names
                                longest = max(longest, size)
                        near = self.nearest[self.link[near]]
                    if longest:
                        start = position - longest + 1
                        while spans and spans[-1][1] >= start - 1:
                            start = min(start, spans.pop()[0])
                        spans.append((start, position))
            if len(codes) and codes[-1] < 0:
                state = matched = 0
            count += len(codes)
        return count, items, spans


class WindowTable:
    """A Bloom filter of the items' windows: a text that holds one always passes, few others do."""

    def __init__(self, window: int, bits: int = TABLE_BITS):
        self.window, self.last, self.bits = window, np.uint64(bits - 1), np.zeros(bits // 8, np.uint8)
        self.sizes: set[int] = set()

    @staticmethod
    def _codes(words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))

    @staticmethod
    def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
        """A 64-bit hash of each run of ``size`` words."""
        count = max(len(codes) - size + 1, 0)
        value = np.full(count, size, np.uint64)
        for i in range(size):
            value = (value ^ codes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        return value

    def _places(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """The byte and the bit in it that ``probe`` reads for each hash."""
        place = (hashes + np.uint64(probe) * (hashes >> np.uint64(32) | np.uint64(1))) & self.last
        return place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)

    def add(self, words: list[bytes]) -> None:
        if words:
            size = min(self.window, len(words))
            self.sizes.add(size)
            hashes = self._hashes(self._codes(words), size)
            for probe in range(PROBES):
                np.bitwise_or.at(self.bits, *self._places(hashes, probe))

    def words_if_clean(self, text: str | None) -> int | None:
        """The number of words of a text without any window; None if there may be one."""
        count, before = 0, np.zeros(0, np.uint64)
        for words in normal_words(text):
            codes = np.concatenate([before, self._codes(words)])
            for size in self.sizes:
                hashes = self._hashes(codes, size)
                for probe in range(PROBES):
                    byte, bit = self._places(hashes, probe)
                    hashes = hashes[self.bits[byte] & bit > 0]
                if len(hashes):
                    return None
            count += len(words)
            before = codes[max(len(codes) - self.window + 1, 0):]
        return count


def item_blocks(benchmark: DataFrame, key: str, text: str, window: int, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of at most ``block_words``; a longer item is cut into parts that overlap, so no window is lost."""
    block, size = [], 0
    for name, item in benchmark.select(F.col(key).cast("string"), text).toLocalIterator():
        words = [w for part in normal_words(item) for w in part]
        for start in range(0, max(1, len(words) - window + 1), block_words):
            part = words[start:start + block_words + window - 1]
            if size and size + len(part) > block_words:
                yield block
                block, size = [], 0
            block.append((name or "", part))
            size += len(part)
    yield block


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def search_column(text: Column, earlier: Column, shared: Broadcast) -> Column:
    """What one automaton finds in ``text``, joined with what earlier ones found."""
    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            rows = []
            for item, old_items, old_spans in zip(texts, before["items"], before["spans"]):
                count, items, spans = shared.value.search(item)
                if len(old_spans):
                    spans = merged([*spans, *((s["first"], s["last"]) for s in old_spans)])
                rows.append((count, sum(b - a + 1 for a, b in spans), sorted({*old_items, *items}),
                             [{"first": a, "last": b} for a, b in spans], without_spans(item, spans) if spans else None))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans", "clean"])

    return search.asNondeterministic()(text, earlier)  # else a filter on the result runs it a second time


def words_if_clean(text: Column, shared: Broadcast) -> Column:
    """The number of words of a text in which the table finds no window; null for the others."""
    @F.pandas_udf("long")
    def look(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.words_if_clean(t) for t in texts], dtype="Int64")

    return look(text)


def find_items(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
               item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(row, found): each row of ``documents`` as a struct, and the benchmark words in it.

    ``found`` has n_words, n_hit, items (ids as text, sorted), spans (first and last word, from 0)
    and clean, the text without its spans if there are any. Null and empty texts have no words. Items without words are never found; items
    with a null id count under an empty id; repeated ids count once.
    """
    nothing = F.from_json(F.lit('{"n_words": 0, "n_hit": 0, "items": [], "spans": []}'), FOUND)
    rows, clean = documents.select(F.struct("*").alias("row"), nothing.alias("found")), None
    item_parts = lambda: item_blocks(benchmark, item_key, item_text, window, block_words)
    if len(list(islice(item_parts(), 2))) > 1:
        table = WindowTable(window)
        for _, words in chain.from_iterable(item_parts()):
            table.add(words)
        count = words_if_clean(F.col("row").getField(text), documents.sparkSession.sparkContext.broadcast(table))
        seen = cut_lineage(rows.withColumn("count", count))
        clean = seen.where("count IS NOT NULL").select("row", F.col("found").withField("n_words", F.col("count")).alias("found"))
        rows = seen.where("count IS NULL").select("row", "found")
    for turn, block in enumerate(item_parts()):
        rows = cut_lineage(rows) if turn else rows  # so that a task holds one automaton at a time
        automaton = documents.sparkSession.sparkContext.broadcast(SuffixAutomaton(window).build(block))
        rows = rows.select("row", search_column(F.col("row").getField(text), F.col("found"), automaton).alias("found"))
    return rows if clean is None else clean.unionAll(rows)


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    kept, done, at = [], 0, 0
    ends = iter(spans)
    span = next(ends, None)
    for number, word in enumerate(WORD.finditer(text)):
        if span and number == span[0]:
            kept.append(text[done:word.start()])
        if span and number == span[1]:
            done, span = word.end(), next(ends, None)
    return "".join([*kept, text[done:]])


def decontaminate(documents: DataFrame, benchmark: DataFrame, most_hit: float = MOST_HIT, window: int = WINDOW) -> DataFrame:
    """``documents`` (with text, and n_chars if it is there) without benchmark passages.

    Hit spans are cut out of the text. A document with more than ``most_hit`` of its words in
    such spans is dropped. All other rows and columns stay as they are.
    """
    found = find_items(documents, benchmark, window=window).where(~(F.col("found.n_hit") > most_hit * F.col("found.n_words")))
    clean = found.select("row", (F.col("found.n_hit") > 0).alias("hit"), F.coalesce("found.clean", "row.text").alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("hit"), F.length("text")).otherwise(F.col("row.n_chars"))
               if "n_chars" in documents.columns else None}
    return clean.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_items(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))
