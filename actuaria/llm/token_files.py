"""Token-id files: ids in byte planes, compressed with zstandard, with a chunk index.

A file holds documents in order. Their ids (unsigned 32-bit) run on in chunks of a fixed
number of ids. A chunk is transposed so that the first bytes of all ids come first, then the
second bytes, and so on; each plane is compressed on its own. The index at the end has the
documents' keys and first ids and the place of every plane:

    magic | planes ... | index (zstandard) | length of the index (8 bytes) | magic
"""

from __future__ import annotations

import json
import os
import posixpath
import re
import string
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from actuaria.llm.words import PIECE_CHARS
from actuaria.session import ensure_checkpoint_dir

MAGIC = b"IDPLANE1"
CHUNK_IDS = 1 << 18
ID_BYTES = 4
END_ID = 2
LEVEL = 1
_pieces = re.compile(r"\s*\S+|\s+").findall
LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha())  # Latin, with its accented letters
MARKS = re.escape(string.punctuation.replace("'", ""))  # an apostrophe may start a token with letters, as in "it's"
_plain_word = re.compile(f"(\n)?( ?[{LETTERS}]+)([{MARKS}]+)?").fullmatch


class TextEncoder:
    """Encodes texts piece by piece and remembers the pieces' ids.

    For byte-level vocabularies whose split pattern starts a new token wherever white space
    follows something else. There the ids of a text are those of its pieces, one after another.
    A special token's string in a text has that token's id, and parts the text like a border.
    """

    def __init__(self, tokenizer_json: str, remember: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = sorted((token.content for token in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, added)) or '(?!)'})")
        self.remember, self.added, self.model = remember, {text: self._ids(text).tobytes() for text in added}, self.tokenizer.model
        self.known = dict(self.added)
        self.line = self._ids("\n")
        self.shown = self._shown_letters()

    def _shown_letters(self) -> dict[int, str] | None:
        """How the model spells the characters of plain words; None if the vocabulary does not part words as ``_plain_word`` does."""
        splitter = self.tokenizer.pre_tokenizer
        if self.tokenizer.normalizer is not None or splitter is None:
            return None
        shown = {ord(c): "".join(part for part, _ in splitter.pre_tokenize_str(c)) for c in "\n " + LETTERS}
        parts = [part for part, _ in splitter.pre_tokenize_str("\naBc Dé.,\n E!")]
        return shown if parts == [part.translate(shown) for part in ("\n", "aBc", " Dé", ".,", "\n", " E", "!")] else None

    def pieces(self, text: str) -> list[str]:
        found = _pieces(text)
        if self.special.search(text):
            found = [p for i, part in enumerate(self.special.split(text)) for p in ([part] if i % 2 else _pieces(part))]
        return found

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, new: list[str]) -> None:
        """Plain words go straight to the model, which saves the general split; other pieces are encoded as lines of one text."""
        if len(self.known) + len(new) > self.remember:
            self.known = dict(self.added)
        if self.shown is not None:
            others, tokenize = [], self.model.tokenize
            for piece in new:
                if word := _plain_word(piece):
                    ids = [token.id for part in word.groups() if part for token in tokenize(part.translate(self.shown))]
                    self.known[piece] = struct.pack(f"<{len(ids)}I", *ids)
                else:
                    others.append(piece)
            new = others
        plain = [p for p in new if p[0] == " " and "\n" not in p and not p[1:2].isspace() and not p.isspace()]
        for start in range(0, len(plain), 1000):
            part = plain[start:start + 1000]
            ids = self._ids("\n".join(part))
            cuts = np.flatnonzero(ids == self.line[0])
            if len(self.line) == 1 and len(cuts) == len(part) - 1:
                data, begin = ids.tobytes(), 0
                for piece, end in zip(part, [*(cuts * ID_BYTES).tolist(), len(data)]):
                    self.known[piece] = data[begin:end]
                    begin = end + ID_BYTES
        for piece in new:
            if piece not in self.known:
                self.known[piece] = self._ids(piece).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        for start in range(0, len(texts), 256):
            for group in self._by_size(texts[start:start + 256]):
                split = [self.pieces(text) for text in group]
                found = [list(map(self.known.get, own)) for own in split]
                new = {p for own, ids in zip(split, found) if None in ids for p, known in zip(own, ids) if known is None}
                if new:
                    self._learn(list(new))
                    ids_of = self.known
                    found = [[ids_of[p] if known is None else known for p, known in zip(own, ids)] if None in ids else ids
                             for own, ids in zip(split, found)]
                yield from map(b"".join, found)

    @staticmethod
    def _by_size(texts: list[str]) -> Iterator[list[str]]:
        group, size = [], 0
        for text in texts:
            if group and size + len(text) > PIECE_CHARS:
                yield group
                group, size = [], 0
            group.append(text)
            size += len(text)
        yield group


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    return TextEncoder(tokenizer_json)


class PlaneWriter:
    """Writes one file; ``add`` takes documents in order."""

    def __init__(self, out, chunk_ids: int = CHUNK_IDS):
        self.out, self.chunk_bytes = out, chunk_ids * ID_BYTES
        self.out.write(MAGIC)
        self.place, self.waiting, self.size = len(MAGIC), [], 0
        self.keys: list[int | None] = []
        self.starts, self.planes, self.total = [], [], 0
        self.compressor = zstandard.ZstdCompressor(level=LEVEL)

    def add(self, key: int | None, ids: bytes) -> None:
        self.keys.append(key)
        self.starts.append(self.total)
        self.total += len(ids) // ID_BYTES
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= self.chunk_bytes:
            data = b"".join(self.waiting)
            whole = len(data) - len(data) % self.chunk_bytes
            for start in range(0, whole, self.chunk_bytes):
                self._chunk(data[start:start + self.chunk_bytes])
            self.waiting, self.size = [data[whole:]], len(data) - whole

    def _chunk(self, data: bytes) -> None:
        for plane in np.frombuffer(data, np.uint8).reshape(-1, ID_BYTES).T:
            packed = self.compressor.compress(plane.tobytes())
            self.out.write(packed)
            self.planes.append([self.place, len(packed)])
            self.place += len(packed)

    def close(self) -> None:
        if self.size:
            self._chunk(b"".join(self.waiting))
        index = self.compressor.compress(json.dumps({"keys": self.keys, "starts": self.starts, "total": self.total, "planes": self.planes,
                                                     "chunk_bytes": self.chunk_bytes}).encode())
        self.out.write(index + len(index).to_bytes(8, "little") + MAGIC)


def read_planes(source) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(key, first id's number, ids) of each document of an open file, in order."""
    source.seek(source.size() - 8 - len(MAGIC))
    length, magic = int.from_bytes(source.read(8), "little"), source.read(len(MAGIC))
    if magic != MAGIC:
        raise ValueError("not a complete file of token ids")
    source.seek(source.size() - 8 - len(MAGIC) - length)
    unpack = zstandard.ZstdDecompressor().decompress
    index = json.loads(unpack(source.read(length)))

    def chunks() -> Iterator[np.ndarray]:
        for first in range(0, len(index["planes"]), ID_BYTES):
            planes = []
            for place, size in index["planes"][first:first + ID_BYTES]:
                source.seek(place)
                planes.append(np.frombuffer(unpack(source.read(size)), np.uint8))
            yield np.ascontiguousarray(np.stack(planes, 1)).view("<u4").ravel()

    coming, rest = chunks(), np.zeros(0, "<u4")
    for key, start, end in zip(index["keys"], index["starts"], [*index["starts"][1:], index["total"]]):
        parts, missing = [], end - start
        while missing > len(rest):
            parts.append(rest)
            missing -= len(rest)
            rest = next(coming)
        parts.append(rest[:missing])
        rest = rest[missing:]
        yield key, start, np.concatenate(parts)


def write_token_files(documents: DataFrame, folder: str, tokenizer_json: str, key: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> DataFrame:
    """Encode whole texts into files below ``folder``; one row for each file: path, start, n_documents, n_tokens.

    Files, and documents in them, are in ascending order of the integer key, null keys first and
    equal keys by the hash of their texts. ``end_id`` follows each document; a null text is empty.
    ``folder`` must be one that all executors share. A file appears under its name once it is
    whole, so a task that is run again does no harm.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        number = TaskContext.get().partitionId()
        path = posixpath.join(root, f"{number:06d}-{uuid.uuid4().hex}.ids")
        with files.open_output_stream(f"{path}.part", compression=None) as out:
            writer = PlaneWriter(out)
            for batch in batches:
                keys = [None if k is None else int(k) for k in batch.key.astype(object).where(batch.key.notna(), None)]
                for own, ids in zip(keys, encoder(shared.value).encode(batch.text.fillna("").tolist())):
                    writer.add(own, ids + end)
            writer.close()
        files.move(f"{path}.part", path)
        yield pd.DataFrame({"number": [number], "file": [posixpath.basename(path)], "n_documents": [len(writer.keys)], "n_tokens": [writer.total]})

    order = [F.col("key").asc_nulls_first(), F.col("tie")]
    sorted_texts = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie")) \
        .repartitionByRange(*order).sortWithinPartitions(*order).select("key", "text")
    written = sorted_texts.mapInPandas(write, "number int, file string, n_documents long, n_tokens long").toPandas().sort_values("number")
    written["path"] = [posixpath.join(folder, name) for name in written.file]
    written["start"] = written.n_tokens.cumsum() - written.n_tokens
    return documents.sparkSession.createDataFrame(written[["path", "start", "n_documents", "n_tokens"]],
                                                  "path string, start long, n_documents long, n_tokens long")


def read_token_files(files: DataFrame) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every document in ``files`` (path, start), read from the files themselves.

    ``start`` counts the ids of all documents before, over all files. ``ids_crc32`` is the checksum
    of the ids as little-endian unsigned 32-bit numbers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch.path, batch.start):
                system, name = FileSystem.from_uri(path)
                with system.open_input_file(name) as source:
                    rows = [(key, before + start, len(ids), zlib.crc32(ids.tobytes())) for key, start, ids in read_planes(source)]
                yield pd.DataFrame(rows, columns=["key", "start", "n_tokens", "ids_crc32"]).astype({"key": "Int64"})

    count = max(files.count(), 1)
    return files.repartition(count, "path").mapInPandas(read, "key long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files and say where each lies: doc_id, start, n_tokens, ids_crc32.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. The files go
    to a new folder in the session's shared checkpoint folder.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = posixpath.join(ensure_checkpoint_dir(spark), f"token-ids-{uuid.uuid4().hex}")
    files = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer_json)
    return read_token_files(files).withColumnRenamed("key", "doc_id")
