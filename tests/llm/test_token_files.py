"""Token files give back exactly the ids that the tokenizer gives for whole texts."""

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from actuaria.llm import token_files as tf

TEXTS = ["Hello world, it's  two spaces\n\n and lines \n", "", " lead", "\ttab\r\nx   y z", "a\n b  \n  c ", "é ñ 中文 字 😀 <|endoftext|> end",
         "<|endoftext|>start", "in<|endoftext|>side  <|endoftext|><|endoftext|>\n a<|endoftext|> ", "<|endoftext", "It's naïve, s'il DON'T; we'll' x''s (Čapek)...\nWord,\n\nTwo \n Three$$$ a_b c3 ªº ß] ǅ Ω ж",
         "word " * 300, " ", "\n", "x" * 500]


def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def plain_ids(texts):
    return [e.ids for e in Tokenizer.from_str(vocabulary()).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("remember", [1_000_000, 5])
def test_pieces_encode_like_whole_texts(remember):
    encoder = tf.TextEncoder(vocabulary(), remember)
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(TEXTS * 2)] == plain_ids(TEXTS * 2)


@pytest.mark.parametrize("chunk", [1, 7, 1 << 18])
def test_file_round_trip(chunk):
    docs = [(5, [1, 2, 70_000]), (None, []), (7, list(range(40))), (7, [2**32 - 1]), (8, [])]
    out = io.BytesIO()
    writer = tf.PlaneWriter(out, chunk)
    for key, ids in docs:
        writer.add(key, np.array(ids, "<u4").tobytes())
    writer.close()
    found = [(key, start, ids.tolist()) for key, start, ids in tf.read_planes(pa.PythonFile(io.BytesIO(out.getvalue()), mode="r"))]
    starts = np.cumsum([0] + [len(ids) for _, ids in docs[:-1]]).tolist()
    assert found == [(key, start, ids) for (key, ids), start in zip(docs, starts)]
    with pytest.raises(ValueError):
        next(tf.read_planes(pa.PythonFile(io.BytesIO(out.getvalue()[:-1]), mode="r")))


def test_documents_in_files(spark, scratch_dir):
    rows = [(i * 7 % 31, t) for i, t in enumerate(TEXTS)] + [(40, None), (None, "no key"), (41, "again"), (41, "again")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")
    found = sorted(map(tuple, tf.read_token_files(tf.write_token_files(docs, f"{scratch_dir}/ids", vocabulary())).collect()), key=lambda r: r[1])
    ordered = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    start = 0
    for (key, text), ids, row in zip(ordered, plain_ids([t or "" for _, t in ordered]), found, strict=True):
        assert row == (key, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes()))
        start += len(ids) + 1
    assert tf.read_token_files(tf.write_token_files(docs.limit(0), f"{scratch_dir}/none", vocabulary())).count() == 0
