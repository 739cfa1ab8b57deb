"""Language and quality models: odd texts, probabilities that sum to one, and accuracy on held-out rows."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from actuaria.llm import language, quality
from actuaria.llm.words import WordSums, char_grams, pieces


def test_grams_stay_inside_words():
    gram, word = char_grams(["ab", "c"])
    text = ["".join(chr(int(g) >> shift & 0xFFFF) for shift in (48, 32, 16, 0)) for g in gram]
    assert text == ["   a", "  ab", " ab ", "   c", "  c "] and word.tolist() == [0, 0, 0, 1, 1]


def test_sums_do_not_depend_on_memory_or_pieces(monkeypatch):
    texts = ["a bb a", None, "", " ccc a ", "bb " * 50, "x" * 200]
    score = lambda words: np.array([[len(w), 1] for w in words])
    expected = [[sum(map(len, (t or "").split())), len((t or "").split())] for t in texts[:5]] + [[200, 4]]
    assert WordSums(score, 2).of(texts).tolist() == expected
    assert WordSums(score, 2, remember=1).of(texts).tolist() == expected
    monkeypatch.setattr("actuaria.llm.words.PIECE_CHARS", 10)
    assert WordSums(score, 2).of(texts[:5]).tolist() == expected[:5] and "".join(pieces(texts[5])) == texts[5]


def test_repeated_words_count_as_such():
    sums = WordSums(lambda words: np.array([[100 if w == "=" else 1] for w in words]), 1, "=")
    assert sums.of(["a a a b", "b", "b a"]).ravel().tolist() == [202, 1, 2]


def test_next_characters_sum_to_one():
    words = ["abra", "cadabra", "barb", "rabarbar"]
    gram, _ = char_grams(words)
    unique, n = np.unique(gram, return_counts=True)
    models = language.LanguageModels(pd.DataFrame({"lang": "x", "gram": unique.view(np.int64), "n": n}))
    letters = " " + "".join(sorted(set("".join(words))))
    for context in ("   ", "  a", "abr", "zzz", "zab"):
        grams = np.array([sum(ord(c) << s for c, s in zip(context + x, (48, 32, 16, 0))) for x in letters], np.uint64)
        total = sum(np.exp(_log_p(models, g)) for g in grams)
        assert abs(total + np.exp(_log_p(models, grams[0] - 32 + 0x7A7A)) - 1) < 1e-4  # all known characters and one place for others


def _log_p(models, gram):
    import unittest.mock
    with unittest.mock.patch.object(language, "char_grams", lambda *_: (np.array([gram], np.uint64), np.array([0]))):
        return models.score_words(["x"])[0, 0]


def sentences(letters, n, seed):
    """Made-up words over ``letters``."""
    rng = np.random.default_rng(seed)
    return [" ".join("".join(rng.choice(list(letters), rng.integers(2, 7))) for _ in range(20)) for _ in range(n)]


def test_language_of_odd_texts(spark):
    learned = [(t, "aa") for t in sentences("abcde", 60, 1)] + [(t, "bb") for t in sentences("efghi", 60, 2)] + [(None, "aa"), ("abc", None)]
    models = language.learn(spark.createDataFrame(learned, "text string, lang string"))
    texts = [("abba dada", "aa"), ("HIFI gigi", "bb"), (None, "und"), ("", "und"), ("12 ½ !?", "und"), ("a1b-c", "aa"), ("egi " * 400_000, "bb")]
    df = spark.createDataFrame([(i, t, "q") for i, (t, _) in enumerate(texts)], "id int, text string, lang string")
    found = df.select("id", language.identify(F.col("text"), models, spark).alias("f")).orderBy("id").collect()
    assert [r["f"]["lang"] for r in found] == [lang for _, lang in texts]
    assert all(0 <= r["f"]["score"] <= 1 for r in found)
    assert language.learn(df.limit(0)) is None
    assert {r["f"]["lang"] for r in df.select(language.identify(F.col("text"), None, spark).alias("f")).collect()} == {"und"}


def test_models_of_any_size_agree(spark):
    learned = [(t, "aa") for t in sentences("abcdefgh", 300, 1)] + [(t, "bb") for t in sentences("jklmnopq", 2, 2)]
    learned = spark.createDataFrame(learned, "text string, lang string")
    texts = sentences("jklmnopq", 5, 4) + sentences("abcdefgh", 5, 5) + ["ab jk zz", "ab jk zz", None, "", "12", "Ж жук"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    small, joined, mixed = ({r["row"]["id"]: r["found"] for r in language.with_language(docs, language.learn(learned, most)).collect()}
                            for most in (language.MAX_GRAMS, 1, 2_000))
    assert [small[i]["lang"] for i in range(10)] == ["bb"] * 5 + ["aa"] * 5
    for found in (joined, mixed):
        assert len(found) == len(texts) and all(found[i]["lang"] == small[i]["lang"] for i in small)
        for name in ("score", "cross_entropy"):
            np.testing.assert_allclose([found[i][name] or 0 for i in small], [small[i][name] or 0 for i in small], rtol=1e-4)


def test_strange_texts_are_rejected(spark):
    rows = [(i, t, "aa") for i, t in enumerate(sentences("abcde", 200, 3))] + [(900, "жук щит юла " * 9, None), (901, None, "aa"), (902, "..", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.reject_unknown(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(200))
    assert language.reject_unknown(docs.limit(0)).count() == 0


def test_held_out_languages(spark, sf001):
    found = language.document_languages(spark, sf001).where("held_out")
    lang = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    assert found.join(lang, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_held_out_quality(spark, sf001):
    found = quality.document_quality(spark, sf001)
    assert found.where("score between 0 and 1").count() == spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", "quality")
    assert found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_quality_of_odd_texts(spark):
    rows = [(i, t, i % 2) for i, t in enumerate(sum(zip(sentences("xyz!#", 40, 1), sentences("abcde", 40, 2)), ()))]
    labelled = spark.createDataFrame(rows + [(99, None, 1), (98, "", 0), (97, "abc", None)], "doc_id long, text string, quality int")
    model = quality.learn(labelled, labelled)
    texts = spark.createDataFrame([("abba cab",), ("x#y !!z",), (None,), ("",)], "text string")
    good, bad, null, empty = (r[0] for r in texts.coalesce(1).select(quality.score_column(F.col("text"), model, spark)).collect())
    assert good > 0.5 > bad and null == empty and 0 <= null <= 1
    assert quality.learn(labelled, labelled.limit(0)).probabilities(np.zeros((1, 2))).tolist() == [0.5]


def test_features_of_whole_texts(monkeypatch):
    text = " ".join(f"w{i % 9} again again" for i in range(300))
    buckets, counts = quality.bag_of(text)
    words = [quality.AGAIN if a == b else b for a, b in zip([None, *text.split()], text.split())]
    expected = np.bincount(quality.features(words)[0], minlength=1 << quality.BUCKET_BITS)
    assert expected[buckets].tolist() == counts.tolist() and counts.sum() == expected.sum()
    monkeypatch.setattr("actuaria.llm.words.PIECE_CHARS", 50)
    assert [x.tolist() for x in quality.bag_of(text)] == [buckets.tolist(), counts.tolist()]
    assert quality.bag_of("")[0].size == 0
