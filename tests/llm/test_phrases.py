"""Phrases against a plain count of all runs of words."""

import random
import re
from collections import Counter, defaultdict

import pytest

from actuaria.llm import phrases


def plain_collocations(rows, min_count, top):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                count[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in count.items():
        frequent = {p: a for p, a in f.items() if 2 <= len(p) <= 4 and a >= min_count}
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        found = []
        for p, a in frequent.items():
            if any(inside(p, q) and 100 * b >= 80 * a for q, b in frequent.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((score, a, " ".join(p), left, right))
        found.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        result += [(lang, i + 1, p, a, left, right, total[lang], score) for i, (score, a, p, left, right) in enumerate(found[:top])]
    return sorted(result)


def sample_rows():
    random.seed(4)
    words = ["the", "of", "New", "york", "City", "é", "ß\x01", "x-y", "a", "b c", "\U0001f600"]
    rows = [(random.choice(["en", "fr", None]), "".join(random.choice(words) + random.choice([" ", " ", " ", "\t", ". ", ",", "\n", "  "])
                                                       for _ in range(random.randint(0, 60)))) for _ in range(120)]
    return [*rows, *[("en", "new york city hall is open")] * 30, ("en", None), (None, None), ("en", ""), ("fr", " .,; "), ("", "the of the of"),
            ("en", "the of new york " * 400)]


@pytest.mark.parametrize("chunk_words", [phrases.CHUNK_WORDS, 50])
def test_phrases_equal_a_plain_count(spark, chunk_words):
    rows = sample_rows()
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(3), min_count=5, top=40, chunk_words=chunk_words)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 5, 40)


def test_full_bit_set_loses_no_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrases, "mark_frequent", lambda texts, min_count, **rest: original(texts, min_count, slots=64, **rest))
    rows = sample_rows()
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=5, top=40)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 5, 40)


original = phrases.mark_frequent


def test_no_documents_and_clashing_columns(spark):
    schema = "lang string, text string, phrase string, n long, part int"
    assert phrases.collocations(spark.createDataFrame([], schema)).count() == 0
    rows = [("en", "good day", None, 7, 1)] * 3
    assert [tuple(r) for r in phrases.collocations(spark.createDataFrame(rows, schema), min_count=3).collect()] == \
        [("en", 1, "good day", 3, 3, 3, 6, 1_000_000)]


def test_score_beyond_64_bits(spark):
    many = 10 ** 14
    counts = spark.createDataFrame([("en", "a b", many), ("en", "a", many), ("en", "b", many + 1)], "lang string, phrase string, a long")
    assert phrases.best_cut(counts, counts.where("phrase = 'a b'")).first().score == 2_000_000 * many // (2 * many + 1)
