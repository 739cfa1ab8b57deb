"""The automaton's hits against a search for every window in every text."""

import random
import re

import pytest

from actuaria.llm import decontamination as d


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, window):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == item[i:i + size]:
                    hit |= set(range(at, at + size))
                    found.add(name)
    return len(own), found, hit


def covered(spans):
    return {i for first, last in spans for i in range(first, last + 1)}


@pytest.mark.parametrize("seed", range(30))
def test_search_equals_brute_force(seed, monkeypatch):
    rng = random.Random(seed)
    monkeypatch.setattr(d, "SLICE", rng.choice([1, 9, 40, 1 << 20]))
    text = lambda n, k: " ".join(rng.choice("abcdefg"[:k]) for _ in range(n))
    items = [(str(i), text(rng.choice([0, 1, 2, 3, 5, 9]), rng.choice([2, 5]))) for i in range(5)]
    automaton = d.SuffixAutomaton(4).build([(n, [w.encode() for w in words(t)]) for n, t in items])
    for _ in range(20):
        own = text(rng.choice([0, 3, 40]), 7)
        count, found, spans = automaton.search(own)
        assert (count, found, covered(spans)) == plain_search(own, items, 4)


@pytest.mark.parametrize("seed", range(10))
def test_table_lets_every_window_through(seed, monkeypatch):
    rng = random.Random(seed)
    monkeypatch.setattr(d, "SLICE", rng.choice([1, 9, 1 << 20]))
    text = lambda n: " ".join(str(rng.randrange(6)) for _ in range(n))
    items = [(str(i), text(rng.choice([0, 1 + seed % 3, 4, 9]))) for i in range(4)]
    table = d.WindowTable(4, 1 << 20)
    for _, item in items:
        table.add([w.encode() for w in item.split()])
    for own in [None, "", "...", *(text(rng.randrange(40)) for _ in range(40))]:
        count, _, hit = plain_search(own, items, 4)
        assert table.words_if_clean(own) == (None if hit else count)


def test_only_suspected_texts_meet_the_automata(spark, monkeypatch):
    docs, items = tables(spark)
    met = []
    monkeypatch.setattr(d, "cut_lineage", lambda rows: met.append(rows.count()) or rows)
    assert len(d.find_items(docs, items, block_words=5).collect()) == 7
    named = [(str(r["item_id"]), r["text"]) for r in items.collect()]
    hit = sum(bool(plain_search(r["text"], named, 10)[2]) for r in docs.collect())
    assert met[0] == 7 and len(met) > 2 and set(met[1:]) == {hit}


ITEM = "The quick brown fox jumps over the lazy dog while seven other animals watch"


def tables(spark):
    docs = [(1, f"Before it. {ITEM.upper()}! And after that came a long text of words that nobody has ever put into any test, so it may stay here."),
            (2, "clean words only"), (3, None), (4, ""), (5, ITEM), (6, "say Ünïcode ok? now and for ever, my friend"), (1, "repeated key")]
    docs = spark.createDataFrame([(i, t, None if t is None else len(t), "y") for i, t in docs], "doc_id long, text string, n_chars long, found string")
    items = spark.createDataFrame([(10, ITEM), (9, ITEM), (9, ITEM), (2, "ünïcode OK"), (3, None), (4, "..."), (None, "nobody has ever")], "item_id long, text string")
    return docs, items


@pytest.mark.parametrize("block_words", [1000, 5])
def test_tables_with_odd_rows(spark, block_words):
    docs, items = tables(spark)
    rows = d.find_items(docs, items, block_words=block_words).collect()
    named = [(r["item_id"], r["text"]) for r in items.collect()]
    assert len(rows) == docs.count()
    for r in rows:
        count, found, hit = plain_search(r["row"]["text"], [("" if n is None else str(n), t) for n, t in named], 10)
        assert (r["found"]["n_words"], r["found"]["n_hit"], r["found"]["items"]) == (count, len(hit), sorted(found))


def test_passages_are_cut_out(spark):
    docs, items = tables(spark)
    clean = d.decontaminate(docs, items)
    assert clean.columns == docs.columns
    rows = {(r["doc_id"], r["text"]): r for r in clean.collect()}
    assert (5, ITEM) not in rows and len(rows) == 6
    assert {(2, "clean words only"), (3, None), (4, ""), (1, "repeated key")} <= set(rows)
    cut = next(t for i, t in rows if i == 1 and t.startswith("Before"))
    assert cut.startswith("Before it. ! And after") and "nobody" not in cut and rows[1, cut]["n_chars"] == len(cut)


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert d.find_items(docs.limit(0), items).count() == 0
    assert {r["found"]["n_hit"] for r in d.find_items(docs, items.limit(0)).collect()} == {0}
