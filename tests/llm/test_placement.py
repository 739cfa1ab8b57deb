"""Shards, source mixing and url verdicts."""

from collections import Counter

import pytest

from actuaria.llm import mixing, sharding, url_filter


def test_slots_are_even_and_stable():
    names = sharding.shard_names(20)
    before = sharding.fill_slots(names, 5003)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    after = sharding.fill_slots(names[:-1], 5003)
    moved = sum(a != b for a, b in zip(before, after))
    assert moved < 2.2 * 5003 / 20
    for shards, size in ((names, 5004), (["a", "a"], 7), ([], 7), (names, 7)):
        with pytest.raises(ValueError):
            sharding.fill_slots(shards, size)


def test_every_row_gets_a_shard(spark):
    docs = spark.createDataFrame([(i if i % 3 else None, f"t{i}", "old") for i in range(300)] + [(1, "t1", "old")] * 2, "doc_id long, text string, shard string")
    rows = sharding.assign_shards(docs, sharding.shard_names(8), size=101).collect()
    assert len(rows) == 302 and "old" not in {r["shard"] for r in rows}
    assert len({r["shard"] for r in rows if r["doc_id"] is None}) == 8 and len({r["shard"] for r in rows if r["doc_id"] == 1}) == 1
    assert sharding.assign_shards(docs.limit(0), ["a"], size=2).columns == ["doc_id", "text", "slot", "shard"]


def test_written_shards_hold_all_rows(spark, scratch_dir):
    placed = sharding.assign_shards(spark.range(500).withColumnRenamed("id", "doc_id"), sharding.shard_names(4), size=101)
    sharding.write_shards(placed, f"{scratch_dir}/shards", 2)
    assert sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/shards").select(placed.columns).collect())) == sorted(map(tuple, placed.collect()))


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 1, "b": 1}, {"a": 0.5, "b": 0.3, "c": 0.19, "d": 0.01}, {str(i): i + 1 for i in range(40)}])
def test_no_source_is_a_block_away_from_its_share(weights):
    shares = mixing.slots_of_round(weights, 500)
    slots, seen = sum(shares.values()), Counter()
    assert slots == 500 and min(shares.values()) >= 1
    for at, name in enumerate(mixing.fair_round(shares), 1):
        seen[name] += 1
        assert all(abs(seen[s] * slots - at * n) < slots for s, n in shares.items())
    assert seen == shares


def test_mix_keeps_all_rows_and_the_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 4 else None) for i in range(4000)] + [(9001, None, "big"), (9002, "", "odd"), (9002, "", "odd"), (None, "y", "odd")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, slot int")
    mixed = mixing.mix_sources(docs, {"big": 0.5, None: 0.5}, block_chars=100, slots=100)
    assert mixed.columns == ["doc_id", "text", "source", "block", "slot"]
    out = mixed.collect()
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in out) == sorted((r[0] or -1, r[1] or "") for r in rows)
    assert [r["slot"] for r in out] == sorted(r["slot"] for r in out)
    for end in (200, 700, 1500):  # until the smaller source runs out
        chars = Counter()
        for r in out[:end]:
            chars[r["source"]] += len(r["text"] or "")
        assert abs(chars["big"] - chars[None]) <= 400
    assert mixing.mix_sources(docs.limit(0)).count() == 0


VERDICTS = [
    ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/de/", "example.net", "/de/", "net/", "block"),
    ("https://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
    ("https://m.example.com/de/adult", "m.example.com", "/de/adult", "example.com/de/", "block"),
    ("http://casino.org/fr/a", "casino.org", "/fr/a", "org/fr/", "allow"),
    ("http://casinos.org/", "casinos.org", "/", None, "allow"),
    ("http://big-casino.org/", "big-casino.org", "/", None, "block"),
    ("http://free.org/free#free", "free.org", "/free", None, "allow"),
    ("http://free-bets.org", "free-bets.org", "", None, "block"),
    ("http://x.net", "x.net", "", None, "allow"),
    ("http://x.org?a=http://y.net/", "x.org", "", None, "allow"),
    ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, v[0], "w") for i, v in enumerate(VERDICTS)], "page_id long, url string, host string")
    out = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [(r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in out] == VERDICTS
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
