"""Fingerprints against a plain count of bits, groups against a search of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from actuaria.llm import simhash
from actuaria.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_components(bits, max_bits):
    """By id, the smallest id reachable; ``bits`` maps id to fingerprint."""
    root = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= max_bits and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two three", "A b c D e f a b c d", "é x É\x85 y  z\x0bw q", "x " * 300])
def test_fingerprint_of_odd_texts(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_fingerprint_in_slices(monkeypatch):
    text = " ".join(f"w{i % 37}" for i in range(1000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "SLICE", 7)
    assert simhash.fingerprint(text) == whole == plain_fingerprint(text)


@pytest.mark.parametrize("part_rows", [20_000, 3])
def test_links_lose_no_component(spark, part_rows):
    rng = random.Random(4)
    bits = {}
    for group in range(12):
        at = rng.getrandbits(64)
        for _ in range(8):
            bits[len(bits)] = at
            for _ in range(rng.randint(1, 6)):
                at ^= 1 << rng.randrange(64)
    unique = {b: i for i, b in reversed(bits.items())}
    nodes = spark.createDataFrame([(int(np.uint64(b).astype(np.int64)), i) for b, i in unique.items()], "bits long, node long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.near_links(nodes, part_rows=part_rows)).collect()}
    expected = plain_components({i: b for b, i in unique.items()}, 4)
    assert {i: found.get(i, i) for i in expected} == expected


def test_chain_of_many_nodes(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == dict.fromkeys(range(200), 0) | {900: 900, 901: 900}


def test_groups_of_documents(spark):
    rng = random.Random(2)  # word salad made up for the test
    base = " ".join(f"word{rng.randrange(500)}" for _ in range(400))
    rows = [(3, base), (9, base), (7, base + " end"), (1, "something else entirely here today"), (4, None), (5, ""), (6, " "), (None, base)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    bits = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    expected = plain_components(bits, 4)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected | {None: expected[3]}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == sorted({0, *expected.values()})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_ids_are_judged_by_text(spark):
    rng = random.Random(3)  # word salad made up for the test
    one, two, three = (" ".join(f"word{rng.randrange(500)}" for _ in range(300)) for _ in range(3))
    rows = [(1, one), (1, one), (2, one), (2, two), (3, three), (3, three + " end"), (4, three)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"][:50]) for r in kept) == [(1, one[:50]), (2, two[:50]), (3, three[:50])]


def test_unrelated_text_stays_under_the_id_of_a_near_copy(spark):
    rng = random.Random(5)  # word salad made up for the test
    one, two, three = (" ".join(f"word{rng.randrange(500)}" for _ in range(400)) for _ in range(3))
    near = next(t for n in range(1, 99) if (t := one + " end" * n) and simhash.fingerprint(t) != simhash.fingerprint(one))
    assert (simhash.fingerprint(one) ^ simhash.fingerprint(near)).bit_count() <= simhash.MAX_BITS
    rows = [(3, one), (5, near), (5, two), (6, two), (7, three), (7, three[::-1]), (8, three)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([(3, one), (5, two), (7, three), (7, three[::-1])])
