"""Repeated passages go, everything else stays byte for byte."""

from pyspark.sql import functions as F

from actuaria.llm import line_chunks as lc

PASSAGE = [f"line {i} of a passage that several documents share" for i in range(12)]


def test_chunks_give_the_text_back_and_do_not_shift(spark):
    own = [f"own line {i}" for i in range(7)]
    texts = ["\n".join(PASSAGE), "\n".join(own + PASSAGE), "", "\n\n", "one", None, "a\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", lc.line_chunks(F.col("text")).alias("c")).collect()
    chunks = {r["id"]: r["c"] for r in rows}
    assert chunks[5] is None
    assert [("\n".join(c["text"] for c in chunks[i])) for i in (0, 1, 2, 3, 4, 6)] == [t for t in texts if t is not None]
    assert [c["text"] for c in chunks[1]][-3:] == [c["text"] for c in chunks[0]][-3:]


def test_repeated_passages_stay_once(spark):
    rows = [(5, "\n".join(["first", *PASSAGE, "end"])), (2, "\n".join(["start", "more", *PASSAGE])), (7, "\n".join(PASSAGE + PASSAGE)),
            (8, "only this"), (9, "only this"), (10, None), (11, ""), (None, "x\n\n\n\n\n\n\n\ny")]
    docs = spark.createDataFrame([(i, t, "z", -1) for i, t in rows], "doc_id long, text string, chunk string, n_removed int")
    result = lc.drop_repeated_chunks(docs)
    assert result.columns == docs.columns
    out = {r["doc_id"]: r for r in result.collect()}
    old = dict(rows)
    assert len(out) == len(rows)
    for i in (2, 8, 9, 10, 11, None):
        assert out[i]["text"] == old[i] and out[i]["n_removed"] == 0
    assert out[5]["n_removed"] >= 6 and out[5]["text"].startswith("first") and out[5]["text"].endswith("end")
    assert out[7]["n_removed"] >= 12  # a passage at least
    for i in (5, 7):
        assert len(old[i].split("\n")) - out[i]["n_removed"] == (len(out[i]["text"].split("\n")) if out[i]["text"] else 0)
    assert lc.drop_repeated_chunks(docs.limit(0)).count() == 0


def test_first_place_holds_for_repeated_rows(spark):
    text = "\n".join(PASSAGE)
    out = lc.drop_repeated_chunks(spark.createDataFrame([(1, text), (1, text), (3, text)], "doc_id long, text string")).collect()
    assert sorted(r["n_removed"] > 0 for r in out) == [False, False, True]


def test_short_passages_go_whole(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passages = [[words("a", 60)], [words("b", 26), words("c", 26)], [words("d", 5), "", words("e", 48), "--", words("f", 3)], ["字" * 120]]
    for at, passage in enumerate(passages):
        rows = [(2 * i, "\n".join([f"before {i}", *passage, f"after {i}"])) for i in range(3)]
        out = lc.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
        assert [r["text"] for r in out] == [rows[0][1], "before 1\nafter 1", "before 2\nafter 2"], at
        assert [r["n_removed"] for r in out] == [0, len(passage), len(passage)]


def test_different_texts_with_one_short_hash(spark):
    # Made-up lines; their 64-bit hashes are equal.
    one, other = "KZaAtY3oxxxxxxxxxxxxxxxxxxxxxxxxCsGl7Hn7xxxxxxxxxxxxxxxxxxxxxxxx", "2ZOfDGIPxxxxxxxxxxxxxxxxxxxxxxxx#Fgakz9zxxxxxxxxxxxxxxxxxxxxxxxx"
    assert spark.range(1).select(F.xxhash64(F.lit(one)) == F.xxhash64(F.lit(other))).first()[0] and one != other
    out = lc.drop_repeated_chunks(spark.createDataFrame([(1, one), (2, one), (3, other)], "doc_id long, text string"), min_words=1)
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {1: one, 2: "", 3: other}


def test_passage_that_overlaps_its_own_repeat_stays_once(spark):
    line = "ten words that stand in each of these equal lines"
    out = lc.drop_repeated_chunks(spark.createDataFrame([(1, "\n".join([line] * 20))], "doc_id long, text string")).first()
    assert out["text"] == "\n".join([line] * 5) and out["n_removed"] == 15
