import numpy as np
import pytest
from pyspark.sql import functions as F

from actuaria.operators.ranking import exact_quantiles, running_sums, with_group_position

VALUES = [5, 8, 10, 12, 15, 18, 22, 25, 28, 100]


def test_quantiles_match_linear_interpolation(spark):
    rows = [("a", float(v), f"k{i}") for i, v in enumerate(VALUES)]
    df = spark.createDataFrame(rows, "g string, x double, k string")
    out = {r["p"]: r["q"] for r in exact_quantiles(df, "x", [0.25, 0.5, 0.75, 0.95, 0.99, 0.0, 1.0],
                                                      by=["g"], key=["k"]).collect()}
    assert out[0.25] == pytest.approx(10.5)
    assert out[0.5] == pytest.approx(16.5)
    assert out[0.75] == pytest.approx(24.25)
    assert out[0.95] == pytest.approx(67.6)
    assert out[0.99] == pytest.approx(93.52)
    assert out[0.0] == 5 and out[1.0] == 100


def test_quantiles_many_groups_ties_and_nulls_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in ["A", "B", None, "C"]:
        n = int(rng.integers(1, 400))
        vals = rng.choice([0.0, 1.0, 2.5, 7.0, 100.0], size=n) if g == "B" else rng.lognormal(3, 1, n)
        rows += [(g, float(v), f"{g}-{i}") for i, v in enumerate(vals)]
    rows += [("A", None, "null-row")]
    df = spark.createDataFrame(rows, "g string, x double, k string").repartition(5)
    probs = [0.1, 0.25, 0.5, 0.9, 0.99]
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, "x", probs, by=["g"], key=["k"]).collect()}
    for g in ["A", "B", None, "C"]:
        vals = np.array([r[1] for r in rows if r[0] == g and r[1] is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.quantile(vals, p, method="linear"))


def test_group_position_matches_row_number(spark):
    rows = [(g, float(v % 7), f"id{v:03d}") for v in range(200) for g in (["x"] if v % 3 else ["y", None])]
    df = spark.createDataFrame(rows, "g string, v double, id string")
    got = with_group_position(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "pos", num_partitions=6)
    from pyspark.sql import Window
    expected = df.withColumn("pos", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id").asc())))
    a = sorted((r["g"] or "", r["id"], r["pos"]) for r in got.collect())
    b = sorted((r["g"] or "", r["id"], r["pos"]) for r in expected.collect())
    assert a == b


def test_running_sums_cross_partitions(spark):
    rows = [("g1" if i < 150 else "g2", float(i % 5), 1.0 if i % 2 else 2.0, i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v double, w double, i int")
    out = running_sums(df, ["g"], [F.col("v"), F.col("i")], ["w"], num_partitions=7).collect()
    for g in ["g1", "g2"]:
        mine = sorted([r for r in out if r["g"] == g], key=lambda r: (r["v"], r["i"]))
        acc = 0.0
        for r in mine:
            acc += r["w"]
            assert r["w_cum"] == pytest.approx(acc)


def test_quantiles_after_a_shuffle_match_pandas(spark):
    # Input read back from a shuffle has no fixed row order; positions must still be exact.
    rng = np.random.default_rng(3)
    rows = [(["A", "B", "C", "D"][i % 4], float(rng.lognormal(8, 1)), f"k{i}") for i in range(3000)]
    df = spark.createDataFrame(rows * 2, "g string, x double, k string").dropDuplicates(["k"])
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, "x", [0.5, 0.9], ["g"], ["k"]).collect()}
    for g in "ABCD":
        vals = np.array([r[1] for r in rows if r[0] == g])
        for p in (0.5, 0.9):
            assert got[(g, p)] == pytest.approx(np.quantile(vals, p))
