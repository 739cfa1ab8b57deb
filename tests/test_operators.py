"""Distributed operators against local brute force on small rows built here, odd rows included."""

import math

import numpy as np
import pytest
from actuaria.operators.outliers import iqr_flag, with_iqr_fences, with_mad_score
from actuaria.operators.scaling import fit_box_cox


def _knn_brute(rows, cols, k):
    """Exact NaN-aware KNN fill per segment, by comparing every recipient with every donor."""
    out = {}
    segments = {r[1] for r in rows}
    for seg in segments:
        part = [r for r in rows if r[1] == seg]
        data = np.array([[np.nan if v is None else v for v in r[2:]] for r in part], dtype=float)
        mu = np.nanmean(data, axis=0)
        sd = np.nanstd(data, axis=0)
        sd = np.where(np.isnan(sd) | (sd == 0), 1.0, sd)
        z = (data - mu) / sd
        for i, r in enumerate(part):
            filled = list(r[2:])
            for t, c in enumerate(cols):
                if r[2 + t] is not None:
                    continue
                others = [j for j in range(len(cols)) if j != t]
                cands = []
                for d, s in enumerate(part):
                    if s[2 + t] is None:
                        continue
                    shared = [j for j in others if not np.isnan(z[i, j]) and not np.isnan(z[d, j])]
                    if not shared:
                        continue
                    sq = sum((z[i, j] - z[d, j]) ** 2 for j in shared)
                    cands.append((math.sqrt(len(cols) / len(shared) * sq), s[0], s[2 + t]))
                cands.sort(key=lambda x: (x[0], x[1]))
                if cands:
                    filled[t] = float(np.mean([v for _, _, v in cands[:k]]))
            out[r[0]] = filled
    return out


def test_iqr_and_mad_match_numpy_per_group(spark):
    rng = np.random.default_rng(11)
    rows = [("a", float(v), f"a{i}") for i, v in enumerate(rng.lognormal(8, 1, 300))]
    rows += [("b", float(v), f"b{i}") for i, v in enumerate([1.0] * 50 + [2.0, 3.0, 500.0])]
    rows += [("a", None, "a-null")]
    df = spark.createDataFrame(rows, "g string, x double, k string")
    fences = with_iqr_fences(df, "x", ["g"], ["k"]).withColumn("out", iqr_flag("x"))
    fences = with_mad_score(fences, "x", ["g"], ["k"]).collect()
    for g in ("a", "b"):
        x = np.array([r[1] for r in rows if r[0] == g and r[1] is not None])
        q1, q3 = np.percentile(x, [25, 75])
        med = np.median(x)
        mad = np.median(np.abs(x - med))
        for r in (r for r in fences if r["g"] == g and r["x"] is not None):
            assert r["lim_inf"] == pytest.approx(q1 - 1.5 * (q3 - q1))
            assert r["out"] == bool(r["x"] < q1 - 1.5 * (q3 - q1) or r["x"] > q3 + 1.5 * (q3 - q1))
            if mad > 0:
                assert r["m"] == pytest.approx(0.6745 * (r["x"] - med) / mad)
            else:
                assert r["m"] is None
    assert [r["out"] for r in fences if r["x"] is None] == [False]


def _box_cox_llf(x, lam):
    y = np.log(x) if abs(lam) < 1e-12 else (x ** lam - 1) / lam
    return (lam - 1) * np.log(x).sum() - len(x) / 2 * np.log(y.var())


def test_box_cox_finds_the_likelihood_maximum(spark):
    rng = np.random.default_rng(5)
    groups = {"lognormal": rng.lognormal(2, 0.6, 2000), "square": rng.normal(20, 3, 2000) ** 2}
    rows = [(g, float(v)) for g, xs in groups.items() for v in xs] + [("square", None), ("square", -1.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    fit = {r["g"]: r["lambda"] for r in fit_box_cox(df, "x", ["g"]).collect()}
    for g, xs in groups.items():
        grid = np.linspace(-5, 5, 20001)
        best = grid[np.argmax([_box_cox_llf(xs, lam) for lam in grid])]
        assert fit[g] == pytest.approx(best, abs=2e-3)
    assert fit["lognormal"] == pytest.approx(0.0, abs=0.1)
    assert fit["square"] == pytest.approx(0.5, abs=0.1)
