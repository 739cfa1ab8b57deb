"""Fits, outlier counts, scale comparisons and normality of paid amounts against direct computation."""

import math

import numpy as np
import pandas as pd
import pytest
from actuaria.operators.scaling import shapiro_wilk
from actuaria.plans import claim_stats, outlier_jobs, transform_jobs
from actuaria.plans.ingest import ingest_claims


def by_group(frame: pd.DataFrame, keys: list[str]) -> dict:
    """Rows of ``frame`` by their keys, a missing key as None."""
    return {tuple(None if pd.isna(getattr(r, k)) else getattr(r, k) for k in keys): r for r in frame.itertuples(index=False)}


def samples(frame: pd.DataFrame, value: str) -> dict:
    return {None if pd.isna(line) else line: own[value].dropna().to_numpy(float) for line, own in frame.groupby("ramo", dropna=False)}


@pytest.fixture(scope="module")
def claims(spark, odd_dir):
    return ingest_claims(spark, odd_dir).select("ramo", "monto_pagado").toPandas()


@pytest.fixture(scope="module")
def paid(claims):
    return samples(claims[claims.monto_pagado > 0], "monto_pagado")


def log_likelihood(family: str, x: np.ndarray, one: float, two: float) -> float:
    if family == "lognormal":
        return (-np.log(x) - math.log(two * math.sqrt(2 * math.pi)) - ((np.log(x) - one) / two) ** 2 / 2).sum()
    if family == "gamma":
        return ((one - 1) * np.log(x) - x / two - one * math.log(two) - math.lgamma(one)).sum()
    return (math.log(one) + one * math.log(two) - (one + 1) * np.log(x)).sum()


def outside_fences(x: np.ndarray, upper_only: bool = False) -> np.ndarray:
    low, high = np.quantile(x, [0.25, 0.75])
    above = x > high + 1.5 * (high - low)
    return above if upper_only else above | (x < low - 1.5 * (high - low))


def far_from_median(x: np.ndarray) -> np.ndarray:
    away = np.abs(x - np.median(x))
    spread = np.median(away)
    return 0.6745 * away > 3.5 * spread if spread > 0 else np.zeros(len(x), bool)


def test_counts_of_each_outlier_rule(spark, odd_dir, paid):
    got = by_group(outlier_jobs.outlier_summary(spark, odd_dir).toPandas(), ["ramo"])
    assert len(got) == len(paid)
    for line, x in paid.items():
        row = got[line,]
        p99 = np.quantile(x, 0.99)
        flags = {"iqr": outside_fences(x, upper_only=True), "z": np.abs(x - x.mean()) > 3 * x.std(), "mad": far_from_median(x), "p99": x > p99}
        assert (row.n, row.media, row.mediana, row.p99) == (len(x), *map(pytest.approx, (x.mean(), np.median(x), p99)))
        for rule, flag in flags.items():
            assert getattr(row, f"n_{rule}") == flag.sum(), (line, rule)
            assert getattr(row, f"pct_{rule}") == pytest.approx(100 * flag.mean())
        if len(x) > 2:
            assert (row.sd, row.asimetria) == (pytest.approx(x.std(ddof=1)), pytest.approx(pd.Series(x).skew()))


def test_outliers_that_only_another_scale_shows(spark, odd_dir, paid):
    got = by_group(outlier_jobs.outliers_by_scale(spark, odd_dir).toPandas(), ["ramo", "escala"])
    assert len(got) == 4 * len(paid)
    for line, x in paid.items():
        scales = {"original": x, "log": np.log(x), "raiz": np.sqrt(x), "asinh": np.arcsinh(x / np.median(x))}
        for name, v in scales.items():
            row, fences, median = got[line, name], outside_fences(v), far_from_median(v)
            assert (row.n_iqr, row.n_mad) == (fences.sum(), median.sum()), (line, name)
            assert row.nuevos_iqr == (fences & ~outside_fences(x)).sum()
            assert row.nuevos_mad == (median & ~far_from_median(x)).sum()


def test_approximate_quantiles_keep_their_rank(spark, odd_dir, claims):
    known = samples(claims, "monto_pagado")
    accuracy = 20
    got = claim_stats.approx_amount_quantiles(spark, odd_dir, accuracy).toPandas()
    assert sorted(got.p.unique()) == claim_stats.PROBS
    for row in got.itertuples():
        x = known[None if pd.isna(row.ramo) else row.ramo]
        assert row.valor in x
        first, last, wanted = (x < row.valor).sum() + 1, (x <= row.valor).sum(), math.ceil(row.p * len(x))
        assert max(first - wanted, wanted - last) <= math.ceil(len(x) / accuracy)


def test_columns_under_each_scaler(spark, odd_dir):
    values = transform_jobs.policy_values(spark, odd_dir).toPandas().dropna(subset=["valor"])
    got = by_group(transform_jobs.compare_scalers(spark, odd_dir).toPandas(), ["ramo", "columna", "escalador"])
    groups = values.groupby(["ramo", "columna"], dropna=False)
    assert len(got) == 4 * len(groups)
    for (line, column), own in groups:
        x = own.valor.to_numpy(float)
        low, middle, high = np.quantile(x, [0.25, 0.5, 0.75])
        shifts = {"original": (0, 1), "minmax": (x.min(), np.ptp(x)), "standard": (x.mean(), x.std()), "robust": (middle, high - low)}
        for name, (centre, width) in shifts.items():
            v = (x - centre) / (width or 1)
            row = got[None if pd.isna(line) else line, column, name]
            assert (row.media, row.sd, row.minimo, row.maximo) == pytest.approx((v.mean(), v.std(), v.min(), v.max()), rel=1e-6, abs=1e-6)


def test_shape_on_each_scale(spark, odd_dir, claims, paid):
    got = by_group(transform_jobs.compare_transforms(spark, odd_dir).toPandas(), ["ramo", "escala"])
    powers = by_group(transform_jobs.box_cox(spark, odd_dir).withColumnRenamed("lambda", "power").toPandas(), ["ramo"])
    for line, x in samples(claims, "monto_pagado").items():
        if line not in paid:
            continue
        with np.errstate(invalid="ignore", divide="ignore"):
            scales = {"original": x, "log": np.log(np.where(x > 0, x, np.nan)), "log1p": np.log1p(np.where(x > -1, x, np.nan)), "raiz": np.sqrt(x),
                      "cubica": np.cbrt(x), "asinh": np.arcsinh(x / np.median(paid[line]))}
            if (line,) in powers:
                power = powers[line,].power
                scales["boxcox"] = (np.where(x > 0, x, np.nan) ** power - 1) / power
        for name, v in scales.items():
            row, v = got[line, name], pd.Series(v)
            assert (row.n, row.indefinidos) == (v.count(), v.isna().sum()), (line, name)
            assert (row.media, row.mediana) == pytest.approx((v.mean(), v.median()))
            if v.count() > 3:
                assert (row.asimetria, row.curtosis) == pytest.approx((v.skew(), v.kurt()), rel=1e-5, abs=1e-6)


def test_normality_of_a_sample(spark, odd_dir, paid):
    weights = np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])  # Shapiro and Wilk's own example
    assert shapiro_wilk(weights) == pytest.approx((0.78881, 0.00670), abs=2e-4)
    got = by_group(transform_jobs.normality_screen(spark, odd_dir).toPandas(), ["ramo", "escala"])
    assert len(got) == 3 * len(paid)
    for line, x in paid.items():
        for name, scale in (("original", np.asarray), ("log", np.log), ("raiz", np.sqrt)):
            row = got[line, name]
            assert row.n == min(len(x), 500)
            if 3 <= len(x) <= 500:
                assert (row.w, row.p) == pytest.approx(shapiro_wilk(scale(x)), nan_ok=True)
            assert row.normal is None or pd.isna(row.normal) or row.normal == (row.p > 0.05)
