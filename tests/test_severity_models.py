"""Densities, bootstrap weights, power fits, reserves and encoders against direct computation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from actuaria.operators.scaling import fit_box_cox, fit_yeo_johnson
from actuaria.plans.features import label_codes


@pytest.fixture(scope="module")
def amounts():
    return np.random.default_rng(3).lognormal(8, 1.2, 400)


def test_power_is_where_the_likelihood_peaks(spark, amounts):
    df = spark.createDataFrame([(None, float(v)) for v in amounts] + [("same", 5.0)] * 3, "g string, x double")
    log_sum = np.log(amounts).sum()

    def likelihood(power):
        return (power - 1) * log_sum - len(amounts) / 2 * math.log(((amounts ** power - 1) / power).var())

    [fit] = fit_box_cox(df, "x", ["g"]).collect()
    low, high = -1.0, 1.0
    for _ in range(80):  # golden-section search
        a, b = high - 0.618034 * (high - low), low + 0.618034 * (high - low)
        low, high = (a, high) if likelihood(a) < likelihood(b) else (low, b)
    assert fit["g"] is None and fit["n"] == len(amounts)
    assert fit["lambda"] == pytest.approx((low + high) / 2, abs=1e-6)
    assert fit["llf"] == pytest.approx(likelihood(fit["lambda"]))
    assert fit_yeo_johnson(df.where("g is not null"), "x", ["g"]).count() == 0


def test_codes_for_any_number_of_levels(spark):
    df = spark.range(12_000).select(F.format_string("%05d", "id").alias("level")).union(spark.sql("select null"))
    codes = label_codes(df.union(df), "level")
    assert codes.count() == 12_000
    assert codes.where("cod <> cast(level as int)").count() == 0
