"""Policies and claims without a line of business are a group of their own in every report per line."""

from pyspark.sql import functions as F

from actuaria.plans import claim_stats, reports
from actuaria.plans.ingest import ingest_claims, master_table


def of_null_line(df):
    return df.where("ramo is null").collect()


def test_interval_is_as_wide_as_the_standard_error_says(spark, odd_dir):
    paid = ingest_claims(spark, odd_dir).where("monto_pagado > 0").groupBy("ramo") \
        .agg((F.stddev_samp("monto_pagado") / F.sqrt(F.count(F.lit(1)))).alias("se"))
    se = {r["ramo"]: r["se"] for r in paid.collect()}
    for r in claim_stats.bootstrap_mean_interval(spark, odd_dir).collect():
        for end, side in ((r["li"], -1.96), (r["ls"], 1.96)):
            assert abs(end - r["media"] - side * se[r["ramo"]]) < 0.25 * se[r["ramo"]]


def test_sketch_is_exact_for_small_groups(spark, odd_dir):
    exact = {r["ramo"]: r["titulares"] for r in reports.distinct_counts(spark, odd_dir).where("ramo is not null").collect()}
    assert {r["ramo"]: r["titulares"] for r in reports.approx_distinct_counts(spark, odd_dir).collect()} == exact
