"""Claim severity over the last twelve months, from stored monthly summaries that merge.

A summary holds the number of paid claims, a KLL sketch of their amounts and a theta sketch of their
policies. A new month adds its own summaries. No earlier claim is read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.plans.ingest import ingest_claims
from actuaria.session import run_folder
from actuaria.sources.files import publish_parquet

MONTHS = 12
PROBS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
#: Ranks are off by well under 0.5% of the claims, also after merging.
AMOUNTS_K = 1600
#: Base-2 logarithm of the ids a policy sketch keeps: exact below 65,536 policies, then off by about 0.4%.
POLICIES_K = 16


def monthly_summaries(claims: DataFrame) -> DataFrame:
    """(ramo, mes, siniestros, montos, polizas) of paid claims with a date of loss."""
    return claims.where("monto_pagado > 0 and fecha_ocurrencia is not null") \
        .groupBy("ramo", F.trunc("fecha_ocurrencia", "month").alias("mes")).agg(
            F.count(F.lit(1)).alias("siniestros"), F.kll_sketch_agg_double("monto_pagado", F.lit(AMOUNTS_K)).alias("montos"),
            F.theta_sketch_agg("id_poliza", F.lit(POLICIES_K)).alias("polizas"))


def rolling_year(summaries: DataFrame, months: int = MONTHS) -> DataFrame:
    """For each line and month from its first to its last summary: claims, policies and percentiles of the ``months`` up to it."""
    lines = summaries.groupBy("ramo").agg(F.min("mes").alias("first"), F.max("mes").alias("last"))
    calendar = lines.select(F.col("ramo").alias("_ramo"), F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("_mes"))
    serves = summaries.withColumn("serves", F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("mes", i))))
    merged = serves.groupBy("ramo", "serves").agg(
        F.sum("siniestros").alias("siniestros"), F.kll_merge_agg_double("montos", F.lit(AMOUNTS_K)).alias("montos"),
        F.theta_sketch_estimate(F.theta_union_agg("polizas", F.lit(POLICIES_K))).alias("polizas"))
    percentile = lambda p: F.when(F.col("siniestros") > 0, F.kll_sketch_get_quantile_double("montos", F.lit(p)))
    return calendar.join(merged, F.col("ramo").eqNullSafe(F.col("_ramo")) & (F.col("serves") == F.col("_mes")), "left").select(
        F.col("_ramo").alias("ramo"), F.col("_mes").alias("mes"), F.coalesce("siniestros", F.lit(0)).alias("siniestros"),
        F.coalesce("polizas", F.lit(0)).cast("long").alias("polizas"), *[percentile(p).alias(name) for name, p in PROBS.items()])


def rolling_year_severity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Severity percentiles and policies with claims over twelve months. The summaries go to ``out_dir/resumen_mensual``."""
    out = out_dir or run_folder(spark, "rolling_year_severity")
    return rolling_year(publish_parquet(monthly_summaries(ingest_claims(spark, data_dir)), os.path.join(out, "resumen_mensual")))
