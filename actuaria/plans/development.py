"""Claims development: what claims that are not reported yet will cost."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actuaria.functions.dates import as_of_lit
from actuaria.operators.params import join_params
from actuaria.plans.ingest import ingest_claims
from actuaria.session import run_folder
from actuaria.sources.files import publish_parquet

CLOSING_DATE = "2025-12-31"


def development_triangle(claims: DataFrame, closing_date: str = CLOSING_DATE) -> DataFrame:
    """(ramo, anio, retraso, acumulado): claimed amounts by occurrence year, reported within so many years.

    Only claims that occurred and were reported by the closing date count, and only delays known by then have a row.
    """
    last, closing = int(closing_date[:4]), as_of_lit(closing_date)
    year = F.year("fecha_ocurrencia")
    by_delay = claims.where((F.col("fecha_ocurrencia") <= closing) & (F.col("fecha_reporte") <= closing)) \
        .groupBy("ramo", year.alias("anio"), F.greatest(F.year("fecha_reporte") - year, F.lit(0)).alias("retraso")) \
        .agg(F.sum(F.coalesce("monto_reclamado", F.lit(0.0))).alias("monto"))
    grid = by_delay.select("ramo", "anio").distinct().withColumn("retraso", F.explode(F.sequence(F.lit(0), last - F.col("anio"))))
    so_far = Window.partitionBy("ramo", "anio").orderBy("retraso")
    return join_params(grid, by_delay, ["ramo", "anio", "retraso"]) \
        .select("ramo", "anio", "retraso", F.sum(F.coalesce("monto", F.lit(0.0))).over(so_far).alias("acumulado"))


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """Reported and ultimate cost of each line and occurrence year; a year develops as the earlier ones did."""
    years = Window.partitionBy("ramo", "anio").orderBy("retraso")
    steps = triangle.withColumn("siguiente", F.lead("acumulado").over(years)).where("siguiente is not null") \
        .groupBy("ramo", "retraso").agg(F.sum("siguiente").alias("despues"), F.sum("acumulado").alias("antes")) \
        .withColumn("paso", F.coalesce(F.try_divide("despues", "antes"), F.lit(1.0)))
    to_come = Window.partitionBy("ramo").orderBy(F.desc("retraso"))  # one row a delay
    factors = steps.select("ramo", "retraso", F.product("paso").over(to_come).alias("factor"))
    latest = triangle.groupBy("ramo", "anio").agg(F.max("retraso").alias("retraso"),
                                                  F.max_by("acumulado", "retraso").alias("reportado"))
    factor = F.coalesce("factor", F.lit(1.0))
    return join_params(latest, factors, ["ramo", "retraso"]) \
        .select("ramo", "anio", "reportado", factor.alias("factor"), (F.col("reportado") * factor).alias("ultimo")) \
        .withColumn("ibnr", F.round(F.col("ultimo") - F.col("reportado"), 2))


def claims_development(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cost of claims incurred but not yet reported, per line and occurrence year, by chain ladder.

    The triangle it rests on goes to ``out_dir/triangulo``.
    """
    out = out_dir or run_folder(spark, "claims_development")
    return chain_ladder(publish_parquet(development_triangle(ingest_claims(spark, data_dir)), os.path.join(out, "triangulo")))
