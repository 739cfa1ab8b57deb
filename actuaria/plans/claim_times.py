"""When in the day losses occur, from the times that first notices of loss report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.plans.ingest import ingest_claims, over_clean_tables
from actuaria.sources.tables import load

NIGHT_ENDS = 6
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"


def hour_of_day(time: Column) -> Column:
    """The hour of a padded or unpadded ``HH:MM`` time; impossible times and other forms give null."""
    text = F.trim(time)
    return F.when(text.rlike(TIME_OF_DAY), F.left(text, F.lit(2)).try_cast("int"))


def claim_hours(claims: DataFrame, notices: DataFrame) -> DataFrame:
    """``claims`` with ``hora`` and ``madrugada`` (midnight to six) of the loss; null without a notice or a valid time.

    A repeated notice counts once. Where notices of a claim differ, the earliest valid hour counts.
    """
    hours = notices.groupBy("id_siniestro").agg(F.min(hour_of_day(F.col("hora_ocurrencia"))).alias("hora"))
    return claims.join(hours, "id_siniestro", "left").withColumn("madrugada", F.col("hora") < NIGHT_ENDS)


def claim_night_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of loss and night flag of every claim: id_siniestro, hora, madrugada."""
    return claim_hours(ingest_claims(spark, data_dir), load(spark, data_dir, "avisos_siniestro")) \
        .select("id_siniestro", "hora", "madrugada")


def claims_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per line and hour of loss, with their share of the line's claims, mean paid amount and the night share of the line.

    Claims without a known hour form a row with a null hour. They count in no share.
    """
    timed = claim_hours(ingest_claims(spark, data_dir), load(spark, data_dir, "avisos_siniestro"))
    hours = timed.groupBy("ramo", "hora", "madrugada").agg(F.count(F.lit(1)).alias("siniestros"), F.avg("monto_pagado").alias("monto_medio"))
    lines = hours.where("hora is not null").groupBy(F.col("ramo").alias("_ramo")).agg(
        F.sum("siniestros").alias("_n"), F.sum(F.when(F.col("madrugada"), F.col("siniestros")).otherwise(0)).alias("_night"))
    return hours.join(lines, F.col("ramo").eqNullSafe(F.col("_ramo")), "left").select(
        "ramo", "hora", "madrugada", "siniestros", F.when(F.col("hora").isNotNull(), F.col("siniestros") / F.col("_n")).alias("participacion"),
        "monto_medio", (F.col("_night") / F.col("_n")).alias("participacion_madrugada"))


# ---- reference SQL (DuckDB) used to test the jobs above ---------------------------------

_TIMED = """
, t AS (SELECT id_siniestro, min(CASE WHEN regexp_full_match(trim(hora_ocurrencia), '([01][0-9]|2[0-3]):[0-5][0-9]')
          THEN trim(hora_ocurrencia)[1:2]::INTEGER END) AS hora FROM avisos_siniestro GROUP BY id_siniestro)
"""

CLAIM_NIGHT_FLAGS_SQL = over_clean_tables(_TIMED + "SELECT c.id_siniestro, hora, hora < 6 AS madrugada FROM c LEFT JOIN t USING (id_siniestro)")

CLAIMS_BY_HOUR_SQL = over_clean_tables(_TIMED + """
SELECT ramo, hora, hora < 6 AS madrugada, count(*) AS siniestros,
  CASE WHEN hora IS NOT NULL THEN count(*) / sum(count(hora)) OVER (PARTITION BY ramo) END AS participacion,
  avg(monto_pagado) AS monto_medio,
  sum(count(*) FILTER (WHERE hora < 6)) OVER (PARTITION BY ramo) / nullif(sum(count(hora)) OVER (PARTITION BY ramo), 0) AS participacion_madrugada
FROM c LEFT JOIN t USING (id_siniestro) GROUP BY ramo, hora
""")
