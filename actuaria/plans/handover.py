"""Handover of beneficiaries that arrive as CSV and leave as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.functions.text import nullify_tokens
from actuaria.sources.files import read_csv, write_json
from actuaria.sources.tables import SCHEMAS


def hand_over_beneficiaries(spark: SparkSession, delivered: str, target: str) -> DataFrame:
    """Active beneficiaries from the CSV ``delivered``, each with its policy's total share, written as JSON to ``target``.

    A repeated beneficiary counts once. Texts that stand for a missing value become null; all others pass unchanged.
    Returns the rows as the JSON gives them back.
    """
    rows = read_csv(spark, delivered, SCHEMAS["beneficiarios"]).where("activo").dropDuplicates(["id_beneficiario"])
    rows = nullify_tokens(rows.drop("activo"), ["nombre", "apellido_paterno", "parentesco"])
    totals = rows.groupBy("id_poliza").agg(F.sum("porcentaje").alias("porcentaje_poliza"))
    handed = rows.join(totals, "id_poliza", "left").select(*rows.columns, "porcentaje_poliza")
    write_json(handed, target)
    return spark.read.schema(handed.schema).json(target)
