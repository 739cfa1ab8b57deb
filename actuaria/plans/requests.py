"""Validation and underwriting of text request records."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.functions.numeric import is_numeric_text, numeric_or_null
from actuaria.session import run_folder
from actuaria.sources.files import write_parquet
from actuaria.sources.tables import load

# Validation rules, checked in this order; the first failing one names the error.
VALIDATION_RULES = ["prima_no_numerica", "exposicion_no_numerica", "siniestros_no_numericos",
                    "prima_no_positiva", "exposicion_no_positiva"]


def first_error() -> Column:
    """Name of the first validation rule a request fails, null when it passes them all."""
    prima, expo = (numeric_or_null(F.col(c)) for c in ("prima", "dias_exposicion"))
    checks = [~is_numeric_text(F.col("prima")), ~is_numeric_text(F.col("dias_exposicion")),
              ~is_numeric_text(F.col("siniestros_previos")), prima <= 0, expo <= 0]
    error = None
    for name, failed in zip(VALIDATION_RULES, checks):
        error = F.when(failed, F.lit(name)) if error is None else error.when(failed, F.lit(name))
    return error


def validate(df: DataFrame) -> DataFrame:
    """ok flag, first failing rule, parsed numbers and daily rates of each request."""
    prima, expo, sin = (numeric_or_null(F.col(c)) for c in ("prima", "dias_exposicion", "siniestros_previos"))
    out = df.select("id_solicitud", first_error().alias("error"), prima.alias("_p"), expo.alias("_e"),
                    sin.alias("_s"))
    ok = F.col("error").isNull()
    return out.select("id_solicitud", ok.alias("ok"), "error",
                      F.when(ok, F.col("_p")).alias("prima"), F.when(ok, F.col("_e")).alias("dias_exposicion"),
                      F.when(ok, F.col("_s")).alias("siniestros"),
                      F.when(ok, F.col("_s") / F.col("_e")).alias("siniestros_por_dia"),
                      F.when(ok, F.col("_p") / F.col("_e")).alias("prima_por_dia"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Requests that fail validation, with every field as received and the first error."""
    return raw.withColumn("error", first_error()).where(F.col("error").isNotNull())


def validate_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed request fields, the first failing rule and daily rates.

    The rejected rows, as received and with their error, are written to the
    quarantine table ``out_dir/cuarentena``.
    """
    out = out_dir or run_folder(spark, "validate_requests")
    raw = load(spark, data_dir, "solicitudes")
    write_parquet(quarantine(raw), os.path.join(out, "cuarentena"))
    return validate(raw)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of a validation run and premium statistics of the valid records."""
    v = validate(load(spark, data_dir, "solicitudes"))
    return v.agg(F.count(F.lit(1)).alias("total"), F.count_if("ok").alias("validos"),
                 F.count_if(~F.col("ok")).alias("fallidos"), F.avg("prima").alias("prima_media"),
                 F.stddev_pop("prima").alias("prima_sd"), F.avg("siniestros_por_dia").alias("frecuencia_media"))


# Underwriting rules in order: decision, reason, condition over the parsed fields.
def underwriting_rules():
    e, imc, suma, sin, pad = (F.col(c) for c in ("_edad", "_imc", "_suma", "_sin", "_pad"))
    return [
        ("RECHAZAR", "edad_fuera_rango", (e < 18) | (e > 70)),
        ("RECHAZAR", "imc_extremo", imc >= 40),
        ("RECHAZAR", "siniestros_excesivos", sin >= 4),
        ("REVISAR", "edad_y_suma", (e >= 55) & (suma > 2_000_000)),
        ("REVISAR", "imc_y_padecimientos", (imc >= 30) & pad),
        ("REVISAR", "siniestros_frecuentes", sin >= 2),
    ]


def stricter_claim_rules():
    """A proposed rule set: three earlier claims decline, and BMI no longer does."""
    e, imc, suma, sin, pad = (F.col(c) for c in ("_edad", "_imc", "_suma", "_sin", "_pad"))
    return [
        ("RECHAZAR", "edad_fuera_rango", (e < 18) | (e > 70)),
        ("RECHAZAR", "siniestros_excesivos", sin >= 3),
        ("REVISAR", "edad_y_suma", (e >= 55) & (suma > 1_000_000)),
        ("REVISAR", "imc_alto", imc >= 35),
        ("REVISAR", "padecimientos_y_suma", pad & (suma > 500_000)),
    ]


def parse_requests(df: DataFrame) -> DataFrame:
    """``df`` with the fields that underwriting rules read as numbers and flags; unreadable ones are null."""
    pad_txt = F.lower(F.trim(F.col("padecimientos_previos")))
    return df.withColumns({"_edad": numeric_or_null(F.col("edad")), "_imc": numeric_or_null(F.col("imc")),
                           "_suma": numeric_or_null(F.col("suma_asegurada")),
                           "_sin": numeric_or_null(F.col("siniestros_previos")),
                           "_pad": F.when(pad_txt == "si", True).when(pad_txt == "no", False)})


def decide(rules: list[tuple[str, str, Column]]) -> tuple[Column, Column]:
    """Decision and reason of the first rule that holds; a condition with a null input does not."""
    decision, motivo = F.lit("ACEPTAR"), F.lit(None).cast("string")
    for dec, reason, cond in reversed(rules):
        fired = F.coalesce(cond, F.lit(False))
        decision, motivo = F.when(fired, dec).otherwise(decision), F.when(fired, reason).otherwise(motivo)
    return decision, motivo


def underwrite(df: DataFrame) -> DataFrame:
    decision, motivo = decide(underwriting_rules())
    return parse_requests(df).select("id_solicitud", decision.alias("decision"), motivo.alias("motivo"))


STRICTNESS = ["ACEPTAR", "REVISAR", "RECHAZAR"]


def underwriting_rule_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What the proposed underwriting rules would decide for each request, beside today's decision.

    The number of requests per line and pair of decisions goes to ``out_dir/cambios_por_ramo``.
    """
    out = out_dir or run_folder(spark, "underwriting_rule_comparison")
    rank = lambda c: F.array_position(F.array(*[F.lit(d) for d in STRICTNESS]), F.col(c))
    change = F.when(rank("nueva") > rank("actual"), "mas_estricta").when(rank("nueva") < rank("actual"), "mas_flexible") \
        .otherwise("igual")
    both = parse_requests(load(spark, data_dir, "solicitudes")) \
        .select("id_solicitud", "ramo", decide(underwriting_rules())[0].alias("actual"),
                decide(stricter_claim_rules())[0].alias("nueva")).withColumn("cambio", change)
    write_parquet(both.groupBy("ramo", "actual", "nueva").agg(F.count(F.lit(1)).alias("n")), os.path.join(out, "cambios_por_ramo"))
    return both.drop("ramo")


def decision_counts(decisions: DataFrame) -> DataFrame:
    """Requests per decision and reason (a null reason is its own group)."""
    return decisions.groupBy("decision", "motivo").agg(F.count(F.lit(1)).alias("n"))


def underwrite_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decision and reason of the first matching underwriting rule for every request.

    The number of requests per decision and reason is written to
    ``out_dir/decisiones_por_motivo`` as a side report.
    """
    out = out_dir or run_folder(spark, "underwrite_requests")
    decisions = underwrite(load(spark, data_dir, "solicitudes"))
    write_parquet(decision_counts(decisions), os.path.join(out, "decisiones_por_motivo"))
    return decisions

VALIDATION_SUMMARY_SQL = """
WITH t AS (SELECT CASE WHEN regexp_full_match(trim(prima), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN trim(prima)::DOUBLE END AS p,
    CASE WHEN regexp_full_match(trim(dias_exposicion), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN trim(dias_exposicion)::DOUBLE END AS e,
    CASE WHEN regexp_full_match(trim(siniestros_previos), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN trim(siniestros_previos)::DOUBLE END AS s FROM solicitudes),
v AS (SELECT *, coalesce(p > 0 AND e > 0 AND s IS NOT NULL, false) AS ok FROM t)
SELECT count(*) AS total, count(*) FILTER (WHERE ok) AS validos, count(*) FILTER (WHERE NOT ok) AS fallidos, avg(p) FILTER (WHERE ok) AS prima_media,
  stddev_pop(p) FILTER (WHERE ok) AS prima_sd, avg(s / e) FILTER (WHERE ok) AS frecuencia_media FROM v
"""
