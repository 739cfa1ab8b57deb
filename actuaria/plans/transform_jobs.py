"""Scaling, stabilising transforms, power fits, Q-Q fits and normality screens."""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.functions.numeric import clip, div, hash_uniform
from actuaria.operators.params import join_params
from actuaria.operators.ranking import attach_quantiles, quantile_params, with_group_position
from actuaria.operators.scaling import (apply_scaler, box_cox_expr, fit_box_cox, fit_minmax, fit_robust, fit_standard,
                                        fit_yeo_johnson, minmax_scale, normal_ppf, robust_scale, scale_long,
                                        shapiro_wilk, standard_scale, undo_scaler, yeo_johnson_expr)
from actuaria.operators.stats import corrected_kurt, corrected_skew, least_squares
from actuaria.plans.claim_stats import positive_paid
from actuaria.plans.ingest import ingest_claims, ingest_policies, over_clean_tables
from actuaria.plans.outlier_jobs import medical_records
from actuaria.session import reuse, run_folder
from actuaria.sources.files import publish_parquet

SCALED_COLUMNS = ["edad", "suma_asegurada", "prima_total", "num_renovaciones"]


def policy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id_poliza, ramo, columna, valor) of the numeric policy fields that the scalers work on."""
    return reuse(scale_long(ingest_policies(spark, data_dir), SCALED_COLUMNS, ["ramo"], "id_poliza"))


def _scaled(df: DataFrame) -> DataFrame:
    return df.select("id_poliza", "columna", "valor", "escalado")


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaling of policy numeric fields within each line."""
    return _scaled(minmax_scale(policy_values(spark, data_dir), ["ramo"]))


def standard_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardisation by line mean and population SD."""
    return _scaled(standard_scale(policy_values(spark, data_dir), ["ramo"]))


def robust_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling by line median and interquartile range."""
    return _scaled(robust_scale(policy_values(spark, data_dir), ["ramo"], "id_poliza"))


def holdout_scaling(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Medical record fields under three scalers fitted on the training records, and the values got back from them.

    A fifth of the records is held out. The fitted parameters go to ``out_dir/escaladores``, and all
    records are scaled from that table. ``out_dir/restauracion`` has, for each column and scaler, the
    largest difference between a value and what undoing its scaling gives.
    """
    out = out_dir or run_folder(spark, "holdout_scaling")
    split = F.when(F.pmod("id_expediente", F.lit(5)) == 0, "test").otherwise("train")
    records = medical_records(spark, data_dir).withColumn("split", split)
    rows = reuse(scale_long(records, ["edad", "imc", "hijos", "gasto"], ["split"], "id_expediente"))
    train, by = rows.where("split = 'train'"), ["columna"]
    fits = {"minmax": fit_minmax(train, by), "estandar": fit_standard(train, by), "robusto": fit_robust(train, by, "id_expediente")}
    named = [fit.withColumn("escalador", F.lit(name)) for name, fit in fits.items()]
    saved = publish_parquet(reduce(DataFrame.unionByName, named).coalesce(1), os.path.join(out, "escaladores"))
    for name in fits:
        params = saved.where(F.col("escalador") == name).drop("escalador")
        rows = undo_scaler(apply_scaler(rows, params, by, name), params, by, name, f"{name}_restaurado")
    errors = rows.groupBy("columna").agg(*[F.max(F.abs(F.col(f"{name}_restaurado") - F.col("valor"))).alias(name) for name in fits])
    publish_parquet(errors, os.path.join(out, "restauracion"))
    return rows.select("id_expediente", "columna", "split", "valor", *fits, F.round("robusto_restaurado", 6).alias("restaurado"))


def compare_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population SD, min and max of each column under each scaler, per line."""
    long = policy_values(spark, data_dir)
    parts = [long.select("ramo", "columna", F.lit("original").alias("escalador"), F.col("valor").alias("v")),
             minmax_scale(long, ["ramo"]).select("ramo", "columna", F.lit("minmax").alias("escalador"),
                                                 F.col("escalado").alias("v")),
             standard_scale(long, ["ramo"]).select("ramo", "columna", F.lit("standard").alias("escalador"),
                                                   F.col("escalado").alias("v")),
             robust_scale(long, ["ramo"], "id_poliza").select("ramo", "columna", F.lit("robust").alias("escalador"),
                                                              F.col("escalado").alias("v"))]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.where(F.col("v").isNotNull()).groupBy("ramo", "columna", "escalador").agg(
        F.avg("v").alias("media"), F.stddev_pop("v").alias("sd"), F.min("v").alias("minimo"),
        F.max("v").alias("maximo"))


def log_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln, log1p and signed log of paid amounts and of the paid-minus-claimed difference."""
    c = ingest_claims(spark, data_dir)
    x = F.col("monto_pagado")
    s = F.col("monto_pagado") - F.col("monto_reclamado")
    return c.select("id_siniestro", F.when(x > 0, F.ln(x)).alias("ln_x"), F.when(x >= -1, F.log1p(x)).alias("log1p_x"),
                    (F.signum(s) * F.log1p(F.abs(s))).alias("slog_s"))


def root_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square root, signed cube root and arcsine-root of paid amounts and payout shares."""
    c = ingest_claims(spark, data_dir)
    x = F.col("monto_pagado")
    s = F.col("monto_pagado") - F.col("monto_reclamado")
    p = div(F.col("monto_pagado"), F.col("monto_reclamado"))
    return c.select("id_siniestro", F.sqrt(clip(x, 0.0)).alias("raiz"), F.cbrt(s).alias("cubica"),
                    F.asin(F.sqrt(clip(p, 0.0, 1.0))).alias("asin_raiz"))


def asinh_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """asinh of paid amounts, unscaled and scaled by the line's median positive payment."""
    c = ingest_claims(spark, data_dir).where(F.col("monto_pagado").isNotNull()) \
        .select("id_siniestro", "ramo", "monto_pagado")
    med, bounded = quantile_params(c.where(F.col("monto_pagado") > 0), "monto_pagado", {"c": 0.5}, ["ramo"],
                                   ["id_siniestro"])
    out = join_params(c, med, ["ramo"], bounded=bounded)
    return out.select("id_siniestro", "ramo", "c", F.asinh("monto_pagado").alias("asinh_1"),
                      F.asinh(div(F.col("monto_pagado"), F.col("c"))).alias("asinh_c"))


def paid_positive_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return reuse(positive_paid(spark, data_dir).select("id_siniestro", "ramo", "monto_pagado"))


def box_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Box-Cox power of positive paid amounts per line, with skewness before and after."""
    base = paid_positive_base(spark, data_dir)
    fit = fit_box_cox(base, "monto_pagado", ["ramo"])
    rows = join_params(base, fit.select("ramo", "lambda"), ["ramo"], how="inner")
    sk = rows.groupBy("ramo").agg(F.skewness("monto_pagado").alias("skew_antes"),
                                  F.skewness(box_cox_expr(F.col("monto_pagado"), F.col("lambda"))).alias("skew_despues"))
    return join_params(fit, sk, ["ramo"], how="inner").select("ramo", F.col("n").cast("long").alias("n"), "lambda", "llf", "skew_antes",
                                       "skew_despues")


def yeo_johnson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson power of paid minus reserved per line, with standardising constants."""
    c = ingest_claims(spark, data_dir)
    base = reuse(c.where(F.col("monto_pagado").isNotNull() & F.col("monto_reservado").isNotNull())
                 .select("ramo", (F.col("monto_pagado") - F.col("monto_reservado")).alias("x")))
    fit = fit_yeo_johnson(base, "x", ["ramo"])
    rows = join_params(base, fit.select("ramo", "lambda"), ["ramo"], how="inner")
    y = yeo_johnson_expr(F.col("x"), F.col("lambda"))
    st = rows.groupBy("ramo").agg(F.avg(y).alias("media"), F.stddev_pop(y).alias("sd"))
    return join_params(fit, st, ["ramo"], how="inner").select("ramo", F.col("n").cast("long").alias("n"), "lambda", "media", "sd")


def compare_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, corrected skewness and kurtosis and undefined count on each scale, per line."""
    c = reuse(ingest_claims(spark, data_dir).where(F.col("monto_pagado").isNotNull())
              .select("id_siniestro", "ramo", "monto_pagado"))
    med, b1 = quantile_params(c.where(F.col("monto_pagado") > 0), "monto_pagado", {"_c": 0.5}, ["ramo"],
                              ["id_siniestro"])
    fit = fit_box_cox(c, "monto_pagado", ["ramo"]).select("ramo", F.col("lambda").alias("_lam"))
    rows = join_params(join_params(c, med, ["ramo"], bounded=b1), fit, ["ramo"])
    x = F.col("monto_pagado")
    scales = F.explode(F.array(
        F.struct(F.lit("original").alias("escala"), x.alias("v")),
        F.struct(F.lit("log").alias("escala"), F.when(x > 0, F.ln(x)).alias("v")),
        F.struct(F.lit("log1p").alias("escala"), F.when(x > -1, F.log1p(x)).alias("v")),
        F.struct(F.lit("raiz").alias("escala"), F.when(x >= 0, F.sqrt(x)).alias("v")),
        F.struct(F.lit("cubica").alias("escala"), F.cbrt(x).alias("v")),
        F.struct(F.lit("asinh").alias("escala"), F.asinh(div(x, F.col("_c"))).alias("v")),
        F.struct(F.lit("boxcox").alias("escala"), F.when(x > 0, box_cox_expr(x, F.col("_lam"))).alias("v"))))
    long = reuse(rows.select("id_siniestro", "ramo", scales.alias("s")).select("id_siniestro", "ramo", "s.*"))
    by = ["ramo", "escala"]
    g = long.groupBy(*by).agg(F.count("v").alias("n"), F.count_if(F.col("v").isNull()).alias("indefinidos"),
                              F.avg("v").alias("media"), corrected_skew(F.col("v")).alias("asimetria"),
                              corrected_kurt(F.col("v")).alias("curtosis"))
    q, b2 = quantile_params(long, "v", {"mediana": 0.5}, by, ["id_siniestro"])
    out = join_params(g, q, by, bounded=b2)
    return out.select("ramo", "escala", "n", "indefinidos", "media", "mediana", "asimetria", "curtosis")


def qq_points_of(values: DataFrame, by: list[str], value: str, key: list[str]) -> DataFrame:
    """Ordered values with Filliben plotting positions and their normal quantiles."""
    pos = with_group_position(values, by, [F.col(value).asc()] + [F.col(k).asc() for k in key], "i", count_name="_n")
    n = F.col("_n").cast("double")
    i = F.col("i").cast("double")
    mn = F.pow(F.lit(0.5), 1 / n)
    m = F.when(F.col("i") == F.col("_n"), mn).when(F.col("i") == 1, 1 - mn).otherwise((i - 0.3175) / (n + 0.365))
    return pos.select(*by, F.col("i").cast("long").alias("i"), normal_ppf(m).alias("q_i"),
                      F.col(value).alias("v_i"), "_n")


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q points (ramo, i, q_i, v_(i)) of log positive paid amounts."""
    v = positive_paid(spark, data_dir).select("ramo", "id_siniestro", F.ln("monto_pagado").alias("v"))
    return qq_points_of(v, ["ramo"], "v", ["id_siniestro"]).where(F.col("_n") >= 3).drop("_n")


def qq_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Slope, intercept and R squared of ordered log paid amounts on normal quantiles, per line.

    The Q-Q points (ramo, i, q_i, v_i) are written to ``out_dir/puntos_qq`` and the
    fit reads the stored points.
    """
    out = out_dir or run_folder(spark, "qq_table")
    pts = publish_parquet(qq_points(spark, data_dir), os.path.join(out, "puntos_qq"))
    return least_squares(pts, "q_i", "v_i", ["ramo"])


NORMALITY_SCALES = ["original", "log", "raiz"]


def normality_screen(spark: SparkSession, data_dir: str, sample: int = 500, seed: int = 11) -> DataFrame:
    """Shapiro-Wilk test of positive paid amounts per line and scale on a seeded sample of up to 500 rows.

    The sample is the rows with the smallest key hashes per group; ``row_number() <=
    500`` is cut before the shuffle, so only 500 rows per group reach the test,
    which then runs per group in pandas.
    """
    c = positive_paid(spark, data_dir).select("id_siniestro", "ramo", "monto_pagado")
    x = F.col("monto_pagado")
    scales = F.explode(F.array(F.struct(F.lit("original").alias("escala"), x.alias("v")),
                               F.struct(F.lit("log").alias("escala"), F.ln(x).alias("v")),
                               F.struct(F.lit("raiz").alias("escala"), F.sqrt(x).alias("v"))))
    long = c.select("id_siniestro", "ramo", scales.alias("s")).select("id_siniestro", "ramo", "s.*")
    w = Window.partitionBy("ramo", "escala").orderBy(hash_uniform(F.col("id_siniestro"), seed=seed), "id_siniestro")
    picked = long.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= sample).drop("_r")

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        w_stat, p = shapiro_wilk(pdf["v"].to_numpy())
        return pd.DataFrame({"ramo": [pdf["ramo"].iloc[0]], "escala": [pdf["escala"].iloc[0]], "n": [len(pdf)],
                             "w": [w_stat], "p": [p], "normal": [bool(p > 0.05) if np.isfinite(p) else None]})

    schema = T.StructType([T.StructField("ramo", T.StringType()), T.StructField("escala", T.StringType()),
                           T.StructField("n", T.LongType()), T.StructField("w", T.DoubleType()),
                           T.StructField("p", T.DoubleType()), T.StructField("normal", T.BooleanType())])
    return picked.groupBy("ramo", "escala").applyInPandas(test, schema)


def _scaled_sql(centre: str, spread: str) -> str:
    """Reference SQL of a scaler: (value - centre) / spread per line, a zero spread dividing by 1."""
    fields = " UNION ALL ".join(f"SELECT id_poliza, ramo, '{c}' AS columna, {c}::DOUBLE AS valor FROM p"
                                for c in ("edad", "suma_asegurada", "prima_total", "num_renovaciones"))
    return over_clean_tables(f"""
, v AS ({fields}),
s AS (SELECT ramo, columna, {centre} AS centro, {spread} AS ancho FROM v GROUP BY ALL)
SELECT id_poliza, v.columna, valor, (valor - centro) / CASE WHEN ancho = 0 THEN 1 ELSE ancho END AS escalado
FROM v JOIN s ON v.columna = s.columna AND v.ramo IS NOT DISTINCT FROM s.ramo
""")


MINMAX_SCALE_SQL = _scaled_sql("min(valor)", "max(valor) - min(valor)")
STANDARD_SCALE_SQL = _scaled_sql("avg(valor)", "stddev_pop(valor)")
ROBUST_SCALE_SQL = _scaled_sql("median(valor)", "quantile_cont(valor, 0.75) - quantile_cont(valor, 0.25)")

LOG_TRANSFORMS_SQL = over_clean_tables("""
, d AS (SELECT id_siniestro, monto_pagado AS pagado, monto_pagado - monto_reclamado AS s FROM c)
SELECT id_siniestro, CASE WHEN pagado > 0 THEN ln(pagado) END AS ln_x, CASE WHEN pagado > -1 THEN ln(1 + pagado) END AS log1p_x,
  sign(s) * ln(1 + abs(s)) AS slog_s FROM d
""")

ROOT_TRANSFORMS_SQL = over_clean_tables("""
, d AS (SELECT id_siniestro, monto_pagado AS pagado, monto_pagado - monto_reclamado AS s,
          CASE WHEN monto_reclamado <> 0 THEN monto_pagado / monto_reclamado END AS parte FROM c)
SELECT id_siniestro, CASE WHEN pagado IS NOT NULL THEN sqrt(greatest(pagado, 0)) END AS raiz,
  sign(s) * pow(abs(s), 1.0 / 3) AS cubica,
  CASE WHEN parte IS NOT NULL THEN asin(sqrt(least(greatest(parte, 0), 1))) END AS asin_raiz FROM d
""")

ASINH_SCALE_SQL = over_clean_tables("""
, s AS (SELECT ramo, median(monto_pagado) AS c FROM x GROUP BY ramo)
SELECT id_siniestro, c.ramo, s.c, asinh(monto_pagado) AS asinh_1, asinh(monto_pagado / s.c) AS asinh_c
FROM c LEFT JOIN s ON c.ramo IS NOT DISTINCT FROM s.ramo WHERE monto_pagado IS NOT NULL
""")
