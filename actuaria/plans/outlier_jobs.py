"""Outlier detection and treatment of paid claims, policy flags and medical anomaly scores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actuaria.functions.numeric import div
from actuaria.operators.outliers import (iqr_flag, mad_params, threshold_flag, with_iqr_fences,
                                         with_mad_score, with_zscore)
from actuaria.session import reuse, run_folder
from actuaria.sources.files import publish_parquet
from actuaria.operators.params import join_params
from actuaria.operators.ranking import attach_quantiles, quantile_params
from actuaria.operators.stats import corrected_skew
from actuaria.plans.claim_stats import positive_paid
from actuaria.plans.ingest import ingest_claims, master_table, over_clean_tables
from actuaria.sources.tables import load

KEY = ["id_siniestro"]
BY = ["ramo"]


def paid_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive paid amounts of current claims, materialised once for the several passes that read them."""
    return reuse(positive_paid(spark, data_dir).select("id_siniestro", "ramo", "monto_pagado"))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid amounts outside the interquartile fences of their line."""
    df = with_iqr_fences(paid_base(spark, data_dir), "monto_pagado", BY, KEY)
    return df.select("id_siniestro", "ramo", "monto_pagado", "lim_inf", "lim_sup",
                     iqr_flag("monto_pagado").alias("atipico"))


def zscore_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Paid amounts whose absolute z-score within the line exceeds the threshold."""
    df = with_zscore(paid_base(spark, data_dir), "monto_pagado", BY)
    return df.select("id_siniestro", "ramo", "monto_pagado", "z", threshold_flag("z", threshold).alias("atipico"))


def mad_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Paid amounts flagged by the modified z-score (median absolute deviation)."""
    df = with_mad_score(paid_base(spark, data_dir), "monto_pagado", BY, KEY)
    return df.select("id_siniestro", "ramo", "monto_pagado", "m", threshold_flag("m", threshold).alias("atipico"))


def percentile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal, potential (above P95) or extreme (above P99) paid amounts per line."""
    df = attach_quantiles(paid_base(spark, data_dir), "monto_pagado", {"p95": 0.95, "p99": 0.99}, BY, KEY)
    x = F.col("monto_pagado")
    clase = F.when(x > F.col("p99"), "extremo").when(x > F.col("p95"), "potencial").otherwise("normal")
    return df.select("id_siniestro", "ramo", "monto_pagado", "p95", "p99", clase.alias("clase"))


def all_flags(df: DataFrame) -> DataFrame:
    """IQR (upper and both sides), z, MAD and P99 flags of positive paid amounts, per line.

    Every parameter table is computed from the same input side by side and joined
    once, instead of nesting one rule's output into the next.
    """
    x = "monto_pagado"
    q, b1 = quantile_params(df, x, {"_q1": 0.25, "_q3": 0.75, "p99": 0.99, "mediana": 0.5}, BY, KEY)
    mom = df.groupBy(*BY).agg(F.avg(x).alias("_mu"), F.stddev_pop(x).alias("_sd"))
    mad, b2 = mad_params(df, x, BY, KEY)
    out = join_params(df, q, BY, bounded=b1)
    out = join_params(out, mom, BY)
    out = join_params(out, mad.drop("_med"), BY, bounded=b2)
    iqr = F.col("_q3") - F.col("_q1")
    out = out.withColumns({
        "lim_inf": F.col("_q1") - 1.5 * iqr, "lim_sup": F.col("_q3") + 1.5 * iqr,
        "z": F.when(F.col("_sd") > 0, (F.col(x) - F.col("_mu")) / F.col("_sd")),
        "m": F.when(F.col("_mad") > 0, 0.6745 * (F.col(x) - F.col("mediana")) / F.col("_mad")),
    })
    return out.withColumns({
        "f_iqr_sup": iqr_flag("monto_pagado", side="upper"),
        "f_iqr": iqr_flag("monto_pagado"),
        "f_z": threshold_flag("z", 3.0),
        "f_mad": threshold_flag("m", 3.5),
        "f_p99": F.coalesce(F.col("monto_pagado") > F.col("p99"), F.lit(False)),
    })


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of paid amounts and how many claims each outlier rule flags, per line."""
    f = all_flags(paid_base(spark, data_dir))
    g = f.groupBy("ramo", "mediana", "p99").agg(
        F.count(F.lit(1)).alias("n"), F.avg("monto_pagado").alias("media"), F.stddev_samp("monto_pagado").alias("sd"),
        corrected_skew(F.col("monto_pagado")).alias("asimetria"),
        *[F.count_if(F.col(c)).alias(n) for c, n in
          [("f_iqr_sup", "n_iqr"), ("f_z", "n_z"), ("f_mad", "n_mad"), ("f_p99", "n_p99")]])
    pct = {f"pct_{k}": F.col(f"n_{k}") / F.col("n") * 100 for k in ["iqr", "z", "mad", "p99"]}
    return g.select("ramo", "n", "media", "mediana", "sd", "asimetria", "p99", "n_iqr", "n_z", "n_mad", "n_p99",
                    *[v.alias(k) for k, v in pct.items()])


def trimmed_claims(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(claims with a paid amount, the kept subset without non-positive or IQR-outlying amounts)."""
    c = reuse(ingest_claims(spark, data_dir).where(F.col("monto_pagado").isNotNull())
              .select("id_siniestro", "ramo", "monto_pagado"))
    fences = with_iqr_fences(c.where(F.col("monto_pagado") > 0), "monto_pagado", BY, KEY)
    kept = fences.where(~iqr_flag("monto_pagado")).select("id_siniestro", "ramo", "monto_pagado")
    return c, kept


def trim_claims(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows lost and shift in mean when non-positive and IQR-outlying amounts are removed.

    The trimmed claims table is written to ``out_dir/siniestros_recortados``, and
    the after-trim statistics are read from that stored copy.
    """
    out_root = out_dir or run_folder(spark, "trim_claims")
    c, kept = trimmed_claims(spark, data_dir)
    kept = publish_parquet(kept, os.path.join(out_root, "siniestros_recortados"))
    before = c.groupBy("ramo").agg(F.count(F.lit(1)).alias("n_antes"), F.avg("monto_pagado").alias("media_antes"))
    after = kept.groupBy("ramo").agg(F.count(F.lit(1)).alias("n_despues"),
                                     F.avg("monto_pagado").alias("media_despues"))
    out = join_params(before, after, BY)
    n_after = F.coalesce(F.col("n_despues"), F.lit(0)).cast("long")
    return out.select("ramo", "n_antes", n_after.alias("n_despues"), (F.col("n_antes") - n_after).alias("perdidas"),
                      "media_antes", "media_despues",
                      (div(F.col("media_despues") - F.col("media_antes"), F.col("media_antes")) * 100)
                      .alias("cambio_media_pct"))


def winsorized(spark: SparkSession, data_dir: str, upper: float = 0.99) -> DataFrame:
    c = reuse(ingest_claims(spark, data_dir).where(F.col("monto_pagado").isNotNull())
              .select("id_siniestro", "ramo", "monto_pagado"))
    out = attach_quantiles(c, "monto_pagado", {"_lo": 0.0, "_hi": upper}, BY, KEY)
    return out.withColumn("monto_topado", F.least(F.greatest(F.col("monto_pagado"), F.col("_lo")), F.col("_hi"))) \
        .drop("_lo", "_hi")


def winsorize_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid amounts capped at the line's 0 and 99 percent quantiles."""
    return winsorized(spark, data_dir)


def treatment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, trimmed and capped paid amounts compared per line."""
    c, kept = trimmed_claims(spark, data_dir)
    capped = winsorized(spark, data_dir)
    long = c.select("id_siniestro", "ramo", F.lit("original").alias("variante"), F.col("monto_pagado").alias("x")) \
        .unionByName(kept.select("id_siniestro", "ramo", F.lit("recortado").alias("variante"),
                                 F.col("monto_pagado").alias("x"))) \
        .unionByName(capped.select("id_siniestro", "ramo", F.lit("topado").alias("variante"),
                                   F.col("monto_topado").alias("x")))
    by = ["ramo", "variante"]
    g = long.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("media"),
                              F.stddev_samp("x").alias("sd"), F.max("x").alias("maximo"), F.sum("x").alias("total"))
    med, bounded = quantile_params(long, "x", {"mediana": 0.5}, by, KEY)
    g = join_params(g, med, by, bounded=bounded)
    orig = F.max(F.when(F.col("variante") == "original", F.col("total"))).over(Window.partitionBy("ramo"))
    change = F.when(F.col("variante") == "original", F.when(orig != 0, F.lit(0.0))) \
        .otherwise(div(F.col("total") - orig, orig) * 100)
    return g.select("ramo", "variante", "n", "media", "mediana", "sd", "maximo", "total", change.alias("cambio_total_pct"))


def outliers_by_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR and MAD detection repeated on the original, log, root and asinh scales."""
    base = paid_base(spark, data_dir)
    base = attach_quantiles(base, "monto_pagado", {"_c": 0.5}, BY, KEY)
    x = F.col("monto_pagado")
    scales = F.explode(F.array(
        F.struct(F.lit("original").alias("escala"), x.alias("v")),
        F.struct(F.lit("log").alias("escala"), F.ln(x).alias("v")),
        F.struct(F.lit("raiz").alias("escala"), F.sqrt(x).alias("v")),
        F.struct(F.lit("asinh").alias("escala"), F.asinh(div(x, F.col("_c"))).alias("v"))))
    long = reuse(base.select("id_siniestro", "ramo", scales.alias("s")).select("id_siniestro", "ramo", "s.*"))
    by = ["ramo", "escala"]
    q, b1 = quantile_params(long, "v", {"_q1": 0.25, "_q3": 0.75}, by, KEY)
    mad, b2 = mad_params(long, "v", by, KEY)
    f = join_params(join_params(long, q, by, bounded=b1), mad, by, bounded=b2)
    iqr = F.col("_q3") - F.col("_q1")
    f = f.withColumns({"lim_inf": F.col("_q1") - 1.5 * iqr, "lim_sup": F.col("_q3") + 1.5 * iqr,
                       "m": F.when(F.col("_mad") > 0, 0.6745 * (F.col("v") - F.col("_med")) / F.col("_mad"))})
    f = f.select("id_siniestro", "ramo", "escala", iqr_flag("v").alias("fi"), threshold_flag("m", 3.5).alias("fm"))
    orig = f.where(F.col("escala") == "original").select("id_siniestro", F.col("fi").alias("oi"),
                                                           F.col("fm").alias("om"))
    j = f.join(orig, "id_siniestro", "left")
    return j.groupBy("ramo", "escala").agg(
        F.count_if("fi").alias("n_iqr"), F.count_if("fm").alias("n_mad"),
        F.count_if(F.col("fi") & ~F.coalesce(F.col("oi"), F.lit(False))).alias("nuevos_iqr"),
        F.count_if(F.col("fm") & ~F.coalesce(F.col("om"), F.lit(False))).alias("nuevos_mad"))


CONSENSUS_GROUPS = ["ambos", "solo_frecuencia", "solo_severidad", "ninguno"]


def outlier_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make-up of policies by frequency and severity outlier status, per line."""
    m = reuse(master_table(spark, data_dir).select("id_poliza", "ramo", "n_siniestros", "monto_pagado"))
    m = with_iqr_fences(m.withColumn("_n", F.col("n_siniestros").cast("double")), "_n", BY, ["id_poliza"],
                        lo="_fl", hi="_fh")
    sev = m.where(F.col("n_siniestros") > 0).withColumn("_s", F.col("monto_pagado") / F.col("n_siniestros"))
    sev = with_iqr_fences(sev, "_s", BY, ["id_poliza"], lo="_sl", hi="_sh") \
        .select("id_poliza", (F.col("_s") > F.col("_sh")).alias("_fs"))
    j = m.join(sev, "id_poliza", "left")
    ff = F.col("_n") > F.col("_fh")
    fs = F.coalesce(F.col("_fs"), F.lit(False))
    grupo = F.when(ff & fs, "ambos").when(ff, "solo_frecuencia").when(fs, "solo_severidad").otherwise("ninguno")
    counts = j.groupBy("ramo", grupo.alias("grupo")).agg(F.count(F.lit(1)).alias("polizas"),
                                                         F.sum("monto_pagado").alias("monto_pagado"))
    grid = counts.select("ramo").distinct().withColumn("grupo", F.explode(F.array(*[F.lit(g) for g in CONSENSUS_GROUPS])))
    out = join_params(grid, counts, ["ramo", "grupo"])
    return out.select("ramo", "grupo", F.coalesce("polizas", F.lit(0)).cast("long").alias("polizas"),
                      F.coalesce("monto_pagado", F.lit(0.0)).alias("monto_pagado"))


def premium_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pure premium per line with frequency and/or severity outliers removed."""
    m = reuse(master_table(spark, data_dir).select("id_poliza", "ramo",
                                                   F.col("n_siniestros").cast("double").alias("_n")))
    m = with_iqr_fences(m, "_n", BY, ["id_poliza"], lo="_fl", hi="_fh")
    freq = m.groupBy("ramo").agg(F.avg("_n").alias("f_all"), F.avg(F.when(~(F.col("_n") > F.col("_fh")), F.col("_n")))
                                 .alias("f_trim"))
    s = with_iqr_fences(paid_base(spark, data_dir), "monto_pagado", BY, KEY)
    sev = s.groupBy("ramo").agg(F.avg("monto_pagado").alias("s_all"),
                                F.avg(F.when(~iqr_flag("monto_pagado", side="upper"), F.col("monto_pagado")))
                                .alias("s_trim"))
    j = freq.unionByName(sev, allowMissingColumns=True).groupBy("ramo") \
        .agg(*[F.max(c).alias(c) for c in ("f_all", "f_trim", "s_all", "s_trim")])
    sc = F.explode(F.array(
        F.struct(F.lit("ninguno").alias("escenario"), F.col("f_all").alias("frecuencia"), F.col("s_all").alias("severidad")),
        F.struct(F.lit("sin_frecuencia").alias("escenario"), F.col("f_trim").alias("frecuencia"),
                 F.col("s_all").alias("severidad")),
        F.struct(F.lit("sin_severidad").alias("escenario"), F.col("f_all").alias("frecuencia"),
                 F.col("s_trim").alias("severidad")),
        F.struct(F.lit("ambos").alias("escenario"), F.col("f_trim").alias("frecuencia"),
                 F.col("s_trim").alias("severidad"))))
    out = j.select("ramo", sc.alias("e")).select("ramo", "e.*")
    return out.withColumn("prima_pura", F.col("frecuencia") * F.col("severidad"))


def stabilized_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-agent claim incidence with its arcsine-root stabilised value and interval."""
    m = master_table(spark, data_dir).where(F.col("agente_id").isNotNull())
    g = m.groupBy("agente_id").agg(F.count(F.lit(1)).alias("n"),
                                   F.avg((F.col("n_siniestros") >= 1).cast("double")).alias("p"))
    t = F.asin(F.sqrt(F.col("p")))
    half = 1.96 / F.sqrt(4 * F.col("n"))
    return g.select("agente_id", "n", "p", t.alias("t"), (F.col("p") * (1 - F.col("p")) / F.col("n")).alias("var_p"),
                    (1 / (4 * F.col("n"))).alias("var_t"), (t - half).alias("li"), (t + half).alias("ls"))


def medical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medical cost records with repeated rows counted once."""
    return load(spark, data_dir, "expedientes_medicos").dropDuplicates(["id_expediente"])


ANOMALY_WEIGHTS = {"gasto": 0.5, "imc": 0.3, "edad": 0.2}


def medical_anomaly_score(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Top k medical records by a weighted anomaly score of cost, BMI, age and smoking."""
    df = medical_records(spark, data_dir)
    stats = df.agg(*[F.avg(c).alias(f"_mu_{c}") for c in ANOMALY_WEIGHTS],
                   *[F.stddev_pop(c).alias(f"_sd_{c}") for c in ANOMALY_WEIGHTS])
    df = join_params(df, stats, [])
    score = F.lit(0.0)
    for c, w in ANOMALY_WEIGHTS.items():
        z = F.try_divide(F.col(c) - F.col(f"_mu_{c}"), F.col(f"_sd_{c}"))
        score = score + w * F.coalesce(F.abs(z), F.lit(0.0))
    score = score + F.when(F.col("fumador") == "yes", 1.0).otherwise(0.0)
    top = df.select("id_expediente", score.alias("score"), "gasto").orderBy(F.col("score").desc(), "id_expediente") \
        .limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("id_expediente"))
    return top.select(F.row_number().over(w).alias("posicion"), "id_expediente", "score", "gasto")


# ---- reference SQL (DuckDB) used to test the jobs above ---------------------------------

def _paid_cte(body: str) -> str:
    from actuaria.plans.ingest import CURRENT_CLAIMS_SQL
    return f"WITH c AS ({CURRENT_CLAIMS_SQL}), x AS (SELECT * FROM c WHERE monto_pagado > 0)\n{body}"


IQR_OUTLIERS_SQL = _paid_cte("""
, q AS (SELECT ramo, quantile_cont(monto_pagado, 0.25) AS q1, quantile_cont(monto_pagado, 0.75) AS q3 FROM x GROUP BY ramo)
SELECT id_siniestro, x.ramo, monto_pagado, q1 - 1.5 * (q3 - q1) AS lim_inf, q3 + 1.5 * (q3 - q1) AS lim_sup,
  (monto_pagado < q1 - 1.5 * (q3 - q1) OR monto_pagado > q3 + 1.5 * (q3 - q1)) AS atipico
FROM x JOIN q ON x.ramo IS NOT DISTINCT FROM q.ramo
""")

ZSCORE_OUTLIERS_SQL = _paid_cte("""
, s AS (SELECT ramo, avg(monto_pagado) AS mu, stddev_pop(monto_pagado) AS sd FROM x GROUP BY ramo)
SELECT id_siniestro, x.ramo, monto_pagado, CASE WHEN sd > 0 THEN (monto_pagado - mu) / sd END AS z,
  coalesce(abs(CASE WHEN sd > 0 THEN (monto_pagado - mu) / sd END) > 3, false) AS atipico
FROM x JOIN s ON x.ramo IS NOT DISTINCT FROM s.ramo
""")

MAD_OUTLIERS_SQL = _paid_cte("""
, m AS (SELECT ramo, median(monto_pagado) AS med FROM x GROUP BY ramo),
d AS (SELECT x.ramo, median(abs(monto_pagado - med)) AS mad FROM x JOIN m ON x.ramo IS NOT DISTINCT FROM m.ramo
      GROUP BY x.ramo)
SELECT id_siniestro, x.ramo, monto_pagado, CASE WHEN mad > 0 THEN 0.6745 * (monto_pagado - med) / mad END AS m,
  coalesce(abs(CASE WHEN mad > 0 THEN 0.6745 * (monto_pagado - med) / mad END) > 3.5, false) AS atipico
FROM x JOIN m ON x.ramo IS NOT DISTINCT FROM m.ramo JOIN d ON x.ramo IS NOT DISTINCT FROM d.ramo
""")

KEPT_AND_CAPPED = """
, f AS (SELECT ramo, quantile_cont(monto_pagado, 0.25) AS q1, quantile_cont(monto_pagado, 0.75) AS q3 FROM x GROUP BY ramo),
kept AS (SELECT x.* FROM x JOIN f ON x.ramo IS NOT DISTINCT FROM f.ramo
         WHERE monto_pagado BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
h AS (SELECT ramo, min(monto_pagado) AS lo, quantile_cont(monto_pagado, 0.99) AS hi FROM c GROUP BY ramo),
capped AS (SELECT id_siniestro, c.ramo, monto_pagado, least(greatest(monto_pagado, lo), hi) AS monto_topado
           FROM c JOIN h ON c.ramo IS NOT DISTINCT FROM h.ramo WHERE monto_pagado IS NOT NULL)
"""

TRIM_CLAIMS_SQL = over_clean_tables(KEPT_AND_CAPPED + """
, a AS (SELECT ramo, count(*) AS n, avg(monto_pagado) AS mean FROM c WHERE monto_pagado IS NOT NULL GROUP BY ramo),
b AS (SELECT ramo, count(*) AS n, avg(monto_pagado) AS mean FROM kept GROUP BY ramo)
SELECT a.ramo, a.n AS n_antes, coalesce(b.n, 0) AS n_despues, a.n - coalesce(b.n, 0) AS perdidas, a.mean AS media_antes,
  b.mean AS media_despues, CASE WHEN a.mean <> 0 THEN (b.mean - a.mean) / a.mean * 100 END AS cambio_media_pct
FROM a LEFT JOIN b ON a.ramo IS NOT DISTINCT FROM b.ramo
""")

WINSORIZE_CLAIMS_SQL = over_clean_tables(KEPT_AND_CAPPED + "SELECT * FROM capped")

TREATMENT_IMPACT_SQL = over_clean_tables(KEPT_AND_CAPPED + """
, v AS (SELECT ramo, 'original' AS variante, monto_pagado AS v FROM c WHERE monto_pagado IS NOT NULL
        UNION ALL SELECT ramo, 'recortado', monto_pagado FROM kept UNION ALL SELECT ramo, 'topado', monto_topado FROM capped),
s AS (SELECT ramo, variante, count(*) AS n, avg(v) AS media, median(v) AS mediana, stddev_samp(v) AS sd, max(v) AS maximo,
        sum(v) AS total FROM v GROUP BY ALL)
SELECT s.*, CASE WHEN o.total <> 0 THEN (s.total - o.total) / o.total * 100 END AS cambio_total_pct
FROM s JOIN s AS o ON o.variante = 'original' AND s.ramo IS NOT DISTINCT FROM o.ramo
""")

PERCENTILE_OUTLIERS_SQL = over_clean_tables("""
, q AS (SELECT ramo, quantile_cont(monto_pagado, 0.95) AS p95, quantile_cont(monto_pagado, 0.99) AS p99 FROM x GROUP BY ramo)
SELECT id_siniestro, x.ramo, monto_pagado, p95, p99,
  CASE WHEN monto_pagado > p99 THEN 'extremo' WHEN monto_pagado > p95 THEN 'potencial' ELSE 'normal' END AS clase
FROM x JOIN q ON x.ramo IS NOT DISTINCT FROM q.ramo
""")

STABILIZED_RATES_SQL = over_clean_tables("""
, a AS (SELECT agente_id, count(*) AS n, avg((n_siniestros >= 1)::INTEGER) AS p FROM m WHERE agente_id IS NOT NULL GROUP BY agente_id)
SELECT agente_id, n, p, asin(sqrt(p)) AS t, p * (1 - p) / n AS var_p, 1 / (4 * n) AS var_t,
  asin(sqrt(p)) - 1.96 / sqrt(4 * n) AS li, asin(sqrt(p)) + 1.96 / sqrt(4 * n) AS ls FROM a
""")

MEDICAL_ANOMALY_SCORE_SQL = """
WITH r AS (SELECT DISTINCT ON (id_expediente) * FROM expedientes_medicos),
s AS (SELECT avg(gasto) AS mg, stddev_pop(gasto) AS sg, avg(imc) AS mi, stddev_pop(imc) AS si, avg(edad) AS me, stddev_pop(edad) AS se FROM r),
p AS (SELECT id_expediente, gasto, 0.5 * abs(gasto - mg) / sg + coalesce(0.3 * abs(imc - mi) / si, 0) + 0.2 * abs(edad - me) / se
        + (fumador = 'yes')::INTEGER AS score FROM r, s)
SELECT row_number() OVER (ORDER BY score DESC, id_expediente)::INTEGER AS posicion, id_expediente, score, gasto FROM p ORDER BY posicion LIMIT 15
"""
