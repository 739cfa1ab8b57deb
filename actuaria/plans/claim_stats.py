"""Statistics of current claims per line: counts, descriptions, quantiles, shape, fits of lines,
histograms, box plots, densities, bootstrap intervals and the largest claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actuaria.functions.dates import weekday_monday0
from actuaria.functions.numeric import div
from actuaria.operators.params import join_params
from actuaria.operators.ranking import exact_quantiles, quantile_params
from actuaria.operators.stats import (bootstrap_mean, correlation_long, gaussian_kde, histogram, least_squares,
                                      shape_aggs, shape_columns)
from actuaria.plans.ingest import ingest_claims, unfilled_policies, master_table, over_clean_tables

PROBS = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def positive_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claims with a positive paid amount: the severity sample of every fit."""
    return ingest_claims(spark, data_dir).where(F.col("monto_pagado") > 0)


def claim_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of claim types per line, with shares (missing types included)."""
    g = ingest_claims(spark, data_dir).groupBy("ramo", "tipo_siniestro").agg(F.count(F.lit(1)).alias("n"))
    return g.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("ramo")))


AMOUNT_COLUMNS = ["monto_reclamado", "monto_pagado"]


def amounts_long(claims: DataFrame, cols: list[str] = AMOUNT_COLUMNS) -> DataFrame:
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).cast("double").alias("valor"))
                             for c in cols]))
    return claims.select("ramo", "id_siniestro", kv.alias("kv")).select("ramo", "id_siniestro", "kv.*") \
        .where(F.col("valor").isNotNull())


def describe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample SD, min, exact quartiles and max of claim amounts per line."""
    long = amounts_long(ingest_claims(spark, data_dir))
    by = ["ramo", "columna"]
    base = long.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("valor").alias("media"),
                                 F.stddev_samp("valor").alias("sd"), F.min("valor").alias("minimo"),
                                 F.max("valor").alias("maximo"))
    q, bounded = quantile_params(long, "valor", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by, key=["id_siniestro"])
    out = join_params(base, q, by, bounded=bounded)
    return out.select("ramo", "columna", "n", "media", F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "minimo",
                      "p25", "p50", "p75", "maximo")


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles of paid amounts per line."""
    c = ingest_claims(spark, data_dir)
    return exact_quantiles(c, "monto_pagado", PROBS, ["ramo"], key=["id_siniestro"], q_name="valor")


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch, off by at most n / accuracy ranks, rounded up)."""
    c = ingest_claims(spark, data_dir).where(F.col("monto_pagado").isNotNull())
    g = c.groupBy("ramo").agg(F.percentile_approx("monto_pagado", PROBS, accuracy).alias("_q"))
    return g.select("ramo", F.posexplode("_q").alias("_i", "valor")) \
        .select("ramo", F.element_at(F.array(*[F.lit(p) for p in PROBS]), F.col("_i") + 1).alias("p"), "valor")


def shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biased and corrected skewness and excess kurtosis of paid amounts and premiums per line."""
    paid = ingest_claims(spark, data_dir).select("ramo", F.lit("monto_pagado").alias("columna"),
                                                 F.col("monto_pagado").alias("x"))
    prem = unfilled_policies(spark, data_dir).select("ramo", F.lit("prima_total").alias("columna"),
                                                   F.col("prima_total").alias("x"))
    g = paid.unionByName(prem).groupBy("ramo", "columna").agg(*shape_aggs(F.col("x")))
    return g.select("ramo", "columna", "n", *[v.alias(k) for k, v in shape_columns().items()])


MASTER_NUMERIC = ["edad", "suma_asegurada", "prima_total", "n_siniestros", "monto_pagado", "loss_ratio"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of master-table numeric fields on pairwise-complete rows."""
    return correlation_long(master_table(spark, data_dir), MASTER_NUMERIC)


def severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of paid on claimed amount for settled claims, per line."""
    c = ingest_claims(spark, data_dir).where(F.col("status_siniestro") == "Pagado")
    return least_squares(c, "monto_reclamado", "monto_pagado", ["ramo"])


def claim_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of positive paid amounts per line with counts and densities."""
    return histogram(positive_paid(spark, data_dir), "monto_pagado", ["ramo"], 30)


def box_stats_of(df: DataFrame, value: str, by: list[str], key: list[str], factor: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last values inside the fences, outlier count and median notch."""
    base = df.where(F.col(value).isNotNull())
    q, bounded = quantile_params(base, value, {"q1": 0.25, "mediana": 0.5, "q3": 0.75}, by, key)
    rows = join_params(base, q, by, bounded=bounded)
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - factor * iqr, F.col("q3") + factor * iqr
    x = F.col(value)
    g = rows.groupBy(*by, "q1", "mediana", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(x >= lo, x)).alias("bigote_inf"), F.max(F.when(x <= hi, x)).alias("bigote_sup"),
        F.count_if((x < lo) | (x > hi)).alias("atipicos"))
    iqr = F.col("q3") - F.col("q1")
    notch = 1.57 * iqr / F.sqrt(F.col("n"))
    return g.select(*by, "n", "q1", "mediana", "q3", iqr.alias("iqr"), "bigote_inf", "bigote_sup", "atipicos",
                    (F.col("mediana") - notch).alias("muesca_inf"), (F.col("mediana") + notch).alias("muesca_sup"))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of claimed amounts per line."""
    return box_stats_of(ingest_claims(spark, data_dir), "monto_reclamado", ["ramo"], ["id_siniestro"])


def severity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of log paid amounts per line on 200 points."""
    x = positive_paid(spark, data_dir).select("ramo", F.ln("monto_pagado").alias("lx"))
    return gaussian_kde(x, "lx", ["ramo"], 200)


def bootstrap_mean_interval(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 7) -> DataFrame:
    """Mean paid claim per line with a 95% bootstrap interval."""
    out = bootstrap_mean(positive_paid(spark, data_dir), "monto_pagado", ["ramo"], ["id_siniestro"],
                         replicates, seed)
    return out.where(F.col("n") >= 2)


def largest_claims(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k paid claims per line.

    ``row_number() <= k`` lets Spark keep only k rows per line in every task before
    the shuffle (a window group limit), so a large line is never gathered.
    """
    c = ingest_claims(spark, data_dir).where(F.col("monto_pagado").isNotNull())
    w = Window.partitionBy("ramo").orderBy(F.col("monto_pagado").desc(), F.col("id_siniestro").asc())
    return c.withColumn("posicion", F.row_number().over(w)).where(F.col("posicion") <= k) \
        .select("ramo", "posicion", "id_siniestro", "id_poliza", "monto_pagado")




def claim_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and mean paid amount by occurrence month (1-12) and by weekday (Monday = 0).

    Both breakdowns come from one grouping-sets aggregate: the rows are expanded
    once and combined map-side, so the claim table is read and shuffled once.
    Claims without an occurrence date are left out; a null paid amount is skipped
    in the mean.
    """
    c = ingest_claims(spark, data_dir).where(F.col("fecha_ocurrencia").isNotNull()) \
        .select(F.month("fecha_ocurrencia").alias("mes"), weekday_monday0(F.col("fecha_ocurrencia")).alias("dia_semana"),
                "monto_pagado")
    g = c.groupingSets([["mes"], ["dia_semana"]], "mes", "dia_semana").agg(
        F.count(F.lit(1)).alias("siniestros"), F.avg("monto_pagado").alias("monto_medio"),
        F.grouping("mes").alias("_gm"))
    return g.select(F.when(F.col("_gm") == 0, F.lit("mes")).otherwise(F.lit("dia_semana")).alias("dimension"),
                    F.coalesce("mes", "dia_semana").cast("int").alias("valor"), "siniestros", "monto_medio")


# ---- reference SQL (DuckDB) used to test the jobs above ---------------------------------

def _claims_cte(body: str) -> str:
    from actuaria.plans.ingest import CURRENT_CLAIMS_SQL
    return f"WITH c AS ({CURRENT_CLAIMS_SQL})\n{body}"


AMOUNT_QUANTILES_SQL = _claims_cte("""
SELECT ramo, unnest([0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS p,
  unnest(quantile_cont(monto_pagado, [0.25, 0.5, 0.75, 0.9, 0.95, 0.99])) AS valor
FROM c WHERE monto_pagado IS NOT NULL GROUP BY ramo
""")

DESCRIBE_AMOUNTS_SQL = _claims_cte("""
, l AS (SELECT ramo, 'monto_reclamado' AS columna, monto_reclamado AS v FROM c
        UNION ALL SELECT ramo, 'monto_pagado', monto_pagado FROM c)
SELECT ramo, columna, count(v) AS n, avg(v) AS media, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS sd,
  min(v) AS minimo, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
  max(v) AS maximo
FROM l WHERE v IS NOT NULL GROUP BY ramo, columna
""")

CLAIM_TYPE_COUNTS_SQL = _claims_cte("""
SELECT ramo, tipo_siniestro, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY ramo) AS share
FROM c GROUP BY ramo, tipo_siniestro
""")

LARGEST_CLAIMS_SQL = _claims_cte("""
SELECT ramo, posicion, id_siniestro, id_poliza, monto_pagado FROM (
  SELECT ramo, row_number() OVER (PARTITION BY ramo ORDER BY monto_pagado DESC, id_siniestro)::INTEGER AS posicion,
    id_siniestro, id_poliza, monto_pagado FROM c WHERE monto_pagado IS NOT NULL) WHERE posicion <= 10
""")

BOX_STATS_SQL = _claims_cte("""
, q AS (SELECT ramo, count(*) AS n, quantile_cont(monto_reclamado, 0.25) AS q1,
          quantile_cont(monto_reclamado, 0.5) AS mediana, quantile_cont(monto_reclamado, 0.75) AS q3
        FROM c WHERE monto_reclamado IS NOT NULL GROUP BY ramo)
SELECT q.ramo, q.n, q1, mediana, q3, q3 - q1 AS iqr,
  min(CASE WHEN monto_reclamado >= q1 - 1.5 * (q3 - q1) THEN monto_reclamado END) AS bigote_inf,
  max(CASE WHEN monto_reclamado <= q3 + 1.5 * (q3 - q1) THEN monto_reclamado END) AS bigote_sup,
  count(*) FILTER (WHERE monto_reclamado < q1 - 1.5 * (q3 - q1) OR monto_reclamado > q3 + 1.5 * (q3 - q1)) AS atipicos,
  mediana - 1.57 * (q3 - q1) / sqrt(q.n) AS muesca_inf, mediana + 1.57 * (q3 - q1) / sqrt(q.n) AS muesca_sup
FROM c JOIN q ON c.ramo IS NOT DISTINCT FROM q.ramo WHERE monto_reclamado IS NOT NULL
GROUP BY q.ramo, q.n, q1, mediana, q3
""")

CLAIM_SEASONALITY_SQL = _claims_cte("""
SELECT 'mes' AS dimension, month(fecha_ocurrencia)::INTEGER AS valor, count(*) AS siniestros,
  avg(monto_pagado) AS monto_medio FROM c WHERE fecha_ocurrencia IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dia_semana', (isodow(fecha_ocurrencia) - 1)::INTEGER, count(*), avg(monto_pagado)
FROM c WHERE fecha_ocurrencia IS NOT NULL GROUP BY 2
""")

SHAPE_STATS_SQL = over_clean_tables("""
, v AS (SELECT ramo, 'monto_pagado' AS columna, monto_pagado AS v FROM c WHERE monto_pagado IS NOT NULL
        UNION ALL SELECT ramo, 'prima_total', prima_total FROM p WHERE prima_total IS NOT NULL),
d AS (SELECT ramo, columna, v - avg(v) OVER (PARTITION BY ramo, columna) AS d FROM v),
s AS (SELECT ramo, columna, count(*) AS n, avg(d ** 2) AS m2, avg(d ** 3) AS m3, avg(d ** 4) AS m4 FROM d GROUP BY ALL),
g AS (SELECT ramo, columna, n, CASE WHEN m2 > 0 THEN m3 / m2 ** 1.5 END AS g1,
        CASE WHEN m2 > 0 THEN m4 / m2 ** 2 - 3 END AS g2 FROM s)
SELECT ramo, columna, n, g1 AS skew_sesgado, CASE WHEN n > 2 THEN g1 * sqrt(n * (n - 1)) / (n - 2) END AS skew_corregido,
  g2 AS kurt_sesgado, CASE WHEN n > 3 THEN ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurt_corregido FROM g
""")

SEVERITY_TREND_SQL = over_clean_tables("""
SELECT ramo, count(*) AS n, regr_slope(monto_pagado, monto_reclamado) AS pendiente,
  regr_intercept(monto_pagado, monto_reclamado) AS intercepto, regr_r2(monto_pagado, monto_reclamado) AS r2
FROM c WHERE status_siniestro = 'Pagado' AND monto_pagado IS NOT NULL AND monto_reclamado IS NOT NULL GROUP BY ramo
""")

CORRELATION_MATRIX_SQL = over_clean_tables(" UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, count(*) AS n, corr({a}, {b}) AS r FROM m WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a in MASTER_NUMERIC for b in MASTER_NUMERIC))

CLAIM_HISTOGRAM_SQL = over_clean_tables("""
, l AS (SELECT ramo, min(monto_pagado) AS lo, max(monto_pagado) AS hi, (max(monto_pagado) - min(monto_pagado)) / 30 AS w, count(*) AS total FROM x GROUP BY ramo),
b AS (SELECT l.ramo, CASE WHEN w > 0 THEN least(floor((monto_pagado - lo) / w), 29) ELSE 0 END::INTEGER AS bin, count(*) AS n
      FROM x JOIN l ON x.ramo IS NOT DISTINCT FROM l.ramo GROUP BY 1, 2),
g AS (SELECT *, unnest(CASE WHEN w > 0 THEN range(30) ELSE [0] END)::INTEGER AS bin FROM l)
SELECT g.ramo, g.bin, lo + g.bin * w AS desde, CASE WHEN g.bin = 29 OR w = 0 THEN hi ELSE lo + (g.bin + 1) * w END AS hasta, coalesce(n, 0) AS n,
  CASE WHEN w > 0 THEN coalesce(n, 0) / (total * w) END AS densidad
FROM g LEFT JOIN b ON g.ramo IS NOT DISTINCT FROM b.ramo AND g.bin = b.bin
""")
