"""Model features: bins, encoders, indicators, tenure and ratios for policies; a feature table,
a ridge cost model, target encoding, interactions and a risk index for medical records.

Encoders learn their levels and statistics on training rows only and apply them to
every row; the learned tables are parameter-sized.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actuaria.functions.dates import as_of_lit
from actuaria.functions.numeric import div
from actuaria.functions.text import safe_name
from actuaria.operators.params import join_params, small_or_none
from actuaria.operators.ranking import attach_quantiles, exact_quantiles, level_rank, quantile_params, with_global_position
from actuaria.operators.stats import pairwise_corr
from actuaria.operators.scaling import fit_standard, scale_long
from actuaria.plans.ingest import MASTER_TABLE_SQL, RISK_ORDER, ingest_claims, master_rows, master_table, over_clean_tables, unfilled_policies
from actuaria.plans.outlier_jobs import medical_records
from actuaria.plans.pricing import AS_OF, POLICY_EXPOSURE_SQL, exposure_columns
from actuaria.session import reuse, run_folder
from actuaria.sources.files import write_csv, write_parquet

VALUATION_YEAR = 2026


def bands(col: Column, edges: list[tuple[str, float, float]], lowest_closed: bool = True) -> Column:
    """(lo, hi] bands with the lowest edge included; outside every band gives null."""
    expr = None
    for i, (name, lo, hi) in enumerate(edges):
        cond = ((col >= lo) if (i == 0 and lowest_closed) else (col > lo)) & (col <= hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


VEHICLE_AGE_BANDS = [("0-3", 0, 3), ("4-7", 3, 7), ("8-12", 7, 12), ("13+", 12, 100)]
PREMIUM_BANDS = [("hasta_5k", 0, 5000), ("5k-15k", 5000, 15000), ("15k-50k", 15000, 50000), ("50k+", 50000, float("inf"))]


def fixed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle age and premium in fixed labelled bands."""
    df = unfilled_policies(spark, data_dir)
    age = (F.lit(VALUATION_YEAR) - F.col("modelo_vehiculo")).cast("int")
    return df.select("id_poliza", age.alias("antiguedad"), bands(age, VEHICLE_AGE_BANDS).alias("banda_vehiculo"),
                     bands(F.col("prima_total"), PREMIUM_BANDS).alias("banda_prima"))


def quantile_labels(df: DataFrame, value: str, n_bins: int, key: list[str], prefix: str = "Q") -> tuple[Column, list]:
    """Bins between exact quantile edges; equal values share a bin; repeated edges fail."""
    probs = [i / n_bins for i in range(n_bins + 1)]
    q = exact_quantiles(df, value, probs, [], key).orderBy("p").collect()
    edges = [r["q"] for r in q]
    if len(edges) != n_bins + 1:
        return F.lit(None).cast("string"), edges
    if len(set(edges)) < len(edges):
        raise ValueError(f"repeated quantile edges for {value}: {edges}")
    x = F.col(value)
    expr = F.when(x.isNull(), None)
    for i in range(n_bins):
        cond = (x >= edges[0]) & (x <= edges[1]) if i == 0 else (x > edges[i]) & (x <= edges[i + 1])
        expr = expr.when(cond, f"{prefix}{i + 1}")
    return expr, edges


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile bins of gross premium over the whole portfolio."""
    df = reuse(unfilled_policies(spark, data_dir).select("id_poliza", "prima_total"))
    label, _ = quantile_labels(df, "prima_total", 4, ["id_poliza"])
    return df.select("id_poliza", "prima_total", label.alias("cuartil"))


def levels_of(df: DataFrame, col: str, limit: int = 10_000) -> list:
    """Sorted distinct non-null levels of a low-cardinality column (checked to be small)."""
    lv = small_or_none(df.where(F.col(col).isNotNull()).select(col).distinct(), limit)
    if lv is None:
        raise ValueError(f"{col} has too many levels to encode")
    return sorted(r[col] for r in lv.collect())


def one_hot_columns(col: str, levels: list, drop_first: bool = True) -> list[Column]:
    keep = levels[1:] if drop_first else levels
    return [F.coalesce((F.col(col) == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{col}_{safe_name(lv)}")
            for lv in keep]


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment form and sales channel one-hot encoded, first sorted level dropped."""
    df = reuse(unfilled_policies(spark, data_dir).select("id_poliza", "forma_pago", "canal_venta"))
    cols = one_hot_columns("forma_pago", levels_of(df, "forma_pago")) + \
        one_hot_columns("canal_venta", levels_of(df, "canal_venta"))
    return df.select("id_poliza", *cols)


def label_codes(df: DataFrame, col: str) -> DataFrame:
    """(col, cod): every non-null level with its 0-based place in sorted order, however many there are."""
    levels = df.where(F.col(col).isNotNull()).select(col).distinct()
    return with_global_position(levels, [F.col(col)], "_pos").select(col, (F.col("_pos") - 1).cast("int").alias("cod"))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle type coded in alphabetical order; risk level in its given order."""
    m = reuse(master_table(spark, data_dir).select("id_poliza", "tipo_vehiculo", "nivel_riesgo"))
    return join_params(m, label_codes(m, "tipo_vehiculo"), ["tipo_vehiculo"]) \
        .select("id_poliza", F.col("cod").alias("cod_vehiculo"), level_rank("nivel_riesgo", RISK_ORDER).alias("cod_riesgo"))


def flag(cond: Column) -> Column:
    return cond.cast("int")


def risk_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary risk indicators per policy."""
    m = reuse(master_rows(spark, data_dir).select("id_poliza", "num_renovaciones", "n_siniestros", "edad",
                                                  "modelo_vehiculo", "fecha_inicio_vigencia", "fecha_fin_vigencia",
                                                  "prima_total"))
    m = attach_quantiles(m, "prima_total", {"_p75": 0.75}, [], ["id_poliza"])
    term = F.datediff("fecha_fin_vigencia", "fecha_inicio_vigencia")
    return m.select("id_poliza", flag(F.col("num_renovaciones") >= 1).alias("renovada"),
                    flag(F.col("n_siniestros") >= 1).alias("con_siniestro"), flag(F.col("edad") < 26).alias("joven"),
                    flag(F.col("edad") >= 65).alias("mayor"),
                    flag(VALUATION_YEAR - F.col("modelo_vehiculo") >= 10).alias("vehiculo_antiguo"),
                    flag(term >= 350).alias("vigencia_anual"), flag(F.col("prima_total") > F.col("_p75")).alias("prima_alta"))


def tenure_columns(as_of: str = AS_OF) -> dict:
    ten = F.greatest(F.floor(F.datediff(as_of_lit(as_of), F.col("fecha_emision")) / 365.25), F.lit(0)).cast("int")
    ten = F.when(F.col("fecha_emision").isNull(), None).otherwise(ten)
    veh = F.when(F.col("modelo_vehiculo").isNull(), None) \
        .otherwise(F.greatest(F.lit(VALUATION_YEAR) - F.col("modelo_vehiculo"), F.lit(0))).cast("int")
    disc = F.when(ten.isNull() | F.col("n_siniestros").isNull(), None) \
        .when(F.col("n_siniestros") == 0, 0.05 * F.least(ten, F.lit(5))).otherwise(F.lit(0.0))
    return {"antiguedad": ten, "edad_vehiculo": veh, "descuento_nc": disc}


def tenure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure, vehicle age and no-claim discount at the valuation date."""
    m = master_rows(spark, data_dir)
    cols = tenure_columns()
    return m.select("id_poliza", *[v.alias(k) for k, v in cols.items()])


def ratio_features(spark: SparkSession, data_dir: str, eps: float = 1e-6) -> DataFrame:
    """Frequency, severity, premium rate, cover ratio, claim burden and discounted premium."""
    m = master_rows(spark, data_dir)
    m = m.withColumns(exposure_columns()).withColumns(tenure_columns())
    return m.select("id_poliza", (F.col("n_siniestros") / (F.col("anios") + eps)).alias("frecuencia"),
                    (F.col("monto_pagado") / (F.col("n_siniestros") + eps)).alias("severidad"),
                    (F.col("prima_total") / (F.col("suma_asegurada") + eps)).alias("tasa_prima"),
                    (F.col("suma_asegurada") / (F.col("prima_total") + eps)).alias("cobertura"),
                    (F.col("monto_pagado") / (F.col("prima_total") + eps)).alias("carga"),
                    (F.col("prima_total") * (1 - F.col("descuento_nc"))).alias("prima_descontada"))


MOTOR_PLANS = ["Amplia Plus", "Limitada", "Responsabilidad Civil"]


def motor_features(policies: DataFrame, claims: DataFrame) -> tuple[DataFrame, list[str]]:
    """Claim target, numeric fields (missing ones 0) and 0/1 indicators of motor policies, and the names of the numeric ones."""
    log_amount = lambda c: F.when(F.col(c) >= 0, F.log1p(c))
    start = F.month("fecha_inicio_vigencia")
    term = F.greatest(F.datediff("fecha_fin_vigencia", "fecha_inicio_vigencia"), F.lit(0))
    age = VALUATION_YEAR - F.col("modelo_vehiculo")
    numbers = {"edad": F.col("edad"), "exposicion": term, "renovaciones": F.col("num_renovaciones"), "edad_vehiculo": age,
               "prima_log": log_amount("prima_total"), "suma_log": log_amount("suma_asegurada"),
               "tasa_prima": div(F.col("prima_total"), F.col("suma_asegurada") + 1e-8)}
    flags = {"renovada": F.col("num_renovaciones") >= 1, "joven": F.col("edad") < 26, "mayor": F.col("edad") >= 65,
             "vehiculo_antiguo": age >= 10, "vigencia_anual": term >= 350, "temporada_alta": start.isin(1, 4, 7, 12),
             "verano": start.isin(6, 7, 8), "sexo_m": F.col("sexo") == "M",
             **{f"plan_{safe_name(p).lower()}": F.col("plan") == p for p in MOTOR_PLANS}}
    claimed = claims.select("id_poliza").distinct().withColumn("claimed", F.lit(1))
    return policies.where("ramo = 'Autos'").join(claimed, "id_poliza", "left").select(
        "id_poliza", F.when(F.col("id_poliza").rlike("[05]$"), "test").otherwise("train").alias("split"),
        F.coalesce("claimed", F.lit(0)).alias("target_siniestro"),
        *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in numbers.items()],
        *[flag(F.coalesce(c, F.lit(False))).alias(name) for name, c in flags.items()]), list(numbers)


def motor_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model-ready motor policies: claim target, numbers standardised by the training rows, and indicators.

    The fitted means and deviations go to ``out_dir/escalador`` and the table, as CSV with a header, to
    ``out_dir/tabla_autos``.
    """
    out = out_dir or run_folder(spark, "motor_feature_table")
    rows, numbers = motor_features(unfilled_policies(spark, data_dir), ingest_claims(spark, data_dir))
    rows = reuse(rows)
    fit = fit_standard(scale_long(rows.where("split = 'train'"), numbers, [], "id_poliza"), ["columna"])
    write_parquet(fit.coalesce(1), os.path.join(out, "escalador"))
    saved = {r["columna"]: r for r in spark.read.parquet(os.path.join(out, "escalador")).collect()}
    scaled = {c: ((F.col(c) - saved[c]["centro"]) / saved[c]["escala"] if c in saved else F.lit(None).cast("double")).alias(f"{c}_z")
              for c in numbers}
    table = rows.select(*[scaled.get(c, F.col(c)) for c in rows.columns])
    write_csv(table, os.path.join(out, "tabla_autos"))
    return table


# ---- medical records --------------------------------------------------------------------

def is_test(id_col: str = "id_expediente") -> Column:
    return F.pmod(F.col(id_col), F.lit(5)) == 0


NUMERIC_FEATURES = ["edad", "imc", "hijos"]


def build_feature_table(records: DataFrame) -> DataFrame:
    """Log target, train-fitted median fill, robust scaling and one-hot categories."""
    df = reuse(records.withColumn("split", F.when(is_test(), "test").otherwise("train")))
    train = df.where(F.col("split") == "train")
    med_imc = quantile_params(train, "imc", {"_fill": 0.5}, [], ["id_expediente"])[0].collect()[0]["_fill"]
    df = df.withColumn("imc", F.coalesce(F.col("imc"), F.lit(med_imc)))
    train = df.where(F.col("split") == "train")
    scaled = []
    for c in NUMERIC_FEATURES:
        q = quantile_params(train, c, {"q1": 0.25, "med": 0.5, "q3": 0.75}, [], ["id_expediente"])[0].collect()[0]
        iqr = (q["q3"] - q["q1"]) if q["q3"] is not None else None
        iqr = 1.0 if not iqr else iqr
        scaled.append(((F.col(c) - F.lit(q["med"])) / F.lit(iqr)).alias(f"{c}_rs"))
    regions = levels_of(train, "region")
    return df.select("id_expediente", "split", F.ln("gasto").alias("y"), *scaled,
                     (F.col("sexo") == "male").cast("int").alias("sexo_male"),
                     (F.col("fumador") == "yes").cast("int").alias("fumador_yes"),
                     *one_hot_columns("region", regions))


def feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model-ready medical feature table, every statistic fitted on training rows.

    The table is written as CSV with a header to ``out_dir/tabla_features`` and
    returned from the stored rows' plan, materialised once.
    """
    out = out_dir or run_folder(spark, "feature_table")
    table = reuse(build_feature_table(medical_records(spark, data_dir)))
    write_csv(table, os.path.join(out, "tabla_features"))
    return table


def fit_ridge(train: DataFrame, features: list[str], target: str, alpha: float = 1.0) -> tuple[np.ndarray, float]:
    """Ridge coefficients with an unpenalised intercept.

    Spark aggregates the sums and cross-products in one pass; only the p x p
    centred Gram matrix reaches the driver, where the small system is solved.
    """
    p = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(target).alias("sy")]
    aggs += [F.sum(f).alias(f"s{i}") for i, f in enumerate(features)]
    aggs += [F.sum(F.col(f) * F.col(target)).alias(f"sy{i}") for i, f in enumerate(features)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"g{i}_{j}") for i, a in enumerate(features)
             for j, b in enumerate(features) if j >= i]
    r = train.agg(*aggs).collect()[0]
    n = float(r["n"])
    mx = np.array([r[f"s{i}"] for i in range(p)], dtype=float) / n
    my = r["sy"] / n
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            g[i, j] = g[j, i] = r[f"g{i}_{j}"]
    xtx = g - n * np.outer(mx, mx)
    xty = np.array([r[f"sy{i}"] for i in range(p)], dtype=float) - n * mx * my
    b = np.linalg.solve(xtx + alpha * np.eye(p), xty)
    return b, float(my - mx @ b)


def model_features(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c not in ("id_expediente", "split", "y")]


def ridge_predictions(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> tuple[DataFrame, list, np.ndarray, float]:
    records = medical_records(spark, data_dir)
    table = reuse(build_feature_table(records))
    feats = model_features(table)
    b, c = fit_ridge(table.where(F.col("split") == "train"), feats, "y", alpha)
    lin = F.lit(c)
    for f, coef in zip(feats, b):
        lin = lin + F.col(f) * float(coef)
    pred = table.join(records.select("id_expediente", "gasto"), "id_expediente") \
        .withColumns({"yhat": lin, "prediccion": F.exp(lin)})
    return pred, feats, b, c


def coefficients(spark: SparkSession, feats: list, b: np.ndarray, c: float) -> DataFrame:
    return spark.createDataFrame([("intercepto", float(c))] + [(f, float(v)) for f, v in zip(feats, b)],
                                 "feature string, coeficiente double")


def cost_model_training(spark: SparkSession, data_dir: str, alpha: float = 1.0,
                        out_dir: str | None = None) -> DataFrame:
    """Ridge model of log medical cost: fit on train rows, report on train and test.

    The fitted coefficients with their feature names go to ``out_dir/coeficientes``
    and the test-row predictions with ``id_expediente`` to ``out_dir/predicciones_test``.
    """
    out = out_dir or run_folder(spark, "cost_model_training")
    pred, feats, b, c = ridge_predictions(spark, data_dir, alpha)
    write_parquet(coefficients(spark, feats, b, c).coalesce(1), os.path.join(out, "coeficientes"))
    write_parquet(pred.where(F.col("split") == "test").select("id_expediente", "gasto", "prediccion"),
                  os.path.join(out, "predicciones_test"))
    err = F.abs(F.col("gasto") - F.col("prediccion"))
    # One aggregate per split; the total sum of squares is taken about the split's mean.
    g = pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("_sy"), F.sum(F.col("y") * F.col("y")).alias("_syy"),
        F.sum((F.col("y") - F.col("yhat")) ** 2).alias("_sse"),
        F.avg(err).alias("mae"), (F.avg(div(err, F.col("gasto"))) * 100).alias("mape"),
        div(F.sum(err), F.sum("gasto")).alias("error_rel"))
    sst = F.col("_syy") - F.col("_sy") * F.col("_sy") / F.col("n")
    return g.select("split", "n", (1 - div(F.col("_sse"), sst)).alias("r2_log"), "mae", "mape", "error_rel")


def target_encode(spark: SparkSession, data_dir: str, k: float = 15.0) -> DataFrame:
    """Smoothed target encoding of region by cost, fitted on training records."""
    df = reuse(medical_records(spark, data_dir))
    train = df.where(~is_test())
    g = train.agg(F.avg("gasto")).collect()[0][0]
    stats = train.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("gasto").alias("_m"))
    out = join_params(df, stats, ["region"])
    te = F.when(F.col("region").isNotNull() & F.col("_n").isNotNull(),
                (F.col("_n") * F.col("_m") + k * F.lit(g)) / (F.col("_n") + k))
    return out.select("id_expediente", "region", te.alias("region_te"))


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, squares and a capped child count of medical records."""
    df = medical_records(spark, data_dir)
    smoker = (F.col("fumador") == "yes").cast("double")
    return df.select("id_expediente", (F.col("edad") * F.col("imc")).alias("edad_x_imc"),
                     (F.col("edad").cast("double") ** 2).alias("edad2"), (F.col("imc") ** 2).alias("imc2"),
                     (smoker * F.col("imc")).alias("fumador_x_imc"), F.least(F.col("hijos"), F.lit(3)).alias("hijos_tope"))


RISK_WEIGHTS = {"fumador": 3.0, "imc": 1.0, "edad": 1.0, "hijos": 1.0}


def risk_index_of(df: DataFrame, weights: dict = RISK_WEIGHTS) -> DataFrame:
    imc, edad = F.col("imc"), F.col("edad")
    imc_score = F.when(imc >= 30, 2).when(imc >= 25, 1).otherwise(0)
    edad_score = F.when(edad >= 50, 2).when(edad >= 35, 1).otherwise(0)
    idx = (weights["fumador"] * (F.col("fumador") == "yes").cast("double") + weights["imc"] * imc_score
           + weights["edad"] * edad_score + weights["hijos"] * (F.col("hijos") >= 3).cast("double"))
    out = df.withColumn("indice", idx.cast("double"))
    mm = out.agg(F.min("indice").alias("_mn"), F.max("indice").alias("_mx"))
    out = join_params(out, mm, [])
    norm = F.when(F.col("_mx") == F.col("_mn"), F.lit(0.0)) \
        .otherwise((F.col("indice") - F.col("_mn")) / (F.col("_mx") - F.col("_mn")))
    return out.withColumn("indice_norm", norm).drop("_mn", "_mx")


def risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted risk index of medical records, min-max normalised."""
    return risk_index_of(medical_records(spark, data_dir)).select("id_expediente", "indice", "indice_norm")


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, high-cost rate, mean and median cost per decile of the risk index."""
    df = reuse(risk_index_of(medical_records(spark, data_dir)).select("id_expediente", "indice", "gasto"))
    edges = [r["q"] for r in exact_quantiles(df, "indice", [i / 10 for i in range(1, 10)], [], ["id_expediente"])
             .orderBy("p").collect()]
    p75 = exact_quantiles(df, "gasto", [0.75], [], ["id_expediente"]).collect()[0]["q"]
    decil = F.lit(1)
    for e in edges:
        decil = decil + (F.col("indice") > F.lit(e)).cast("int")
    d = df.withColumns({"decil": decil.cast("int"), "_alto": (F.col("gasto") > F.lit(p75)).cast("double")})
    g = d.groupBy("decil").agg(F.count(F.lit(1)).alias("n"), F.avg("_alto").alias("tasa_alto"),
                               F.avg("gasto").alias("gasto_medio"))
    med, bounded = quantile_params(d, "gasto", {"gasto_mediana": 0.5}, ["decil"], ["id_expediente"])
    return join_params(g, med, ["decil"], bounded=bounded)


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medical features ranked by absolute correlation with cost."""
    df = medical_records(spark, data_dir)
    feats = {"edad": F.col("edad").cast("double"), "imc": F.col("imc"), "hijos": F.col("hijos").cast("double"),
             "fumador": (F.col("fumador") == "yes").cast("double"), "sexo": (F.col("sexo") == "male").cast("double")}
    aggs = [pairwise_corr(v, F.col("gasto"))[1].alias(k) for k, v in feats.items()]
    wide = df.agg(*aggs)
    long = wide.select(F.stack(F.lit(len(feats)), *[x for k in feats for x in (F.lit(k), F.col(k))]).alias("feature", "r"))
    w = Window.orderBy(F.abs("r").desc_nulls_last(), "feature")
    return long.withColumn("posicion", F.row_number().over(w))


FIXED_BINS_SQL = over_clean_tables("""
, d AS (SELECT id_poliza, prima_total, (2026 - modelo_vehiculo)::INTEGER AS antiguedad FROM p)
SELECT id_poliza, antiguedad,
  CASE WHEN antiguedad BETWEEN 0 AND 3 THEN '0-3' WHEN antiguedad BETWEEN 4 AND 7 THEN '4-7'
       WHEN antiguedad BETWEEN 8 AND 12 THEN '8-12' WHEN antiguedad BETWEEN 13 AND 100 THEN '13+' END AS banda_vehiculo,
  CASE WHEN prima_total < 0 THEN NULL WHEN prima_total <= 5000 THEN 'hasta_5k' WHEN prima_total <= 15000 THEN '5k-15k'
       WHEN prima_total <= 50000 THEN '15k-50k' WHEN prima_total > 50000 THEN '50k+' END AS banda_prima FROM d
""")

LABEL_ENCODE_SQL = over_clean_tables("""
, v AS (SELECT tipo_vehiculo, row_number() OVER (ORDER BY tipo_vehiculo) - 1 AS codigo
        FROM (SELECT DISTINCT tipo_vehiculo FROM m WHERE tipo_vehiculo IS NOT NULL))
SELECT id_poliza, codigo AS cod_vehiculo, CASE nivel_riesgo WHEN 'BAJO' THEN 0 WHEN 'MEDIO' THEN 1 ELSE 2 END AS cod_riesgo
FROM m LEFT JOIN v USING (tipo_vehiculo)
""")

TARGET_ENCODE_SQL = """
WITH e AS (SELECT DISTINCT * FROM expedientes_medicos), t AS (SELECT * FROM e WHERE id_expediente % 5 <> 0),
r AS (SELECT region, (sum(gasto) + 15 * (SELECT avg(gasto) FROM t)) / (count(gasto) + 15) AS region_te
      FROM t WHERE region IS NOT NULL GROUP BY region)
SELECT id_expediente, region, region_te FROM e LEFT JOIN r USING (region)
"""

RISK_INDICATORS_SQL = over_clean_tables("""
SELECT id_poliza, (p.num_renovaciones >= 1)::INTEGER AS renovada, (m.n_siniestros >= 1)::INTEGER AS con_siniestro,
  (m.edad < 26)::INTEGER AS joven, (m.edad >= 65)::INTEGER AS mayor,
  (2026 - p.modelo_vehiculo >= 10)::INTEGER AS vehiculo_antiguo,
  (p.fecha_fin_vigencia - p.fecha_inicio_vigencia >= 350)::INTEGER AS vigencia_anual,
  (m.prima_total > (SELECT quantile_cont(prima_total, 0.75) FROM m))::INTEGER AS prima_alta FROM m JOIN p USING (id_poliza)
""")

TENURE_FEATURES_SQL = over_clean_tables("""
, d AS (SELECT id_poliza, m.n_siniestros, p.modelo_vehiculo,
          CASE WHEN m.fecha_emision IS NOT NULL
               THEN greatest(trunc((DATE '2026-01-01' - m.fecha_emision) / 365.25), 0)::INTEGER END AS antiguedad
        FROM m JOIN p USING (id_poliza))
SELECT id_poliza, antiguedad, CASE WHEN modelo_vehiculo IS NOT NULL THEN greatest(2026 - modelo_vehiculo, 0) END AS edad_vehiculo,
  CASE WHEN antiguedad IS NULL THEN NULL WHEN n_siniestros = 0 THEN (0.05 * least(antiguedad, 5))::DOUBLE ELSE 0 END AS descuento_nc
FROM d
""")

QUANTILE_BINS_SQL = over_clean_tables("""
, q AS (SELECT quantile_cont(prima_total, [0.25, 0.5, 0.75]) AS e FROM p)
SELECT id_poliza, prima_total, CASE WHEN prima_total <= e[1] THEN 'Q1' WHEN prima_total <= e[2] THEN 'Q2' WHEN prima_total <= e[3] THEN 'Q3'
  WHEN prima_total IS NOT NULL THEN 'Q4' END AS cuartil FROM p, q
""")

ONE_HOT_SQL = over_clean_tables("SELECT id_poliza, " + ", ".join(
    f"coalesce(({c} = '{level}')::INTEGER, 0) AS {c}_{level.replace(' ', '_')}" for c, levels in
    {"forma_pago": ["Mensual", "Semestral", "Trimestral"], "canal_venta": ["Banca Seguros", "Broker", "Digital", "Telemarketing"]}.items()
    for level in levels) + " FROM p")

RATIO_FEATURES_SQL = f"""
WITH m AS ({MASTER_TABLE_SQL}), e AS ({POLICY_EXPOSURE_SQL}), t AS ({TENURE_FEATURES_SQL})
SELECT id_poliza, n_siniestros / (anios + 1e-6) AS frecuencia, monto_pagado / (n_siniestros + 1e-6) AS severidad, prima_total / (suma_asegurada + 1e-6) AS tasa_prima,
  suma_asegurada / (prima_total + 1e-6) AS cobertura, monto_pagado / (prima_total + 1e-6) AS carga, prima_total * (1 - descuento_nc) AS prima_descontada
FROM m JOIN e USING (id_poliza) JOIN t USING (id_poliza)
"""

_RECORDS = "WITH r AS (SELECT DISTINCT ON (id_expediente) * FROM expedientes_medicos)"

INTERACTIONS_SQL = _RECORDS + """
SELECT id_expediente, edad * imc AS edad_x_imc, (edad * edad)::DOUBLE AS edad2, imc * imc AS imc2, (fumador = 'yes')::INTEGER * imc AS fumador_x_imc,
  least(hijos, 3) AS hijos_tope FROM r
"""

_RISK_INDEX = _RECORDS + """, i AS (SELECT *, (3 * (fumador = 'yes')::INTEGER + CASE WHEN imc >= 30 THEN 2 WHEN imc >= 25 THEN 1 ELSE 0 END
  + CASE WHEN edad >= 50 THEN 2 WHEN edad >= 35 THEN 1 ELSE 0 END + (hijos >= 3)::INTEGER)::DOUBLE AS indice FROM r)
"""

RISK_INDEX_SQL = _RISK_INDEX + """SELECT id_expediente, indice,
  coalesce((indice - min(indice) OVER ()) / nullif(max(indice) OVER () - min(indice) OVER (), 0), 0) AS indice_norm FROM i"""

LIFT_TABLE_SQL = _RISK_INDEX + """, q AS (SELECT quantile_cont(indice, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e, quantile_cont(gasto, 0.75) AS alto FROM i)
SELECT (1 + len(list_filter(e, lambda x: x < indice)))::INTEGER AS decil, count(*) AS n, avg((gasto > alto)::INTEGER) AS tasa_alto, avg(gasto) AS gasto_medio,
  quantile_cont(gasto, 0.5) AS gasto_mediana FROM i, q GROUP BY 1"""

FEATURE_RANKING_SQL = _RECORDS + """, f AS (SELECT edad, imc, hijos, (fumador = 'yes')::INTEGER AS fumador, (sexo = 'male')::INTEGER AS sexo, gasto FROM r),
c AS (""" + " UNION ALL ".join(f"SELECT '{c}' AS feature, corr({c}, gasto) FILTER (WHERE {c} IS NOT NULL) AS r FROM f" for c in
                              ["edad", "imc", "hijos", "fumador", "sexo"]) + """)
SELECT feature, r, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature)::INTEGER AS posicion FROM c"""
