"""Portfolio reports over clean policies: totals, pivots, shares, ranks, samples and audits."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actuaria.functions.formatting import format_columns, millions
from actuaria.functions.numeric import div, hash_uniform
from actuaria.functions.text import collapse_ws, title_case
from actuaria.operators.params import broadcast_if_small, join_params, small_or_none
from actuaria.operators.ranking import attach_quantiles, with_group_position
from actuaria.operators.reshape import TOTAL, pivot_with_margins, value_counts
from actuaria.plans.ingest import ingest_claims, ingest_policies, unfilled_policies, master_rows, master_table, over_clean_tables
from actuaria.session import reuse, run_folder
from actuaria.sources.files import publish_parquet, write_csv, write_parquet
from actuaria.sources.tables import load

log = logging.getLogger(__name__)

VAT = 1.16
HIGH_PREMIUM = 10_000.0


def enrich_with_lines(policies: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join of the line catalogue, broadcast once its row count is checked."""
    cat = lines.select("ramo", "nombre_largo", "tasa_base")
    return policies.join(broadcast_if_small(cat), "ramo", "left")


def line_summary(enriched: DataFrame) -> DataFrame:
    g = enriched.groupBy("nombre_largo").agg(
        F.count(F.lit(1)).alias("polizas"),
        F.sum("prima_total").alias("prima_total"),
        F.avg("prima_total").alias("prima_prom"),
        F.sum(F.col("suma_asegurada") * F.col("tasa_base") * VAT).alias("prima_calc_tot"),
        F.count_if(F.col("prima_total") > HIGH_PREMIUM).alias("alto_riesgo"))
    # The grouped table has one row per line, so a global window over it is tiny.
    total = F.sum("prima_total").over(Window.partitionBy())
    return g.select("nombre_largo", "polizas", "prima_total", "prima_prom", "prima_calc_tot", "alto_riesgo",
                    (div(F.col("prima_total"), total) * 100).alias("pct_cartera"),
                    (div(F.col("alto_riesgo"), F.col("polizas")) * 100).alias("frec_alto_riesgo"))


def executive_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Premium summary per line long name: counts, totals, tariff premium, high-risk share.

    The job also exports its tables under ``out_dir`` (by default a new folder under
    the session's shared folder): the enriched clean policies as Parquet and as CSV
    with a header, the agent ranking, the premium pivot, the state-by-line pivot and
    the summary itself. The clean policies are materialised once and feed them all.
    """
    out = out_dir or run_folder(spark, "executive_report")
    policies = reuse(ingest_policies(spark, data_dir))
    enriched = enrich_with_lines(policies, load(spark, data_dir, "ramos"))
    write_parquet(enriched, os.path.join(out, "polizas_enriquecidas"))
    write_csv(enriched, os.path.join(out, "polizas_enriquecidas_csv"))
    write_parquet(agent_ranking_of(policies, load(spark, data_dir, "agentes")), os.path.join(out, "agent_ranking"))
    write_parquet(premium_pivot_of(enriched), os.path.join(out, "premium_pivot"))
    write_parquet(state_line_pivot_of(policies), os.path.join(out, "state_line_pivot"))
    report = line_summary(enriched)
    write_parquet(report, os.path.join(out, "executive_report"))
    return report


def agent_ranking_of(policies: DataFrame, agents: DataFrame, flat_rate: float = 0.10) -> DataFrame:
    g = policies.where(F.col("agente_id").isNotNull()).groupBy("agente_id").agg(
        F.count(F.lit(1)).alias("polizas"), F.sum("prima_total").alias("prima_total"))
    cat = agents.select("agente_id", F.col("nombre").alias("nombre_agente"), "comision_pct")
    g = g.join(broadcast_if_small(cat), "agente_id", "left")
    # One row per agent: the agent roster is small, a global order over it is cheap.
    w = Window.orderBy(F.col("prima_total").desc_nulls_last(), F.col("agente_id").asc())
    return g.select("agente_id", "nombre_agente", "polizas", "prima_total",
                    (F.col("prima_total") * flat_rate).alias("comision_fija"),
                    (F.col("prima_total") * F.col("comision_pct")).alias("comision_agente"),
                    F.row_number().over(w).alias("posicion"))


def agent_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents ranked by premium written, with flat and own-rate commission."""
    return agent_ranking_of(unfilled_policies(spark, data_dir), load(spark, data_dir, "agentes"))


AGE_GROUPS = [("edad_18_30", 0, 30), ("edad_31_45", 30, 45), ("edad_46_60", 45, 60), ("edad_61_mas", 60, 100)]


def age_group(col: str = "edad", labels: list[tuple[str, int, int]] = AGE_GROUPS):
    expr = None
    for name, lo, hi in labels:
        cond = (F.col(col) > lo) & (F.col(col) <= hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def premium_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium in thousands by line long name and age group, with TOTAL margins."""
    return premium_pivot_of(enrich_with_lines(unfilled_policies(spark, data_dir), load(spark, data_dir, "ramos")))


def premium_pivot_of(enriched: DataFrame) -> DataFrame:
    df = enriched.withColumn("_grupo", age_group()) \
        .where(F.col("_grupo").isNotNull() & F.col("nombre_largo").isNotNull())
    return pivot_with_margins(df, "nombre_largo", F.col("_grupo"), {n: n for n, _, _ in AGE_GROUPS},
                              F.col("prima_total"), scale=1000.0)


LINE_COLUMNS = {"autos": "Autos", "gmm": "GMM", "vida": "Vida", "accidentes_personales": "Accidentes Personales"}


def state_line_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy counts by state and line, with TOTAL margins."""
    return state_line_pivot_of(unfilled_policies(spark, data_dir))


def state_line_pivot_of(policies: DataFrame) -> DataFrame:
    df = policies.where(F.col("estado").isNotNull() & F.col("ramo").isNotNull())
    return pivot_with_margins(df, "estado", F.col("ramo"), LINE_COLUMNS, None, cast="long")


RISK_LEVELS = ["BAJO", "MEDIO", "ALTO"]


def risk_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim risk level by line: counts with TOTAL margins and row percentages."""
    m = master_table(spark, data_dir)
    counts = m.groupBy("nivel_riesgo", "ramo").agg(F.count(F.lit(1)).alias("n"))
    # The cell table is levels x lines: small and bounded, so the grid is built from it.
    cells = counts.union(counts.groupBy("nivel_riesgo").agg(F.sum("n")).select("nivel_riesgo", F.lit(TOTAL), "sum(n)")) \
        .where(F.col("ramo").isNotNull())
    cells = cells.union(cells.groupBy("ramo").agg(F.sum("n")).select(F.lit(TOTAL), "ramo", "sum(n)"))
    grid = cells.select("ramo").distinct() \
        .withColumn("nivel_riesgo", F.explode(F.array(*[F.lit(x) for x in RISK_LEVELS + [TOTAL]])))
    out = grid.join(cells, ["nivel_riesgo", "ramo"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    row_total = F.max(F.when(F.col("ramo") == TOTAL, F.col("n"))).over(Window.partitionBy("nivel_riesgo"))
    return out.select("nivel_riesgo", "ramo", "n", (div(F.col("n"), row_total) * 100).alias("pct_fila"))


def monthly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies and premium per issue month and line."""
    df = unfilled_policies(spark, data_dir).where(F.col("fecha_emision").isNotNull())
    return df.groupBy(F.trunc("fecha_emision", "month").alias("mes"), "ramo").agg(
        F.count(F.lit(1)).alias("polizas"),
        F.coalesce(F.sum("prima_total"), F.lit(0.0)).alias("prima_total"),
        F.avg("prima_total").alias("prima_media"))


def loss_ratio_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss ratio as a ratio of sums by line and cover-start year or month."""
    df = master_rows(spark, data_dir).where(F.col("fecha_inicio_vigencia").isNotNull())
    grains = F.explode(F.array(
        F.struct(F.lit("anio").alias("grano"), F.trunc("fecha_inicio_vigencia", "year").alias("periodo")),
        F.struct(F.lit("mes").alias("grano"), F.trunc("fecha_inicio_vigencia", "month").alias("periodo"))))
    long = df.select("ramo", "monto_pagado", "prima_total", grains.alias("g"))
    out = long.groupBy("ramo", F.col("g.grano").alias("grano"), F.col("g.periodo").alias("periodo")).agg(
        F.count(F.lit(1)).alias("polizas"), F.sum("monto_pagado").alias("pagado"), F.sum("prima_total").alias("prima"))
    return out.withColumn("loss_ratio", div(F.col("pagado"), F.col("prima")))


def policy_years(start: str = "fecha_inicio_vigencia", end: str = "fecha_fin_vigencia"):
    days = F.datediff(F.col(end), F.col(start))
    return F.when(days > 0, days / 365.25).otherwise(F.lit(0.0))


def claim_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per policy-year of exposure and per policy, by line."""
    df = master_rows(spark, data_dir)
    g = df.groupBy("ramo").agg(F.count(F.lit(1)).alias("polizas"),
                               F.sum("n_siniestros").cast("long").alias("siniestros"),
                               F.sum(F.coalesce(policy_years(), F.lit(0.0))).alias("anios_poliza"))
    return g.withColumns({"frecuencia_anual": div(F.col("siniestros"), F.col("anios_poliza")),
                          "frecuencia_por_poliza": F.col("siniestros") / F.col("polizas")})


def portfolio_metrics_of(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Count, sum, mean, min, max and population SD of ``value`` per group."""
    return df.groupBy(*by).agg(F.count(value).alias("n"), F.sum(value).alias("suma"), F.avg(value).alias("media"),
                               F.min(value).alias("minimo"), F.max(value).alias("maximo"),
                               F.stddev_pop(value).alias("sd"))


def portfolio_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross premium metrics per line."""
    return portfolio_metrics_of(unfilled_policies(spark, data_dir), "prima_total", ["ramo"])


def premium_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and coefficient of variation of net premium per line."""
    df = ingest_policies(spark, data_dir).where(F.col("prima_neta").isNotNull())
    g = df.groupBy("ramo").agg(F.max("prima_neta").alias("_mx"), F.min("prima_neta").alias("_mn"),
                               F.stddev_samp("prima_neta").alias("_sd"), F.avg("prima_neta").alias("_m"),
                               F.count("prima_neta").alias("_n"))
    cv = F.when(F.col("_n") < 2, None).when(F.col("_m") == 0, 0.0).otherwise(F.col("_sd") / F.col("_m"))
    return g.select("ramo", (F.col("_mx") - F.col("_mn")).alias("rango"), cv.alias("cv"))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of cancelled policies per sales channel and line."""
    g = unfilled_policies(spark, data_dir).groupBy("canal_venta", "ramo").agg(
        F.count(F.lit(1)).alias("polizas"), F.count_if(F.col("status_poliza") == "Cancelada").alias("canceladas"))
    return g.withColumn("tasa", F.col("canceladas") / F.col("polizas"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct agents, states, plans and policyholders per line."""
    return unfilled_policies(spark, data_dir).groupBy("ramo").agg(
        F.count_distinct("agente_id").alias("agentes"), F.count_distinct("estado").alias("estados"),
        F.count_distinct("plan").alias("planes"), F.count_distinct("rfc").alias("titulares"))


def approx_distinct_of(df: DataFrame, col: str, name: str, by: str) -> DataFrame:
    """Distinct values per group from a theta sketch of 65,536 entries: exact up to there, about 0.4% off beyond."""
    return df.where(F.col(by).isNotNull()).groupBy(by) \
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg(col, 16)).cast("long").alias(name))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct policyholders and claims per line."""
    pol = unfilled_policies(spark, data_dir)
    raw_claims = load(spark, data_dir, "siniestros")
    t = approx_distinct_of(pol, "rfc", "titulares", "ramo")
    s = approx_distinct_of(raw_claims, "id_siniestro", "siniestros", "ramo")
    return t.join(s, "ramo", "full").select("ramo", F.coalesce("titulares", F.lit(0)).cast("long").alias("titulares"),
                                             F.coalesce("siniestros", F.lit(0)).cast("long").alias("siniestros"))


def state_premium_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium per state as a percentage of the portfolio total."""
    g = unfilled_policies(spark, data_dir).groupBy("estado").agg(F.sum("prima_total").alias("prima_total"))
    total = F.sum("prima_total").over(Window.partitionBy())
    return g.withColumn("pct", div(F.col("prima_total"), total) * 100)


def deviation_from_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy's premium against its line's median and mean."""
    pol = unfilled_policies(spark, data_dir).select("id_poliza", "ramo", "prima_total")
    means = pol.groupBy("ramo").agg(F.avg("prima_total").alias("media_ramo"))
    df = attach_quantiles(pol, "prima_total", {"mediana_ramo": 0.5}, by=["ramo"], key=["id_poliza"])
    df = join_params(df, means, ["ramo"])
    return df.select("id_poliza", "ramo", "prima_total", "mediana_ramo", "media_ramo",
                     (F.col("prima_total") - F.col("mediana_ramo")).alias("dif_mediana"),
                     (div(F.col("prima_total") - F.col("media_ramo"), F.col("media_ramo")) * 100).alias("desv_pct"))


def agent_relative_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent's premium relative to the largest producer."""
    g = unfilled_policies(spark, data_dir).where(F.col("agente_id").isNotNull()).groupBy("agente_id").agg(
        F.coalesce(F.sum("prima_total"), F.lit(0.0)).alias("prima_total"))
    top = F.max("prima_total").over(Window.partitionBy())
    return g.withColumn("relativo", div(F.col("prima_total"), top))


def premium_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every policy by gross premium within its line (distributed ranking)."""
    pol = unfilled_policies(spark, data_dir).select("id_poliza", "ramo", "prima_total")
    out = with_group_position(pol, ["ramo"], [F.col("prima_total").desc_nulls_last(), F.col("id_poliza").asc()],
                              "posicion")
    return out.select("id_poliza", "ramo", "prima_total", F.col("posicion").cast("int").alias("posicion"))


def sample_policies_of(policies: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) policies: the n smallest hash draws, a distributed top-k."""
    u = hash_uniform(F.col("id_poliza"), seed=seed)
    return policies.withColumn("_u", u).orderBy("_u", "id_poliza").limit(n).drop("_u")


def sample_policies(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded sample of one thousand clean policies, stable under repartitioning."""
    return sample_policies_of(ingest_policies(spark, data_dir), 1000, seed) \
        .select("id_poliza", "ramo", "prima_total", "suma_asegurada")


def split_of(df: DataFrame, key: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    return df.withColumn("split", F.when(hash_uniform(F.col(key), seed=seed) < test, "test").otherwise("train"))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train/test assignment from a hash of the policy id: about 20% test, stable everywhere."""
    return split_of(unfilled_policies(spark, data_dir).select("id_poliza"), "id_poliza", 0.2, seed)


# Line codes in policy numbers and the line they stand for.
LINE_CODES = {"GMM": "GMM", "AUT": "Autos", "VID": "Vida", "ACC": "Accidentes Personales"}
POLICY_NUMBER = r"^([A-Z]+)-([0-9]{2})-([0-9]+)"


def policy_number_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Line code, year and sequence from the policy number, checked against the recorded line.

    The share of policies whose code agrees with their line is written to
    ``out_dir/coincidencia_codigo`` and logged.
    """
    out_root = out_dir or run_folder(spark, "policy_number_audit")
    audit = reuse(policy_number_parts(unfilled_policies(spark, data_dir)))
    share = publish_parquet(code_agreement_share(audit), os.path.join(out_root, "coincidencia_codigo"))
    log.info("policies whose number code agrees with the line: %s", share.first()["share_coincide"])
    return audit


def policy_number_parts(df: DataFrame) -> DataFrame:
    """Parsed policy-number parts of each policy and whether the code agrees with the line."""
    num = F.upper(F.col("num_poliza"))
    ok = num.rlike(POLICY_NUMBER)
    code = F.when(ok, F.regexp_extract(num, POLICY_NUMBER, 1))
    mapping = F.create_map(*[F.lit(x) for kv in LINE_CODES.items() for x in kv])
    out = df.select("id_poliza", "ramo", code.alias("cod_ramo"),
                    F.when(ok, 2000 + F.regexp_extract(num, POLICY_NUMBER, 2).cast("int")).alias("anio_poliza"),
                    F.when(ok, F.regexp_extract(num, POLICY_NUMBER, 3)).alias("secuencia"))
    out = out.withColumn("ramo_codigo", F.try_element_at(mapping, F.col("cod_ramo")))
    return out.select("id_poliza", "cod_ramo", F.col("anio_poliza").cast("int"), "secuencia", "ramo_codigo",
                      F.coalesce(F.col("ramo") == F.col("ramo_codigo"), F.lit(False)).alias("coincide"))


def code_agreement_share(audit: DataFrame) -> DataFrame:
    return audit.agg(F.avg(F.col("coincide").cast("double")).alias("share_coincide"))


NAME_COLUMNS = ["nombre", "apellido_paterno", "apellido_materno"]


def name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, single-spaced, title-cased names with first name and full name."""
    df = unfilled_policies(spark, data_dir)
    clean = df.select("id_poliza", *[title_case(collapse_ws(F.col(c))).alias(c) for c in NAME_COLUMNS])
    full = F.concat_ws(" ", *[F.col(c) for c in NAME_COLUMNS])
    return clean.select("id_poliza", *NAME_COLUMNS, F.split(F.col("nombre"), " ").getItem(0).alias("primer_nombre"),
                        F.nullif(full, F.lit("")).alias("nombre_completo"))


REQUIRED_FOR_PRICING = ["suma_asegurada", "prima_neta", "edad", "fecha_inicio_vigencia", "fecha_fin_vigencia",
                        "agente_id"]


def incomplete_policies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean policies missing a field needed for pricing, naming the missing fields.

    The number of complete and incomplete policies is written to
    ``out_dir/completitud`` and logged.
    """
    out_root = out_dir or run_folder(spark, "incomplete_policies")
    df = ingest_policies(spark, data_dir)
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FOR_PRICING]),
                       lambda x: x.isNotNull())
    out = reuse(df.select("id_poliza", missing.alias("faltantes")))
    counts = out.agg(F.count_if(F.size("faltantes") == 0).alias("completas"),
                     F.count_if(F.size("faltantes") > 0).alias("incompletas"))
    counts = publish_parquet(counts, os.path.join(out_root, "completitud"))
    log.info("policies complete for pricing: %d", counts.first()["completas"])
    return out.where(F.size("faltantes") > 0).withColumn("n_faltantes", F.size("faltantes").cast("int"))


def column_stats(df: DataFrame) -> DataFrame:
    """Per column: type, null count, exact distinct count and smallest value as text.

    Distinct counts come from a long (column, value) form grouped twice, instead of
    one ``count_distinct`` per column, which would expand every row once per column.
    """
    cols = df.columns
    n_cols = len(cols)
    mins = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
                  *[F.min(c).cast("string").alias(f"m_{i}") for i, c in enumerate(cols)])
    nulls = mins.select("_rows", F.stack(F.lit(n_cols), *[x for i, c in enumerate(cols) for x in
                                                            (F.lit(c), F.col(f"n_{i}"), F.col(f"m_{i}"))])
                        .alias("columna", "nulos", "ejemplo"))
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))
                                         for c in cols])).alias("kv")).select("kv.c", "kv.v").where(F.col("v").isNotNull())
    distinct = long.distinct().groupBy("c").agg(F.count(F.lit(1)).alias("distintos"))
    types = df.sparkSession.createDataFrame([(f.name, f.dataType.simpleString(), i) for i, f in enumerate(df.schema.fields)],
                                            "columna string, tipo string, _ord int")
    out = nulls.join(F.broadcast(types), "columna").join(distinct.withColumnRenamed("c", "columna"), "columna", "left")
    return out.select("columna", "tipo", F.col("nulos").cast("long").alias("nulos"),
                      (F.col("nulos") / F.col("_rows") * 100).alias("pct_nulos"),
                      F.coalesce(F.col("distintos"), F.lit(0)).cast("long").alias("distintos"), "ejemplo", "_rows", "_ord")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every raw policy column: type, nulls, distinct count, example."""
    return column_stats(load(spark, data_dir, "polizas")).drop("_rows", "_ord")


INT_LIMITS = [("tinyint", 127), ("smallint", 32_767), ("int", 2_147_483_647)]


def type_compaction_plan(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Proposed compact types of the clean policy table."""
    return compact_types(ingest_policies(spark, data_dir), threshold)


def compact_types(df: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Proposed compact types: categories for low-cardinality text, narrow integers by range."""
    stats = column_stats(df)
    int_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("int", "bigint", "smallint", "tinyint")]
    maxabs = df.agg(*[F.max(F.abs(F.col(c))).cast("long").alias(c) for c in int_cols]) if int_cols else None
    out = stats.withColumn("ratio", F.col("distintos") / F.col("_rows"))
    if maxabs is not None:
        ma = maxabs.select(F.stack(F.lit(len(int_cols)), *[x for c in int_cols for x in (F.lit(c), F.col(c))])
                           .alias("columna", "_maxabs"))
        out = out.join(F.broadcast(ma), "columna", "left")
    else:
        out = out.withColumn("_maxabs", F.lit(None).cast("long"))
    narrow = F.when(F.col("_maxabs").isNull(), F.lit("tinyint"))
    for name, lim in INT_LIMITS:
        narrow = narrow.when(F.col("_maxabs") <= lim, F.lit(name))
    narrow = narrow.otherwise(F.lit("bigint"))
    proposed = (F.when(F.col("tipo") == "string", F.when(F.col("ratio") < threshold, "category").otherwise("string"))
                .when(F.col("tipo").isin("int", "bigint", "smallint", "tinyint"), narrow)
                .otherwise(F.col("tipo")))
    return out.select("columna", F.col("tipo").alias("tipo_actual"), "distintos", "ratio",
                      proposed.alias("tipo_propuesto"))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files of a written table."""
    return spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0] or 0


def changed_values(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(columna, cambiados): rows of ``before`` whose value differs in ``after``. Two nulls are equal; a lost row has changed."""
    columns = before.columns
    other = after.select(F.col(key).alias("_key"), F.struct(*columns).alias("_after"))
    same = lambda c: F.col("_key").isNotNull() & F.col(c).eqNullSafe(F.col("_after").getField(c))
    counts = before.join(other, F.col(key) == F.col("_key"), "left").agg(*[F.count_if(~same(c)).alias(c) for c in columns])
    return counts.select(F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c))]).alias("columna", "cambiados"))


def compact_policies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the clean policies in the proposed compact types and compare every value with the original.

    Both tables are written, to ``out_dir/polizas`` and ``out_dir/polizas_compactas``, and their sizes to
    ``out_dir/tamanos``. The job fails if any value changed. One row per column: its type before and
    after, and how many policies differ.
    """
    out = out_dir or run_folder(spark, "compact_policies")
    plain = publish_parquet(ingest_policies(spark, data_dir), os.path.join(out, "polizas"))
    proposed = {r["columna"]: r["tipo_propuesto"] for r in compact_types(plain).collect()}
    types = {c: "string" if proposed[c] == "category" else proposed[c] for c in plain.columns}
    compact = publish_parquet(plain.select(*[F.col(c).cast(types[c]).alias(c) for c in plain.columns]), os.path.join(out, "polizas_compactas"))
    sizes = spark.createDataFrame([(t, stored_bytes(spark, os.path.join(out, t))) for t in ("polizas", "polizas_compactas")], "tabla string, bytes long")
    write_parquet(sizes.coalesce(1), os.path.join(out, "tamanos"))
    log.info("stored bytes of the policy table: %s", dict(map(tuple, sizes.collect())))
    changes = {r["columna"]: r["cambiados"] for r in changed_values(plain, compact, "id_poliza").collect()}
    if any(changes.values()):
        raise ValueError(f"compact types changed values: { {c: n for c, n in changes.items() if n} }")
    return spark.createDataFrame([(c, dict(plain.dtypes)[c], dict(compact.dtypes)[c], changes[c]) for c in plain.columns],
                                 "columna string, tipo_actual string, tipo_nuevo string, cambiados long")


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose policy or hospital is unknown."""
    claims = ingest_claims(spark, data_dir).select("id_siniestro", "id_poliza", "hospital_id", "monto_pagado")
    policy_ids = load(spark, data_dir, "polizas").select("id_poliza").distinct()
    hospitals = load(spark, data_dir, "hospitales").select("hospital_id")
    no_policy = claims.join(policy_ids, "id_poliza", "left_anti").withColumn("motivo", F.lit("poliza_desconocida"))
    no_hosp = claims.where(F.col("hospital_id").isNotNull()) \
        .join(broadcast_if_small(hospitals), "hospital_id", "left_anti").withColumn("motivo", F.lit("hospital_desconocido"))
    cols = ["id_siniestro", "motivo", "id_poliza", "hospital_id", "monto_pagado"]
    return no_policy.select(cols).unionByName(no_hosp.select(cols))


PROFILE_COLUMNS = ["sexo", "estado_civil", "forma_pago", "canal_venta", "status_poliza"]


def policy_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each value of the policy profile columns per line; a missing value is its own row."""
    return value_counts(unfilled_policies(spark, data_dir), PROFILE_COLUMNS, ["ramo"], dropna=False)


def beneficiary_relationship_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beneficiaries per relationship and their share, exact repeated rows counted once, unknowns left out."""
    ben = load(spark, data_dir, "beneficiarios").dropDuplicates()
    return value_counts(ben, ["parentesco"], dropna=True).select(F.col("valor").alias("parentesco"), "n", "pct")


REPORT_FORMATS = {"polizas": "grouped", "prima_total": "currency", "prima_prom": "currency",
                  "prima_calc_tot": "currency", "alto_riesgo": "grouped", "pct_cartera": "percent",
                  "frec_alto_riesgo": "percent"}


def formatted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The executive report as export text: $1,234 amounts, premium in millions, 12,345 counts, 73.6% shares."""
    r = executive_report(spark, data_dir).withColumn("prima_total_millones", millions(F.col("prima_total")))
    return format_columns(r, REPORT_FORMATS).select(
        "nombre_largo", "polizas", "prima_total", "prima_total_millones", "prima_prom", "prima_calc_tot",
        "alto_riesgo", "pct_cartera", "frec_alto_riesgo")


# ---- reference SQL (DuckDB) used to test the jobs above ---------------------------------

def _policies_cte(body: str) -> str:
    from actuaria.plans.ingest import CLEAN_POLICIES_SQL
    return f"WITH p AS ({CLEAN_POLICIES_SQL})\n{body}"


PORTFOLIO_METRICS_SQL = _policies_cte("""
SELECT ramo, count(prima_total) AS n, sum(prima_total) AS suma, avg(prima_total) AS media, min(prima_total) AS minimo,
  max(prima_total) AS maximo, stddev_pop(prima_total) AS sd FROM p GROUP BY ramo
""")

CANCELLATION_RATE_SQL = _policies_cte("""
SELECT canal_venta, ramo, count(*) AS polizas, count(*) FILTER (WHERE status_poliza = 'Cancelada') AS canceladas,
  count(*) FILTER (WHERE status_poliza = 'Cancelada') / count(*) AS tasa FROM p GROUP BY canal_venta, ramo
""")

DISTINCT_COUNTS_SQL = _policies_cte("""
SELECT ramo, count(DISTINCT agente_id) AS agentes, count(DISTINCT estado) AS estados, count(DISTINCT plan) AS planes,
  count(DISTINCT rfc) AS titulares FROM p GROUP BY ramo
""")

MONTHLY_PRODUCTION_SQL = _policies_cte("""
SELECT date_trunc('month', fecha_emision)::DATE AS mes, ramo, count(*) AS polizas,
  coalesce(sum(prima_total), 0) AS prima_total, avg(prima_total) AS prima_media
FROM p WHERE fecha_emision IS NOT NULL GROUP BY ALL
""")

PREMIUM_RANK_SQL = _policies_cte("""
SELECT id_poliza, ramo, prima_total,
  row_number() OVER (PARTITION BY ramo ORDER BY prima_total DESC NULLS LAST, id_poliza)::INTEGER AS posicion FROM p
""")

DEVIATION_FROM_LINE_SQL = _policies_cte("""
, s AS (SELECT ramo, median(prima_total) AS mediana_ramo, avg(prima_total) AS media_ramo FROM p GROUP BY ramo)
SELECT id_poliza, p.ramo, prima_total, mediana_ramo, media_ramo, prima_total - mediana_ramo AS dif_mediana,
  CASE WHEN media_ramo = 0 THEN NULL ELSE (prima_total - media_ramo) / media_ramo * 100 END AS desv_pct
FROM p JOIN s ON p.ramo IS NOT DISTINCT FROM s.ramo
""")

STATE_PREMIUM_SHARE_SQL = _policies_cte("""
SELECT estado, sum(prima_total) AS prima_total, sum(prima_total) / sum(sum(prima_total)) OVER () * 100 AS pct
FROM p GROUP BY estado
""")

POLICY_VALUE_COUNTS_SQL = _policies_cte(
    ", s AS (" + "\n  UNION ALL ".join(
        f"SELECT ramo, '{c}' AS columna, CAST({c} AS VARCHAR) AS valor FROM p" for c in PROFILE_COLUMNS) + """)
, c AS (SELECT ramo, columna, valor, count(*) AS n FROM s GROUP BY ramo, columna, valor)
SELECT ramo, columna, valor, n, n * 100.0 / sum(n) OVER (PARTITION BY ramo, columna) AS pct FROM c
""")

BENEFICIARY_RELATIONSHIP_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT * FROM beneficiarios),
c AS (SELECT parentesco, count(*) AS n FROM b WHERE parentesco IS NOT NULL GROUP BY parentesco)
SELECT parentesco, n, n * 100.0 / sum(n) OVER () AS pct FROM c
"""

EXECUTIVE_REPORT_SQL = _policies_cte("""
, e AS (SELECT p.*, r.nombre_largo, r.tasa_base FROM p LEFT JOIN ramos r ON p.ramo = r.ramo)
, g AS (SELECT nombre_largo, count(*) AS polizas, sum(prima_total) AS prima_total, avg(prima_total) AS prima_prom,
          sum(suma_asegurada * tasa_base * 1.16) AS prima_calc_tot,
          count(*) FILTER (WHERE prima_total > 10000) AS alto_riesgo
        FROM e GROUP BY nombre_largo)
SELECT nombre_largo, polizas, prima_total, prima_prom, prima_calc_tot, alto_riesgo,
  prima_total / sum(prima_total) OVER () * 100 AS pct_cartera, alto_riesgo / polizas * 100 AS frec_alto_riesgo
FROM g
""")

AGENT_RANKING_SQL = _policies_cte("""
, g AS (SELECT agente_id, count(*) AS polizas, sum(prima_total) AS prima_total FROM p
        WHERE agente_id IS NOT NULL GROUP BY agente_id)
SELECT g.agente_id, a.nombre AS nombre_agente, g.polizas, g.prima_total, g.prima_total * 0.10 AS comision_fija,
  g.prima_total * a.comision_pct AS comision_agente,
  row_number() OVER (ORDER BY g.prima_total DESC NULLS LAST, g.agente_id)::INTEGER AS posicion
FROM g LEFT JOIN agentes a ON g.agente_id = a.agente_id
""")

PREMIUM_DISPERSION_SQL = _policies_cte("""
SELECT ramo, max(prima_neta) - min(prima_neta) AS rango,
  CASE WHEN count(prima_neta) < 2 THEN NULL WHEN avg(prima_neta) = 0 THEN 0.0
       ELSE stddev_samp(prima_neta) / avg(prima_neta) END AS cv
FROM p WHERE prima_neta IS NOT NULL GROUP BY ramo
""")


def _claims_cte(body: str) -> str:
    from actuaria.plans.ingest import CURRENT_CLAIMS_SQL
    return f"WITH c AS ({CURRENT_CLAIMS_SQL})\n{body}"


ORPHAN_CLAIMS_SQL = _claims_cte("""
SELECT id_siniestro, 'poliza_desconocida' AS motivo, id_poliza, hospital_id, monto_pagado FROM c
WHERE NOT EXISTS (SELECT 1 FROM polizas p WHERE p.id_poliza = c.id_poliza)
UNION ALL
SELECT id_siniestro, 'hospital_desconocido' AS motivo, id_poliza, hospital_id, monto_pagado FROM c
WHERE hospital_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hospitales h WHERE h.hospital_id = c.hospital_id)
""")

PREMIUM_PIVOT_SQL = _policies_cte("""
, e AS (SELECT p.prima_total, r.nombre_largo,
          CASE WHEN p.edad > 0 AND p.edad <= 30 THEN 'edad_18_30' WHEN p.edad > 30 AND p.edad <= 45 THEN 'edad_31_45'
               WHEN p.edad > 45 AND p.edad <= 60 THEN 'edad_46_60' WHEN p.edad > 60 AND p.edad <= 100 THEN 'edad_61_mas'
          END AS grupo
        FROM p LEFT JOIN ramos r ON p.ramo = r.ramo),
f AS (SELECT * FROM e WHERE grupo IS NOT NULL AND nombre_largo IS NOT NULL)
SELECT CASE WHEN grouping(nombre_largo) = 1 THEN 'TOTAL' ELSE nombre_largo END AS nombre_largo,
  coalesce(sum(prima_total) FILTER (WHERE grupo = 'edad_18_30'), 0) / 1000 AS edad_18_30,
  coalesce(sum(prima_total) FILTER (WHERE grupo = 'edad_31_45'), 0) / 1000 AS edad_31_45,
  coalesce(sum(prima_total) FILTER (WHERE grupo = 'edad_46_60'), 0) / 1000 AS edad_46_60,
  coalesce(sum(prima_total) FILTER (WHERE grupo = 'edad_61_mas'), 0) / 1000 AS edad_61_mas,
  coalesce(sum(prima_total), 0) / 1000 AS total
FROM f GROUP BY GROUPING SETS ((nombre_largo), ())
""")

STATE_LINE_PIVOT_SQL = _policies_cte("""
, f AS (SELECT estado, ramo FROM p WHERE estado IS NOT NULL AND ramo IS NOT NULL)
SELECT CASE WHEN grouping(estado) = 1 THEN 'TOTAL' ELSE estado END AS estado,
  count(*) FILTER (WHERE ramo = 'Autos') AS autos, count(*) FILTER (WHERE ramo = 'GMM') AS gmm,
  count(*) FILTER (WHERE ramo = 'Vida') AS vida,
  count(*) FILTER (WHERE ramo = 'Accidentes Personales') AS accidentes_personales, count(*) AS total
FROM f GROUP BY GROUPING SETS ((estado), ())
""")

LOSS_RATIO_BY_PERIOD_SQL = over_clean_tables("""
, d AS (SELECT m.ramo, m.monto_pagado, m.prima_total, p.fecha_inicio_vigencia AS inicio FROM m JOIN p USING (id_poliza)
        WHERE p.fecha_inicio_vigencia IS NOT NULL),
g AS (SELECT ramo, 'anio' AS grano, date_trunc('year', inicio)::DATE AS periodo, monto_pagado, prima_total FROM d
      UNION ALL SELECT ramo, 'mes', date_trunc('month', inicio)::DATE, monto_pagado, prima_total FROM d)
SELECT ramo, grano, periodo, count(*) AS polizas, sum(monto_pagado) AS pagado, sum(prima_total) AS prima,
  CASE WHEN sum(prima_total) <> 0 THEN sum(monto_pagado) / sum(prima_total) END AS loss_ratio FROM g GROUP BY ALL
""")

CLAIM_FREQUENCY_SQL = over_clean_tables("""
, d AS (SELECT m.ramo, m.n_siniestros,
          greatest(coalesce(p.fecha_fin_vigencia - p.fecha_inicio_vigencia, 0), 0) / 365.25 AS anios FROM m JOIN p USING (id_poliza)),
g AS (SELECT ramo, count(*) AS polizas, sum(n_siniestros)::BIGINT AS siniestros, sum(anios)::DOUBLE AS anios_poliza FROM d GROUP BY ramo)
SELECT *, CASE WHEN anios_poliza <> 0 THEN siniestros / anios_poliza END AS frecuencia_anual,
  siniestros / polizas AS frecuencia_por_poliza FROM g
""")

RISK_CROSSTAB_SQL = over_clean_tables("""
, niveles AS (SELECT unnest(['BAJO', 'MEDIO', 'ALTO', 'TOTAL']) AS nivel),
ramos_m AS (SELECT DISTINCT ramo FROM m WHERE ramo IS NOT NULL UNION ALL SELECT 'TOTAL'),
n AS (SELECT nivel, r.ramo, count(m.id_poliza) AS n FROM niveles CROSS JOIN ramos_m AS r
      LEFT JOIN m ON (nivel = 'TOTAL' OR nivel = m.nivel_riesgo) AND (r.ramo = 'TOTAL' OR r.ramo = m.ramo) GROUP BY ALL)
SELECT n.nivel AS nivel_riesgo, n.ramo, n.n, CASE WHEN t.n <> 0 THEN n.n / t.n * 100 END AS pct_fila
FROM n JOIN n AS t ON t.ramo = 'TOTAL' AND t.nivel = n.nivel
""")

AGENT_RELATIVE_PRODUCTION_SQL = over_clean_tables("""
, a AS (SELECT agente_id, coalesce(sum(prima_total), 0) AS prima_total FROM p WHERE agente_id IS NOT NULL GROUP BY agente_id)
SELECT *, CASE WHEN max(prima_total) OVER () <> 0 THEN prima_total / max(prima_total) OVER () END AS relativo FROM a
""")
