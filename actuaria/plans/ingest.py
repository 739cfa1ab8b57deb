"""Clean policies, current claims and the one-row-per-policy master table.

Every report and model downstream starts from these three tables, so their rules
are fixed here once: sentinel tokens become null, dates parse strictly, repeated
policy rows collapse, each claim keeps only its current movement, and the master
table joins catalogue attributes and claim totals onto the clean policies.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.functions.dates import DAY_FIRST, ISO, parse_date
from actuaria.functions.numeric import clip, div
from actuaria.functions.text import SEX_SYNONYMS, normalize_category, nullify_token, nullify_tokens
from actuaria.operators.params import broadcast_if_small
from actuaria.operators.ranking import attach_quantiles
from actuaria.session import run_folder
from actuaria.sources.files import publish_parquet, write_parquet
from actuaria.sources.tables import SCHEMAS, load

log = logging.getLogger(__name__)

POLICY_ISO_DATES = ["fecha_emision", "fecha_inicio_vigencia", "fecha_fin_vigencia"]
CLAIM_ISO_DATES = ["fecha_ocurrencia", "fecha_reporte", "fecha_cierre"]
CLAIM_DMY_DATES = ["fecha_apertura", "fecha_ultimo_movimiento"]
OPEN_STATUS = "En proceso"
RISK_ORDER = ["BAJO", "MEDIO", "ALTO"]


def type_policies(raw: DataFrame) -> DataFrame:
    """Token nulls, sex codes, strict dates and text postal codes; no row is dropped."""
    df = nullify_tokens(raw)
    return df.withColumns({
        "sexo": normalize_category(F.col("sexo"), SEX_SYNONYMS),
        "fecha_nacimiento": parse_date(F.col("fecha_nacimiento"), DAY_FIRST),
        **{c: parse_date(F.col(c), ISO) for c in POLICY_ISO_DATES},
        "codigo_postal": F.regexp_replace(F.col("codigo_postal"), r"\.0$", ""),
    })


def line_median_premium(raw: DataFrame) -> DataFrame:
    """Distinct policies with a line, as the narrow input of the per-line median."""
    narrow = (raw.select("id_poliza", "ramo", "prima_neta").dropDuplicates(["id_poliza"])
              .where(nullify_token(F.col("ramo")).isNotNull()))
    return narrow


def clean_policies(raw: DataFrame, fill_premium: bool = True) -> DataFrame:
    """One typed row per policy; a missing net premium takes its line's median."""
    df = type_policies(raw.dropDuplicates(["id_poliza"]))
    if not fill_premium:
        return df
    df = attach_quantiles(df, "prima_neta", {"_mediana_ramo": 0.5}, by=["ramo"], key=["id_poliza"],
                          source=line_median_premium(raw))
    return df.withColumn("prima_neta", F.coalesce(F.col("prima_neta"), F.col("_mediana_ramo"))) \
        .drop("_mediana_ramo").select(raw.columns)


def current_claims(raw: DataFrame) -> DataFrame:
    """One row per claim: its latest movement, with the report and resolution lags.

    Latest means the latest ``fecha_ultimo_movimiento`` (unparseable is earliest),
    then a settled status over 'En proceso', then the larger paid and claimed
    amounts; the remaining fields break exact ties so the choice is repeatable. The
    choice is one ``max`` of a struct per claim, which Spark combines map-side.
    """
    df = nullify_tokens(raw)
    df = df.withColumns({**{c: parse_date(F.col(c), ISO) for c in CLAIM_ISO_DATES},
                         **{c: parse_date(F.col(c), DAY_FIRST) for c in CLAIM_DMY_DATES}})
    rest = [c for c in df.columns if c not in ("id_siniestro", "fecha_ultimo_movimiento", "monto_pagado",
                                                "monto_reclamado")]
    order_key = F.struct(
        F.col("fecha_ultimo_movimiento").alias("k1"),
        (F.col("status_siniestro") != F.lit(OPEN_STATUS)).alias("k2"),
        F.col("monto_pagado").alias("k3"), F.col("monto_reclamado").alias("k4"),
        *[F.col(c).alias(f"r_{c}") for c in rest])
    best = df.groupBy("id_siniestro").agg(F.max(order_key).alias("b"))
    out = best.select(
        "id_siniestro",
        *[F.col(f"b.r_{c}").alias(c) for c in rest],
        F.col("b.k1").alias("fecha_ultimo_movimiento"),
        F.col("b.k3").alias("monto_pagado"), F.col("b.k4").alias("monto_reclamado"))
    out = out.select(raw.columns)
    return out.withColumns({
        "dias_reporte_real": F.datediff("fecha_reporte", "fecha_ocurrencia"),
        "dias_resolucion_real": F.datediff("fecha_cierre", "fecha_reporte"),
    })


def claim_totals(claims: DataFrame) -> DataFrame:
    """Per policy: claim count, claimed and paid sums, any open claim, most frequent type."""
    return claims.groupBy("id_poliza").agg(
        F.count(F.lit(1)).alias("n_siniestros"),
        F.sum("monto_reclamado").alias("monto_reclamado"),
        F.sum("monto_pagado").alias("monto_pagado"),
        F.bool_or(F.col("status_siniestro") == OPEN_STATUS).alias("tiene_abierto"),
        F.mode("tipo_siniestro", True).alias("tipo_principal"))


def agent_attributes(agents: DataFrame) -> DataFrame:
    return agents.select("agente_id", F.col("nombre").alias("nombre_agente"), "region",
                         F.col("tipo").alias("tipo_agente"), "comision_pct")


MASTER_COLUMNS = ["id_poliza", "ramo", "tipo_vehiculo", "estado", "agente_id", "fecha_emision", "edad", "sexo",
                  "suma_asegurada", "prima_total", "nombre_agente", "region", "tipo_agente", "comision_pct",
                  "n_siniestros", "monto_reclamado", "monto_pagado", "tiene_abierto", "tipo_principal",
                  "prima_mensual", "loss_ratio", "comision_est", "nivel_riesgo", "anio_emision", "mes_emision",
                  "trimestre"]


def master_wide(policies: DataFrame, agents: DataFrame, claims: DataFrame) -> DataFrame:
    """Clean policies with every policy column plus agent attributes and claim totals.

    The agent catalogue is broadcast once its row count is checked; claims are reduced
    to one row per policy before the join, which keeps a heavily claimed fleet
    policy from skewing the join.
    """
    totals = claim_totals(claims)
    df = policies.drop("monto_reclamado", "monto_pagado") \
        .join(broadcast_if_small(agent_attributes(agents)), "agente_id", "left") \
        .join(totals, "id_poliza", "left")
    n = F.coalesce(F.col("n_siniestros"), F.lit(0)).cast("long")
    return df.withColumns({
        "n_siniestros": n,
        "monto_reclamado": F.coalesce(F.col("monto_reclamado"), F.lit(0.0)),
        "monto_pagado": F.coalesce(F.col("monto_pagado"), F.lit(0.0)),
        "tiene_abierto": F.coalesce(F.col("tiene_abierto"), F.lit(False)),
    }).withColumns({
        "prima_mensual": F.col("prima_total") / 12,
        "loss_ratio": clip(div(F.col("monto_pagado"), F.col("prima_total")), 0.0, 5.0),
        "comision_est": F.col("prima_total") * F.col("comision_pct"),
        "nivel_riesgo": F.when(n == 0, "BAJO").when(n == 1, "MEDIO").otherwise("ALTO"),
        "anio_emision": F.year("fecha_emision"),
        "mes_emision": F.month("fecha_emision"),
        "trimestre": F.quarter("fecha_emision"),
    })


def build_master(policies: DataFrame, agents: DataFrame, claims: DataFrame) -> DataFrame:
    return master_wide(policies, agents, claims).select(MASTER_COLUMNS)


# ---- jobs over a data folder -------------------------------------------------------------

def ingest_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated policies with net premium filled by the line median."""
    return clean_policies(load(spark, data_dir, "polizas"))


def ingest_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row per claim with report and resolution lags."""
    return current_claims(load(spark, data_dir, "siniestros"))


def publish_policies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest job of the policy table: write the clean policies as Parquet and report the repeats dropped.

    The raw table is read with its declared schema (a missing column fails the
    read). The clean table goes to ``out_dir/polizas_limpias``; a one-row summary
    of rows read, repeated rows dropped and rows written goes to
    ``out_dir/resumen_polizas`` and to the log. Returns the written table.
    """
    out = out_dir or run_folder(spark, "ingest_policies")
    raw = load(spark, data_dir, "polizas")
    written = publish_parquet(clean_policies(raw), os.path.join(out, "polizas_limpias"))
    n_read, n_written = raw.count(), written.count()
    summary = spark.createDataFrame([(n_read, n_read - n_written, n_written)],
                                    "filas_leidas long, repetidas_descartadas long, filas_escritas long")
    write_parquet(summary.coalesce(1), os.path.join(out, "resumen_polizas"))
    log.info("policies: %d rows read, %d repeated rows dropped, %d written", n_read, n_read - n_written, n_written)
    return written


def publish_claims(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest job of the claim table: write the current claims as Parquet and return them."""
    out = out_dir or run_folder(spark, "ingest_claims")
    return publish_parquet(ingest_claims(spark, data_dir), os.path.join(out, "siniestros_actuales"))


def unfilled_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean policies without the net-premium fill, for missing-data analysis."""
    return clean_policies(load(spark, data_dir, "polizas"), fill_premium=False)


def master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master table with all policy columns kept (cover dates, renewals, vehicle year)."""
    return master_wide(unfilled_policies(spark, data_dir), load(spark, data_dir, "agentes"),
                       ingest_claims(spark, data_dir))


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean policy with agent attributes, claim totals, loss ratio, commission and risk."""
    return master_rows(spark, data_dir).select(MASTER_COLUMNS)


def publish_master(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the master table, check it has one row per clean policy, and write it as Parquet.

    The clean policies are written first and the master table is built from the
    stored copy, so both counts come from stored rows. A count mismatch (a join
    that fanned out or lost rows) raises before the job reports success.
    """
    out = out_dir or run_folder(spark, "master_table")
    policies = publish_parquet(ingest_policies(spark, data_dir), os.path.join(out, "polizas_limpias"))
    master = build_master(policies, load(spark, data_dir, "agentes"), ingest_claims(spark, data_dir))
    written = publish_parquet(master, os.path.join(out, "master"))
    n_master, n_policies = written.count(), policies.count()
    if n_master != n_policies:
        raise ValueError(f"master table has {n_master} rows but there are {n_policies} clean policies")
    return written


AUDITED = ["nombre_agente", "region", "tipo_agente", "comision_pct", "n_siniestros", "monto_pagado",
           "tipo_principal"]


def join_audit(policies: DataFrame, master: DataFrame, columns: list[str] = AUDITED) -> DataFrame:
    """Rows before and after the joins and the null share of each added column."""
    before = policies.agg(F.count(F.lit(1)).alias("rows_before"))
    stats = master.agg(F.count(F.lit(1)).alias("rows_after"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = stats.select("rows_after", F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c))])
                        .alias("columna", "null_count"))
    from actuaria.operators.params import attach_scalars
    long = attach_scalars(long, before)
    return long.select("columna", "rows_before", "rows_after",
                       (F.col("rows_before") == F.col("rows_after")).alias("rows_match"),
                       F.col("null_count").cast("long").alias("null_count"),
                       div(F.col("null_count"), F.col("rows_after")).alias("null_share"))


def master_join_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit of the master-table joins: row counts and null shares of joined columns.

    The unmatched keys are written as lists under ``out_dir``: agent ids of policies
    that the agent catalogue lacks (``agentes_sin_catalogo``) and policy ids of
    claims that the policy table lacks (``polizas_huerfanas``).
    """
    out = out_dir or run_folder(spark, "master_join_audit")
    policies = ingest_policies(spark, data_dir)
    agents = load(spark, data_dir, "agentes")
    claims = ingest_claims(spark, data_dir)
    write_parquet(unmatched_agents(policies, agents), os.path.join(out, "agentes_sin_catalogo"))
    write_parquet(orphan_policy_ids(claims, policies), os.path.join(out, "polizas_huerfanas"))
    master = master_wide(policies, agents, claims)
    return join_audit(policies, master)


def unmatched_agents(policies: DataFrame, agents: DataFrame) -> DataFrame:
    """Agent ids on policies that the agent catalogue does not hold."""
    return policies.where(F.col("agente_id").isNotNull()).select("agente_id").distinct() \
        .join(broadcast_if_small(agents.select("agente_id")), "agente_id", "left_anti")


def orphan_policy_ids(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Policy ids named by claims that the policy table does not hold."""
    return claims.select("id_poliza").distinct().join(policies.select("id_poliza"), "id_poliza", "left_anti")


# ---- reference SQL (DuckDB) used to test the jobs above ---------------------------------

def _duck_token(c: str) -> str:
    return (f"CASE WHEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') IN ('N/D','N/A','ND','--','Sin dato','') "
            f"THEN NULL ELSE {c} END")


def _duck_iso(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d')::DATE END")


def _duck_dmy(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') "
            f"THEN try_strptime({c}, '%d/%m/%Y')::DATE END")


_POLICY_TEXT = ["num_poliza", "ramo", "plan", "status_poliza", "motivo_baja", "nombre", "apellido_paterno",
                "apellido_materno", "rfc", "estado_civil", "ocupacion", "forma_pago", "agente_id", "canal_venta",
                "estado", "municipio", "marca_vehiculo", "tipo_vehiculo"]

CLEAN_POLICIES_SQL = f"""
WITH dedup AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_poliza) AS rn FROM polizas) WHERE rn = 1),
typed AS (
  SELECT id_poliza, {", ".join(f"{_duck_token(c)} AS {c}" for c in _POLICY_TEXT)},
    {_duck_dmy(_duck_token("fecha_nacimiento"))} AS fecha_nacimiento, edad,
    CASE upper(regexp_replace({_duck_token("sexo")}, '^\\s+|\\s+$', '', 'g'))
      WHEN 'M' THEN 'M' WHEN 'MASCULINO' THEN 'M' WHEN 'HOMBRE' THEN 'M' WHEN 'MASC' THEN 'M'
      WHEN 'F' THEN 'F' WHEN 'FEMENINO' THEN 'F' WHEN 'MUJER' THEN 'F' WHEN 'FEM' THEN 'F' END AS sexo,
    {_duck_iso(_duck_token("fecha_emision"))} AS fecha_emision,
    {_duck_iso(_duck_token("fecha_inicio_vigencia"))} AS fecha_inicio_vigencia,
    {_duck_iso(_duck_token("fecha_fin_vigencia"))} AS fecha_fin_vigencia,
    num_renovaciones, suma_asegurada, deducible, prima_neta, prima_total,
    regexp_replace({_duck_token("codigo_postal")}, '\\.0$', '') AS codigo_postal, modelo_vehiculo
  FROM dedup),
med AS (SELECT ramo, quantile_cont(prima_neta, 0.5) AS m FROM typed WHERE ramo IS NOT NULL GROUP BY ramo)
SELECT t.* REPLACE (coalesce(t.prima_neta, med.m) AS prima_neta) FROM typed t LEFT JOIN med USING (ramo)
"""

_CLAIM_TEXT = ["id_poliza", "ramo", "tipo_siniestro", "subtipo", "descripcion_diagnostico", "hospital_id",
               "status_siniestro", "motivo_rechazo", "id_ajustador", "moneda"]

# Exact ties on the ranked fields fall back to the other fields, larger first, as the
# Spark job does.
_CLAIM_TIE_REST = [c for c in SCHEMAS["siniestros"].fieldNames()
                   if c not in ("id_siniestro", "fecha_ultimo_movimiento", "monto_pagado", "monto_reclamado")]

CURRENT_CLAIMS_SQL = f"""
WITH typed AS (
  SELECT id_siniestro, {", ".join(f"{_duck_token(c)} AS {c}" for c in _CLAIM_TEXT)},
    {_duck_iso(_duck_token("fecha_ocurrencia"))} AS fecha_ocurrencia,
    {_duck_iso(_duck_token("fecha_reporte"))} AS fecha_reporte,
    {_duck_iso(_duck_token("fecha_cierre"))} AS fecha_cierre,
    {_duck_dmy(_duck_token("fecha_apertura"))} AS fecha_apertura,
    {_duck_dmy(_duck_token("fecha_ultimo_movimiento"))} AS fecha_ultimo_movimiento,
    dias_reporte, dias_resolucion, monto_reclamado, monto_deducible_aplic, monto_coaseguro, monto_pagado,
    monto_reservado
  FROM siniestros),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id_siniestro ORDER BY fecha_ultimo_movimiento DESC NULLS LAST,
    (status_siniestro <> 'En proceso') DESC NULLS LAST, monto_pagado DESC NULLS LAST,
    monto_reclamado DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in _CLAIM_TIE_REST)}) AS rn FROM typed)
SELECT * EXCLUDE (rn), (fecha_reporte - fecha_ocurrencia)::INTEGER AS dias_reporte_real,
  (fecha_cierre - fecha_reporte)::INTEGER AS dias_resolucion_real
FROM ranked WHERE rn = 1
"""

MASTER_TABLE_SQL = f"""
WITH p AS ({CLEAN_POLICIES_SQL}), c AS ({CURRENT_CLAIMS_SQL}),
tipos AS (SELECT id_poliza, tipo_siniestro, count(*) AS k FROM c WHERE tipo_siniestro IS NOT NULL
          GROUP BY ALL),
moda AS (SELECT id_poliza, tipo_siniestro FROM (SELECT *, row_number() OVER (PARTITION BY id_poliza
          ORDER BY k DESC, tipo_siniestro) AS r FROM tipos) WHERE r = 1),
tot AS (SELECT id_poliza, count(*) AS n, sum(monto_reclamado) AS rec, sum(monto_pagado) AS pag,
          bool_or(status_siniestro = 'En proceso') AS ab FROM c GROUP BY id_poliza)
SELECT p.id_poliza, p.ramo, p.tipo_vehiculo, p.estado, p.agente_id, p.fecha_emision, p.edad, p.sexo,
  p.suma_asegurada, p.prima_total, a.nombre AS nombre_agente, a.region, a.tipo AS tipo_agente, a.comision_pct,
  coalesce(tot.n, 0)::BIGINT AS n_siniestros, coalesce(tot.rec, 0) AS monto_reclamado,
  coalesce(tot.pag, 0) AS monto_pagado, coalesce(tot.ab, false) AS tiene_abierto, moda.tipo_siniestro AS tipo_principal,
  p.prima_total / 12 AS prima_mensual,
  CASE WHEN p.prima_total IS NULL OR p.prima_total = 0 THEN NULL
       ELSE least(greatest(coalesce(tot.pag, 0) / p.prima_total, 0), 5) END AS loss_ratio,
  p.prima_total * a.comision_pct AS comision_est,
  CASE WHEN coalesce(tot.n, 0) = 0 THEN 'BAJO' WHEN tot.n = 1 THEN 'MEDIO' ELSE 'ALTO' END AS nivel_riesgo,
  year(p.fecha_emision)::INTEGER AS anio_emision, month(p.fecha_emision)::INTEGER AS mes_emision,
  quarter(p.fecha_emision)::INTEGER AS trimestre
FROM p LEFT JOIN agentes a ON p.agente_id = a.agente_id LEFT JOIN tot USING (id_poliza) LEFT JOIN moda USING (id_poliza)
"""


def over_clean_tables(body: str) -> str:
    """Reference SQL over the clean policies (p), current claims (c), positive payments (x) and master table (m)."""
    return (f"WITH p AS ({CLEAN_POLICIES_SQL}), c AS ({CURRENT_CLAIMS_SQL}), m AS ({MASTER_TABLE_SQL}), "
            f"x AS (SELECT * FROM c WHERE monto_pagado > 0)\n{body}")
