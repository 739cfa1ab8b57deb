"""Experience pricing of the motor book and its extremes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actuaria.functions.dates import as_of_lit, completed_years, month_name
from actuaria.functions.numeric import div
from actuaria.operators.params import broadcast_if_small
from actuaria.plans.ingest import ingest_claims, unfilled_policies, master_rows, master_table, over_clean_tables
from actuaria.session import reuse, run_folder
from actuaria.sources.files import write_parquet
from actuaria.sources.tables import load


def experience_pricing_of(master: DataFrame, line: str = "Autos", segment: str = "tipo_vehiculo") -> DataFrame:
    """Frequency, severity, pure premium, adequacy and loss ratio per segment of one line.

    Severity is the mean paid amount over the segment's paying policies (0 when
    none pay), so the pure premium is frequency x severity per paying policy.
    """
    df = master.where((F.col("ramo") == line) & F.col(segment).isNotNull())
    g = df.groupBy(segment).agg(
        F.count(F.lit(1)).alias("polizas"),
        F.sum("n_siniestros").cast("long").alias("siniestros"),
        F.avg(F.when(F.col("monto_pagado") > 0, F.col("monto_pagado"))).alias("_sev"),
        F.avg("prima_total").alias("prima_real"),
        F.sum("monto_pagado").alias("_pagado"),
        F.sum("prima_total").alias("_prima"))
    freq = F.col("siniestros") / F.col("polizas")
    sev = F.coalesce(F.col("_sev"), F.lit(0.0))
    return g.select(
        segment, "polizas", "siniestros", freq.alias("frecuencia"), sev.alias("severidad"),
        (freq * sev).alias("prima_pura"), "prima_real",
        div(F.col("prima_real"), freq * sev).alias("adecuacion"),
        F.coalesce(div(F.col("_pagado"), F.col("_prima")), F.lit(0.0)).alias("loss_ratio"))


def experience_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which motor vehicle types are under-priced: frequency x severity against the premium charged."""
    return experience_pricing_of(master_table(spark, data_dir))


PRICING_MEASURES = ["frecuencia", "severidad", "prima_pura", "prima_real", "adecuacion", "loss_ratio"]


def experience_pricing_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experience pricing table melted to one row per vehicle type and measure."""
    wide = experience_pricing(spark, data_dir).select(
        "tipo_vehiculo", *[F.col(m).cast("double").alias(m) for m in PRICING_MEASURES])
    return wide.unpivot("tipo_vehiculo", PRICING_MEASURES, "medida", "valor")


EXTREMES = [("menor_adecuacion", "adecuacion", True), ("mayor_adecuacion", "adecuacion", False),
            ("mayor_frecuencia", "frecuencia", False), ("mayor_loss_ratio", "loss_ratio", False)]


def pricing_extremes_of(pricing: DataFrame, segment: str = "tipo_vehiculo") -> DataFrame:
    """The segment with the smallest or largest value of each measure; ties go to the first name."""
    spark = pricing.sparkSession
    parts = []
    for medida, col, ascending in EXTREMES:
        parts.append(pricing.where(F.col(col).isNotNull()).select(
            F.lit(medida).alias("medida"), F.col(segment).alias(segment), F.col(col).cast("double").alias("valor"),
            (F.col(col) if ascending else -F.col(col)).alias("_sort")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    # One row per segment and measure: the table is as small as the segment catalogue.
    w = Window.partitionBy("medida").orderBy(F.col("_sort").asc(), F.col(segment).asc())
    best = long.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_sort")
    names = spark.createDataFrame([(m,) for m, _, _ in EXTREMES], "medida string")
    return names.join(best, "medida", "left").select("medida", segment, "valor")


def pricing_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most under-priced, most over-priced, most frequent and worst loss-ratio motor segments."""
    return pricing_extremes_of(experience_pricing(spark, data_dir))


# ---- tariffs, premiums and policy segments ----------------------------------------------

# Age bands of the banded tariff: inclusive lower age, inclusive upper age, rate.
AGE_BANDS = [(18, 30, 0.018), (31, 45, 0.022), (46, 60, 0.031), (61, 70, 0.048)]

# Knot ages of the stepped tariff, and its two rate schedules.
TARIFF_KNOTS = [45, 50, 55, 60, 65]
TARIFF_RATES = [5000.0, 6000.0, 8000.0, 10000.0, 12000.0]
TARIFF_FLOOR_RATES = [2500.0, 3000.0, 4000.0, 5000.0, 6000.0]

LOADING = 0.15
VAT = 1.16
EXPENSES = 0.08
COMMISSION = 0.10
DEFAULT_RATE = 0.030


def check_bands(bands) -> None:
    """Fail when two bands share an age; gaps between them are allowed."""
    in_order = sorted(bands)
    for (lo, hi, _), (next_lo, next_hi, _) in zip(in_order, in_order[1:]):
        if next_lo <= hi:
            raise ValueError(f"tariff bands {lo}-{hi} and {next_lo}-{next_hi} overlap")


def band_rate(col, bands=AGE_BANDS):
    """Rate of the inclusive band holding the value; null outside every band. Overlapping bands fail.

    The band table is a handful of rows, so the lookup is a CASE expression
    evaluated in generated code rather than a join.
    """
    check_bands(bands)
    expr = None
    for lo, hi, rate in bands:
        cond = col.between(lo, hi)
        expr = F.when(cond, F.lit(rate)) if expr is None else expr.when(cond, F.lit(rate))
    return expr


def tariff(col, knots=TARIFF_KNOTS, rates=TARIFF_RATES, floor: bool = False):
    """Stepped tariff clamped at both ends: the first knot strictly above the age, or the last at or below it."""
    expr = F.when(col.isNull(), F.lit(None).cast("double")).when(col <= knots[0], F.lit(rates[0])) \
        .when(col >= knots[-1], F.lit(rates[-1]))
    if floor:
        for k, r in reversed(list(zip(knots, rates))):
            expr = expr.when(col >= k, F.lit(r))
    else:
        for k, r in zip(knots, rates):
            expr = expr.when(col < k, F.lit(r))
    return expr.cast("double")


def age_band_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-band rate and pure premium of every policyholder."""
    df = unfilled_policies(spark, data_dir)
    tasa = band_rate(F.col("edad"))
    return df.select("id_poliza", "edad", tasa.alias("tasa"), (F.col("suma_asegurada") * tasa).alias("prima_pura"))


def tariff_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stepped tariff by age, in its step-up and floor forms."""
    df = unfilled_policies(spark, data_dir)
    return df.select("id_poliza", "edad", tariff(F.col("edad")).alias("tarifa"),
                     tariff(F.col("edad"), rates=TARIFF_FLOOR_RATES, floor=True).alias("tarifa_piso"))


def rate_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pure, gross, monthly and expense-loaded premium from the line's base rate."""
    df = unfilled_policies(spark, data_dir).join(
        broadcast_if_small(load(spark, data_dir, "ramos").select("ramo", "tasa_base")), "ramo", "left")
    tasa = F.coalesce(F.col("tasa_base"), F.lit(DEFAULT_RATE))
    pura = F.col("suma_asegurada") * tasa
    bruta = pura * (1 + LOADING) * VAT
    return df.select("id_poliza", "ramo", tasa.alias("tasa"), pura.alias("prima_pura"), bruta.alias("prima_bruta"),
                     (bruta / 12).alias("prima_mensual"),
                     (bruta / (1 - EXPENSES - COMMISSION)).alias("prima_con_gastos"))


GAP_AGE_GROUPS = [("18-30", 0, 30), ("31-45", 30, 45), ("46-60", 45, 60), ("61+", 60, 100)]


def premium_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged premium against the tariff premium, with age group and premium risk level."""
    from actuaria.plans.reports import age_group
    df = unfilled_policies(spark, data_dir).join(
        broadcast_if_small(load(spark, data_dir, "ramos").select("ramo", "nombre_largo", "tasa_base")), "ramo", "left")
    calc = F.round(F.col("suma_asegurada") * F.col("tasa_base") * VAT, 2)
    p = F.col("prima_total")
    nivel = F.when((p > 0) & (p <= 4000), "BAJO").when((p > 4000) & (p <= 10000), "MEDIO").when(p > 10000, "ALTO")
    return df.select("id_poliza", "nombre_largo", "tasa_base", calc.alias("prima_calc"),
                     F.round(p - calc, 2).alias("diferencia_prima"), age_group("edad", GAP_AGE_GROUPS).alias("g_edad"),
                     nivel.alias("nivel_riesgo"))


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies and premium by claim-count risk, tariff age group and insurability class."""
    m = master_rows(spark, data_dir)
    n, e = F.col("n_siniestros"), F.col("edad")
    riesgo = F.when(n >= 3, "ALTO").when(n >= 1, "MEDIO").otherwise("BAJO")
    grupo = F.when(e.isNull(), None).when(e <= 30, "18-30").when(e <= 45, "31-45").when(e <= 60, "46-60") \
        .otherwise("61+")
    clase = F.when(e.isNull(), None).when(e < 18, "MENOR").when(e > 70, "MAYOR_70").when(e <= 30, "A") \
        .when(e <= 50, "B").otherwise("C")
    return m.groupBy(riesgo.alias("riesgo"), grupo.alias("grupo_edad"), clase.alias("clase")).agg(
        F.count(F.lit(1)).alias("polizas"), F.sum("prima_total").alias("prima_total"))


AS_OF = "2026-01-01"


def exposure_columns(as_of: str = AS_OF) -> dict:
    start, end = F.col("fecha_inicio_vigencia"), F.col("fecha_fin_vigencia")
    term = F.datediff(end, start)
    elapsed = F.datediff(as_of_lit(as_of), start)
    exposed = F.when(term.isNull() | elapsed.isNull(), None).when(term <= 0, F.lit(0)) \
        .otherwise(F.least(F.greatest(elapsed, F.lit(0)), term))
    frac = F.when(term.isNull(), None).when(term <= 0, F.lit(0.0)).otherwise(F.round(exposed / term, 4))
    return {"dias_vigencia": term, "dias_expuestos": exposed, "fraccion": frac, "anios": exposed / 365.25}


def policy_exposure(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Term, elapsed days, exposed fraction and exposure years at the valuation date."""
    df = unfilled_policies(spark, data_dir)
    cols = exposure_columns(as_of)
    return df.select("id_poliza", *[v.alias(k) for k, v in cols.items()])


def renewal_alerts(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Policies ending within the window, with renewal and notice dates and a missing-beneficiary flag."""
    df = unfilled_policies(spark, data_dir)
    left = F.datediff(F.col("fecha_fin_vigencia"), as_of_lit(as_of))
    due = df.withColumn("dias_restantes", left).where(F.col("dias_restantes").between(0, days))
    active = load(spark, data_dir, "beneficiarios").where(F.col("activo")).select("id_poliza").distinct() \
        .withColumn("_tiene", F.lit(True))
    out = due.join(active, "id_poliza", "left")
    return out.select("id_poliza", "ramo", "fecha_fin_vigencia", "dias_restantes",
                      F.date_add("fecha_fin_vigencia", 1).alias("fecha_renovacion"),
                      F.date_sub("fecha_fin_vigencia", 30).alias("fecha_aviso"),
                      F.col("_tiene").isNull().alias("sin_beneficiario"))


def critical_claims(claims: DataFrame, as_of: str = AS_OF, days: int = 180) -> DataFrame:
    """Open claims reported more than ``days`` before the valuation date."""
    return claims.where(F.col("fecha_cierre").isNull() &
                        (F.datediff(as_of_lit(as_of), F.col("fecha_reporte")) > days))


def stale_claims(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 180,
                 out_dir: str | None = None) -> DataFrame:
    """Open and critical (reported over 180 days ago) claims by line.

    The critical claims themselves are written to ``out_dir/siniestros_criticos``.
    The open claims are materialised once and feed both the list and the counts.
    """
    out = out_dir or run_folder(spark, "stale_claims")
    c = reuse(ingest_claims(spark, data_dir).where(F.col("fecha_cierre").isNull()))
    write_parquet(critical_claims(c, as_of, days), os.path.join(out, "siniestros_criticos"))
    crit = F.coalesce(F.datediff(as_of_lit(as_of), F.col("fecha_reporte")) > days, F.lit(False))
    return c.groupBy("ramo").agg(F.count(F.lit(1)).alias("abiertos"), F.count_if(crit).alias("criticos"),
                                 F.coalesce(F.sum(F.when(crit, F.col("monto_reservado"))), F.lit(0.0))
                                 .alias("monto_reservado_criticos"))


AGING_BUCKETS = [("0-30", 30), ("31-90", 90), ("91-180", 180), ("181-365", 365)]


def claim_aging(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Open claims by days since report bucket, with counts and reserves."""
    c = ingest_claims(spark, data_dir).where(F.col("fecha_cierre").isNull() &
                                             (F.col("fecha_reporte") <= as_of_lit(as_of)))
    dias = F.datediff(as_of_lit(as_of), F.col("fecha_reporte"))
    tramo = None
    for name, lim in AGING_BUCKETS:
        tramo = F.when(dias <= lim, name) if tramo is None else tramo.when(dias <= lim, name)
    tramo = tramo.otherwise("365+")
    return c.groupBy("ramo", tramo.alias("tramo")).agg(
        F.count(F.lit(1)).alias("siniestros"), F.coalesce(F.sum("monto_reservado"), F.lit(0.0)).alias("monto_reservado"))


PEAK_MONTHS = [1, 4, 12]
SUMMER_MONTHS = [6, 7, 8]


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each claim's occurrence date."""
    d = F.col("fecha_ocurrencia")
    dow = F.weekday(d)
    m = F.month(d)
    return ingest_claims(spark, data_dir).select(
        "id_siniestro", F.year(d).alias("anio"), m.alias("mes"), month_name(d).alias("nombre_mes"),
        F.quarter(d).alias("trimestre"), F.weekofyear(d).alias("semana_iso"), dow.alias("dia_semana"),
        (dow >= 5).alias("fin_de_semana"), m.isin(PEAK_MONTHS).alias("temporada_alta"),
        m.isin(SUMMER_MONTHS).alias("verano"))


def policyholder_age(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Age at the valuation date in completed birthdays and in decimal years."""
    b = F.col("fecha_nacimiento")
    cumplida = completed_years(b, as_of_lit(as_of))
    dec = F.datediff(as_of_lit(as_of), b) / 365.25
    return unfilled_policies(spark, data_dir).select(
        "id_poliza", cumplida.alias("edad_cumplida"), dec.alias("edad_decimal"), F.floor(dec).cast("int").alias("edad_entera"),
        (cumplida != F.col("edad")).alias("difiere"))


# ---- reference SQL (DuckDB) used to test the jobs above ---------------------------------

def _pricing_sql() -> str:
    from actuaria.plans.ingest import MASTER_TABLE_SQL
    return f"""
WITH m AS ({MASTER_TABLE_SQL}),
g AS (SELECT tipo_vehiculo, count(*) AS polizas, sum(n_siniestros)::BIGINT AS siniestros,
        avg(CASE WHEN monto_pagado > 0 THEN monto_pagado END) AS sev, avg(prima_total) AS prima_real,
        sum(monto_pagado) AS pag, sum(prima_total) AS pri
      FROM m WHERE ramo = 'Autos' AND tipo_vehiculo IS NOT NULL GROUP BY tipo_vehiculo)
SELECT tipo_vehiculo, polizas, siniestros, siniestros / polizas AS frecuencia, coalesce(sev, 0) AS severidad,
  siniestros / polizas * coalesce(sev, 0) AS prima_pura, prima_real,
  CASE WHEN siniestros / polizas * coalesce(sev, 0) = 0 THEN NULL
       ELSE prima_real / (siniestros / polizas * coalesce(sev, 0)) END AS adecuacion,
  CASE WHEN pri IS NULL OR pri = 0 THEN 0 ELSE pag / pri END AS loss_ratio
FROM g
"""


EXPERIENCE_PRICING_SQL = _pricing_sql()

def _with_clean(sql: str) -> str:
    from actuaria.plans.ingest import CLEAN_POLICIES_SQL
    return sql.replace("{clean}", CLEAN_POLICIES_SQL)


POLICY_EXPOSURE_SQL = """
WITH p AS ({clean}),
d AS (SELECT id_poliza, (fecha_fin_vigencia - fecha_inicio_vigencia)::INTEGER AS t,
        (DATE '2026-01-01' - fecha_inicio_vigencia)::INTEGER AS e FROM p)
SELECT id_poliza, t AS dias_vigencia,
  CASE WHEN t IS NULL OR e IS NULL THEN NULL WHEN t <= 0 THEN 0 ELSE least(greatest(e, 0), t) END AS dias_expuestos,
  CASE WHEN t IS NULL OR e IS NULL THEN NULL WHEN t <= 0 THEN 0.0 ELSE round(least(greatest(e, 0), t) / t, 4) END
    AS fraccion,
  CASE WHEN t IS NULL OR e IS NULL THEN NULL WHEN t <= 0 THEN 0 ELSE least(greatest(e, 0), t) END / 365.25 AS anios
FROM d
"""

TARIFF_LOOKUP_SQL = """
WITH p AS ({clean})
SELECT id_poliza, edad,
  CASE WHEN edad IS NULL THEN NULL WHEN edad <= 45 THEN 5000 WHEN edad >= 65 THEN 12000 WHEN edad < 50 THEN 6000
       WHEN edad < 55 THEN 8000 WHEN edad < 60 THEN 10000 ELSE 12000 END::DOUBLE AS tarifa,
  CASE WHEN edad IS NULL THEN NULL WHEN edad <= 45 THEN 2500 WHEN edad >= 65 THEN 6000 WHEN edad >= 60 THEN 5000
       WHEN edad >= 55 THEN 4000 WHEN edad >= 50 THEN 3000 ELSE 2500 END::DOUBLE AS tarifa_piso
FROM p
"""


POLICY_EXPOSURE_SQL = _with_clean(POLICY_EXPOSURE_SQL)
TARIFF_LOOKUP_SQL = _with_clean(TARIFF_LOOKUP_SQL)

EXPERIENCE_PRICING_LONG_SQL = f"""
WITH e AS ({EXPERIENCE_PRICING_SQL})
SELECT tipo_vehiculo, medida, valor
FROM (SELECT tipo_vehiculo, {", ".join(f"{m}::DOUBLE AS {m}" for m in PRICING_MEASURES)} FROM e)
UNPIVOT INCLUDE NULLS (valor FOR medida IN ({", ".join(PRICING_MEASURES)}))
"""


def _with_claims(body: str) -> str:
    from actuaria.plans.ingest import CURRENT_CLAIMS_SQL
    return f"WITH c AS ({CURRENT_CLAIMS_SQL})\n{body}"


STALE_CLAIMS_SQL = _with_claims("""
SELECT ramo, count(*) AS abiertos,
  count(*) FILTER (WHERE DATE '2026-01-01' - fecha_reporte > 180) AS criticos,
  coalesce(sum(monto_reservado) FILTER (WHERE DATE '2026-01-01' - fecha_reporte > 180), 0) AS monto_reservado_criticos
FROM c WHERE fecha_cierre IS NULL GROUP BY ramo
""")

CLAIM_AGING_SQL = _with_claims("""
, d AS (SELECT ramo, monto_reservado, DATE '2026-01-01' - fecha_reporte AS dias FROM c
        WHERE fecha_cierre IS NULL AND fecha_reporte <= DATE '2026-01-01')
SELECT ramo, CASE WHEN dias <= 30 THEN '0-30' WHEN dias <= 90 THEN '31-90' WHEN dias <= 180 THEN '91-180'
                  WHEN dias <= 365 THEN '181-365' ELSE '365+' END AS tramo,
  count(*) AS siniestros, coalesce(sum(monto_reservado), 0) AS monto_reservado
FROM d GROUP BY 1, 2
""")

RENEWAL_ALERTS_SQL = _with_clean("""
WITH p AS ({clean}), a AS (SELECT DISTINCT id_poliza FROM beneficiarios WHERE activo)
SELECT p.id_poliza, p.ramo, p.fecha_fin_vigencia, (p.fecha_fin_vigencia - DATE '2026-01-01')::INTEGER AS dias_restantes,
  (p.fecha_fin_vigencia + INTERVAL 1 DAY)::DATE AS fecha_renovacion,
  (p.fecha_fin_vigencia - INTERVAL 30 DAY)::DATE AS fecha_aviso,
  a.id_poliza IS NULL AS sin_beneficiario
FROM p LEFT JOIN a ON p.id_poliza = a.id_poliza
WHERE p.fecha_fin_vigencia - DATE '2026-01-01' BETWEEN 0 AND 90
""")

AGE_BAND_RATE_SQL = _with_clean("""
WITH d AS (SELECT id_poliza, edad, suma_asegurada, CASE WHEN edad BETWEEN 18 AND 30 THEN 0.018 WHEN edad BETWEEN 31 AND 45 THEN 0.022
    WHEN edad BETWEEN 46 AND 60 THEN 0.031 WHEN edad BETWEEN 61 AND 70 THEN 0.048 END::DOUBLE AS tasa FROM ({clean}))
SELECT id_poliza, edad, tasa, suma_asegurada * tasa AS prima_pura FROM d
""")

CALENDAR_FEATURES_SQL = _with_claims("""
SELECT id_siniestro, year(fecha_ocurrencia) AS anio, month(fecha_ocurrencia) AS mes,
  ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre', 'noviembre',
   'diciembre'][month(fecha_ocurrencia)] AS nombre_mes, quarter(fecha_ocurrencia) AS trimestre,
  weekofyear(fecha_ocurrencia) AS semana_iso, isodow(fecha_ocurrencia) - 1 AS dia_semana,
  isodow(fecha_ocurrencia) >= 6 AS fin_de_semana, month(fecha_ocurrencia) IN (1, 4, 12) AS temporada_alta,
  month(fecha_ocurrencia) IN (6, 7, 8) AS verano FROM c
""")

POLICYHOLDER_AGE_SQL = _with_clean("""
WITH d AS (SELECT id_poliza, edad, (DATE '2026-01-01' - fecha_nacimiento) / 365.25 AS anios,
    2026 - year(fecha_nacimiento) - (strftime(fecha_nacimiento, '%m%d') > '0101')::INTEGER AS cumplida FROM ({clean}))
SELECT id_poliza, cumplida AS edad_cumplida, anios::DOUBLE AS edad_decimal, trunc(anios)::INTEGER AS edad_entera,
  cumplida <> edad AS difiere FROM d
""")

PRICING_EXTREMES_SQL = f"""
WITH e AS ({EXPERIENCE_PRICING_SQL}),
v AS ({" UNION ALL ".join(f"SELECT '{medida}' AS medida, tipo_vehiculo, {c}::DOUBLE AS valor, {'' if up else '-'}{c} AS orden FROM e"
                          for medida, c, up in EXTREMES)}),
r AS (SELECT *, row_number() OVER (PARTITION BY medida ORDER BY orden NULLS LAST, tipo_vehiculo) AS n FROM v)
SELECT medida, CASE WHEN valor IS NOT NULL THEN tipo_vehiculo END AS tipo_vehiculo, valor FROM r WHERE n = 1
"""

RATE_PORTFOLIO_SQL = _with_clean("""
WITH p AS ({clean}), t AS (SELECT id_poliza, ramo, coalesce(tasa_base, 0.03) AS tasa, suma_asegurada AS suma FROM p LEFT JOIN ramos USING (ramo))
SELECT id_poliza, ramo, tasa, suma * tasa AS prima_pura, suma * tasa * 1.15 * 1.16 AS prima_bruta, suma * tasa * 1.15 * 1.16 / 12 AS prima_mensual,
  suma * tasa * 1.15 * 1.16 / 0.82 AS prima_con_gastos FROM t
""")

PREMIUM_GAP_SQL = _with_clean("""
WITH p AS ({clean}), t AS (SELECT *, round(suma_asegurada * tasa_base * 1.16, 2) AS calc FROM p LEFT JOIN ramos USING (ramo))
SELECT id_poliza, nombre_largo, tasa_base, calc AS prima_calc, round(prima_total - calc, 2) AS diferencia_prima,
  CASE WHEN edad <= 0 THEN NULL WHEN edad <= 30 THEN '18-30' WHEN edad <= 45 THEN '31-45' WHEN edad <= 60 THEN '46-60' WHEN edad <= 100 THEN '61+' END AS g_edad,
  CASE WHEN prima_total <= 0 THEN NULL WHEN prima_total <= 4000 THEN 'BAJO' WHEN prima_total <= 10000 THEN 'MEDIO' WHEN prima_total > 10000 THEN 'ALTO' END AS nivel_riesgo
FROM t
""")

RISK_SEGMENTS_SQL = over_clean_tables("""
SELECT CASE WHEN n_siniestros >= 3 THEN 'ALTO' WHEN n_siniestros >= 1 THEN 'MEDIO' ELSE 'BAJO' END AS riesgo,
  CASE WHEN edad <= 30 THEN '18-30' WHEN edad <= 45 THEN '31-45' WHEN edad <= 60 THEN '46-60' WHEN edad > 60 THEN '61+' END AS grupo_edad,
  CASE WHEN edad < 18 THEN 'MENOR' WHEN edad > 70 THEN 'MAYOR_70' WHEN edad <= 30 THEN 'A' WHEN edad <= 50 THEN 'B' WHEN edad > 50 THEN 'C' END AS clase,
  count(*) AS polizas, sum(prima_total) AS prima_total FROM m GROUP BY ALL
""")
