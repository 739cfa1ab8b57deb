"""What was earned, paid and owed: premium and claims by month, payments to question, and recoveries from reinsurers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actuaria.functions.dates import as_of_lit
from actuaria.functions.numeric import clip, div
from actuaria.operators.ranking import running_sums
from actuaria.plans.ingest import ingest_claims, over_clean_tables, unfilled_policies
from actuaria.plans.pricing import AS_OF
from actuaria.plans.reinsurance import reinsurance_flatten
from actuaria.session import reuse, run_folder
from actuaria.sources.files import write_parquet


def earned_premium(policies: DataFrame) -> DataFrame:
    """(ramo, mes, prima_devengada, prima_no_devengada): premium of the month's cover days, and of the days after it.

    Cover runs from the start date to the day before the end date, and each day earns the same. Each
    policy gives one row for each month of its cover, which is summed before it is shuffled.
    """
    start, end, month = F.col("fecha_inicio_vigencia"), F.col("fecha_fin_vigencia"), F.col("mes")
    next_month = F.add_months(month, 1)
    months = policies.where(end > start).select(
        "ramo", start, end, (F.coalesce("prima_total", F.lit(0.0)) / F.datediff(end, start)).alias("diaria"),
        F.explode(F.sequence(F.trunc(start, "month"), F.date_sub(end, 1), F.expr("interval 1 month"))).alias("mes"))
    later = F.greatest(F.datediff(end, next_month), F.lit(0))
    return months.groupBy("ramo", "mes").agg(
        F.sum(F.col("diaria") * F.datediff(F.least(end, next_month), F.greatest(start, month))).alias("prima_devengada"),
        F.sum(F.col("diaria") * later).alias("prima_no_devengada"))


def earned_loss_ratio(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Premium earned and claims paid per line and calendar month before the valuation date, and the premium still to earn."""
    claims = ingest_claims(spark, data_dir).where("fecha_ocurrencia is not null") \
        .groupBy("ramo", F.trunc("fecha_ocurrencia", "month").alias("mes")).agg(
            F.count(F.lit(1)).alias("siniestros"), F.sum("monto_pagado").alias("pagado"), F.sum("monto_reservado").alias("reservado"))
    both = earned_premium(unfilled_policies(spark, data_dir)).unionByName(claims, allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return both.where(F.col("mes") < as_of_lit(as_of)).groupBy("ramo", "mes").agg(
        total("prima_devengada"), F.round(total("prima_no_devengada"), 2).alias("prima_no_devengada"),
        total("siniestros"), total("pagado"), total("reservado")) \
        .withColumn("loss_ratio", div(F.col("pagado"), F.col("prima_devengada")))


def questionable_payments(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Payments outside cover, paid twice, or beyond the sum insured: one row for each claim and reason.

    Unknown policies, dates and sums prove nothing. Payments in dollars use up no sum insured.
    """
    cover = policies.select("id_poliza", "fecha_inicio_vigencia", "fecha_fin_vigencia", "suma_asegurada")
    outside = F.coalesce((F.col("fecha_ocurrencia") < F.col("fecha_inicio_vigencia")) | (F.col("fecha_ocurrencia") > F.col("fecha_fin_vigencia")), F.lit(False))
    paid = reuse(claims.where("monto_pagado > 0").select("id_siniestro", "id_poliza", "fecha_ocurrencia", "fecha_cierre", "moneda", "monto_reclamado", "monto_pagado")
                 .join(cover, "id_poliza", "left").withColumn("outside", outside))
    listed = lambda rows, reason, amount: rows.select("id_siniestro", F.lit(reason).alias("motivo"), "id_poliza", "monto_pagado", amount.alias("monto_observado"))

    same = ["id_poliza", "fecha_ocurrencia", "monto_reclamado"]
    repeats = paid.dropna(subset=same).groupBy(*same).agg(F.min("id_siniestro").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = paid.join(repeats, same).where("id_siniestro > first")

    using = paid.where("not outside and suma_asegurada is not null and (moneda is null or moneda <> 'USD')")
    order = [F.col("fecha_cierre").asc_nulls_last(), F.col("id_siniestro").asc()]
    sums = running_sums(using, ["id_poliza"], order, ["monto_pagado"])
    beyond = F.round(F.least("monto_pagado", F.col("monto_pagado_cum") - F.greatest("suma_asegurada", F.lit(0.0))), 2)
    used_up = sums.withColumn("beyond", beyond).where("beyond >= 0.01")
    return listed(paid.where("outside"), "fuera_de_vigencia", F.col("monto_pagado")) \
        .union(listed(repeated, "pago_repetido", F.col("monto_pagado"))).union(listed(used_up, "suma_agotada", F.col("beyond")))


def claim_payment_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payments that should not have been made. Claims and amounts per reason go to ``out_dir/resumen_pagos``."""
    out = out_dir or run_folder(spark, "claim_payment_audit")
    found = reuse(questionable_payments(ingest_claims(spark, data_dir), unfilled_policies(spark, data_dir)))
    write_parquet(found.groupBy("motivo").agg(F.count(F.lit(1)).alias("siniestros"), F.sum("monto_observado").alias("monto_observado"))
                  .coalesce(1), os.path.join(out, "resumen_pagos"))
    return found


def recoveries(claims: DataFrame, terms: DataFrame) -> DataFrame:
    """What reinsurers owe on ``claims`` under the latest ``terms`` dated on or before the loss.

    Each day with terms serves the losses up to the day before the next one, so a claim meets only
    the terms that apply. Several terms of one timestamp all apply.
    """
    terms = terms.where("id_poliza is not null and timestamp is not null").distinct().withColumn("desde", F.to_date("timestamp"))
    days = terms.groupBy("id_poliza", "desde").agg(F.max("timestamp").alias("timestamp"))
    following = F.lead("desde").over(Window.partitionBy("id_poliza").orderBy("desde"))
    terms = terms.join(days.withColumn("hasta", following), ["id_poliza", "desde", "timestamp"]).withColumnRenamed("id_poliza", "_poliza")
    paid = claims.where("monto_pagado > 0 and fecha_ocurrencia is not null").select("id_siniestro", "id_poliza", "fecha_ocurrencia", "moneda", "monto_pagado")
    day = F.col("fecha_ocurrencia")
    covered = clip(F.least("monto_pagado", F.col("limites_maximo").cast("double")) - F.col("limites_retencion"), 0.0)
    known = F.col("limites_maximo").isNotNull() & F.col("limites_retencion").isNotNull() & (F.coalesce("moneda", F.lit("")) != "USD")
    return paid.join(terms, (F.col("id_poliza") == F.col("_poliza")) & (day >= F.col("desde")) & (F.col("hasta").isNull() | (day < F.col("hasta")))) \
        .select("id_siniestro", "id_poliza", "timestamp", "reasegurador_nombre", "monto_pagado",
                F.when(known, F.col("reasegurador_participacion") * covered).alias("recuperable"))


def reinsurance_recoveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recoverable part of each paid claim. Claims and totals per reinsurer go to ``out_dir/por_reasegurador``."""
    out = out_dir or run_folder(spark, "reinsurance_recoveries")
    found = reuse(recoveries(ingest_claims(spark, data_dir), reinsurance_flatten(spark, data_dir).drop("origen", "posicion")))
    write_parquet(found.groupBy("reasegurador_nombre").agg(F.countDistinct("id_siniestro").alias("siniestros"), F.sum("recuperable").alias("recuperable"))
                  .coalesce(1), os.path.join(out, "por_reasegurador"))
    return found


# ---- reference SQL (DuckDB) used to test the jobs above ---------------------------------

EARNED_LOSS_RATIO_SQL = over_clean_tables("""
, d AS (SELECT ramo, id_poliza, coalesce(prima_total, 0) / date_diff('day', fecha_inicio_vigencia, fecha_fin_vigencia) AS diaria,
          unnest(generate_series(fecha_inicio_vigencia::TIMESTAMP, (fecha_fin_vigencia - 1)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS dia, fecha_fin_vigencia AS fin
        FROM p WHERE fecha_fin_vigencia > fecha_inicio_vigencia),
e AS (SELECT ramo, id_poliza, date_trunc('month', dia)::DATE AS mes, sum(diaria) AS ganada,
        any_value(diaria) * greatest(date_diff('day', (date_trunc('month', dia) + INTERVAL 1 MONTH)::DATE, any_value(fin)), 0) AS resto
      FROM d GROUP BY ramo, id_poliza, date_trunc('month', dia)),
u AS (SELECT ramo, mes, ganada, resto, 0 AS n, 0 AS pagado, 0 AS reservado FROM e
      UNION ALL SELECT ramo, date_trunc('month', fecha_ocurrencia)::DATE, 0, 0, 1, coalesce(monto_pagado, 0), coalesce(monto_reservado, 0)
      FROM c WHERE fecha_ocurrencia IS NOT NULL)
SELECT ramo, mes, sum(ganada) AS prima_devengada, round(sum(resto), 2) AS prima_no_devengada, sum(n)::BIGINT AS siniestros,
  sum(pagado) AS pagado, sum(reservado) AS reservado, sum(pagado) / nullif(sum(ganada), 0) AS loss_ratio
FROM u WHERE mes < DATE '2026-01-01' GROUP BY ramo, mes
""")

CLAIM_PAYMENT_AUDIT_SQL = over_clean_tables("""
, j AS (SELECT x.*, fecha_inicio_vigencia AS ini, fecha_fin_vigencia AS fin, suma_asegurada AS suma,
          coalesce(fecha_ocurrencia < fecha_inicio_vigencia OR fecha_ocurrencia > fecha_fin_vigencia, false) AS fuera
        FROM x LEFT JOIN p USING (id_poliza)),
g AS (SELECT *, sum(monto_pagado) OVER (PARTITION BY id_poliza ORDER BY fecha_cierre NULLS LAST, id_siniestro) AS gastado
      FROM j WHERE NOT fuera AND moneda IS DISTINCT FROM 'USD' AND suma IS NOT NULL)
SELECT id_siniestro, 'fuera_de_vigencia' AS motivo, id_poliza, monto_pagado, monto_pagado AS monto_observado FROM j WHERE fuera
UNION ALL
SELECT id_siniestro, 'pago_repetido', id_poliza, monto_pagado, monto_pagado FROM j WHERE EXISTS (SELECT 1 FROM j AS o
  WHERE o.id_poliza = j.id_poliza AND o.fecha_ocurrencia = j.fecha_ocurrencia AND o.monto_reclamado = j.monto_reclamado AND o.id_siniestro < j.id_siniestro)
UNION ALL
SELECT id_siniestro, 'suma_agotada', id_poliza, monto_pagado, round(least(monto_pagado, gastado - greatest(suma, 0)), 2) FROM g
WHERE round(least(monto_pagado, gastado - greatest(suma, 0)), 2) >= 0.01
""")

REINSURANCE_RECOVERIES_SQL = over_clean_tables("""
, e AS (SELECT DISTINCT timestamp AS ts, r.id_poliza, r.ramo, r.reasegurador.nombre AS nombre, r.reasegurador.participacion AS parte,
          r.reasegurador.prima AS prima, r.limites.maximo AS maximo, r.limites.retencion AS retencion
        FROM (SELECT timestamp, unnest(polizas_reaseguradas) AS r FROM reaseguro))
SELECT id_siniestro, x.id_poliza, ts AS timestamp, nombre AS reasegurador_nombre, monto_pagado,
  CASE WHEN maximo IS NOT NULL AND retencion IS NOT NULL AND moneda IS DISTINCT FROM 'USD'
    THEN parte * greatest(least(monto_pagado, maximo) - retencion, 0) END AS recuperable
FROM x JOIN e USING (id_poliza)
WHERE fecha_ocurrencia IS NOT NULL AND ts = (SELECT max(ts) FROM e AS l WHERE l.id_poliza = x.id_poliza AND l.ts::DATE <= x.fecha_ocurrencia)
""")
