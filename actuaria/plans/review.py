"""Portfolio reviews: which policies to look at, where the tariff is too low, which coverage lists break the catalogue."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.functions.numeric import div
from actuaria.functions.text import strip_ws
from actuaria.operators.params import broadcast_if_small
from actuaria.operators.ranking import level_rank, with_global_position
from actuaria.plans.ingest import RISK_ORDER, master_rows, master_table, unfilled_policies
from actuaria.plans.pricing import AGE_BANDS, band_rate
from actuaria.session import reuse, run_folder
from actuaria.sources.files import publish_parquet, write_parquet
from actuaria.sources.tables import load

PAGE_ROWS = 500


def risk_worklist(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live policies of medium or high risk, highest level and premium first, numbered and split into pages.

    The list is written to ``out_dir/lista`` in order, so :func:`worklist_page` reads one page from few files.
    """
    out = out_dir or run_folder(spark, "risk_worklist")
    level = level_rank("nivel_riesgo", RISK_ORDER)
    live = master_rows(spark, data_dir).where((level >= RISK_ORDER.index("MEDIO")) & ~F.col("status_poliza").eqNullSafe("Cancelada")) \
        .select("id_poliza", "ramo", "nivel_riesgo", "prima_total")
    order = [level.desc(), F.col("prima_total").desc_nulls_last(), F.col("id_poliza")]
    numbered = with_global_position(live, order, "posicion") \
        .withColumn("pagina", F.ceil(F.col("posicion") / PAGE_ROWS).cast("long"))
    return publish_parquet(numbered, os.path.join(out, "lista"))


def worklist_page(worklist: DataFrame, page: int) -> DataFrame:
    """One page of a worklist, in list order."""
    return worklist.where(F.col("pagina") == page).orderBy("posicion")


def tariff_experience(master: DataFrame, bands=AGE_BANDS) -> DataFrame:
    """Policies, expected and paid claims per line and tariff band; ``banda`` is null for policies without a rate."""
    pure = F.col("suma_asegurada") * band_rate(F.col("edad"), bands)
    band = band_rate(F.col("edad"), [(lo, hi, f"{lo}-{hi}") for lo, hi, _ in bands])
    return master.select("ramo", F.when(pure.isNotNull(), band).alias("banda"), pure.alias("pura"), "monto_pagado") \
        .groupBy("ramo", "banda").agg(F.count(F.lit(1)).alias("polizas"), F.sum("pura").alias("esperado"),
                                      F.sum("monto_pagado").alias("pagado"))


def tariff_experience_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Paid claims against the age-band tariff's pure premium; a ratio above 1 means the tariff is too low.

    Policies without a rate are counted per line in ``out_dir/sin_tarifa`` and take no other part.
    """
    out = out_dir or run_folder(spark, "tariff_experience_check")
    found = reuse(tariff_experience(master_table(spark, data_dir)))
    write_parquet(found.where("banda is null").select("ramo", "polizas"), os.path.join(out, "sin_tarifa"))
    return found.where("banda is not null").withColumn("razon", div(F.col("pagado"), F.col("esperado")))


def audit_coverages(listed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Coverage lists (id_poliza, ramo, coberturas) against the catalogue's rows of their line.

    Counts the items that the line does not have, those with a sum outside the limits, and the
    mandatory coverages that no item names. Without a catalogue for the line the findings are null.
    """
    name = lambda c: F.upper(strip_ws(c))
    rules = catalogue.groupBy("ramo").agg(F.collect_list(F.struct(
        name(F.col("nombre")).alias("nombre"), "suma_minima", "suma_maxima", "obligatoria")).alias("reglas"))
    items = F.transform(F.coalesce("coberturas", F.array()), lambda i: F.struct(name(i["tipo"]).alias("tipo"), i["suma"].alias("suma")))
    rows = listed.join(broadcast_if_small(rules), "ramo", "left").select("id_poliza", "ramo", "reglas", items.alias("items"))

    def named(item, rule):
        return item["tipo"].eqNullSafe(rule["nombre"])

    def within(item, rule):
        return named(item, rule) & item["suma"].between(rule["suma_minima"], rule["suma_maxima"])

    rules, items = F.col("reglas"), F.col("items")
    own = F.filter(items, lambda i: F.exists(rules, lambda r: named(i, r)))
    outside = F.filter(own, lambda i: i["suma"].isNotNull() & ~F.exists(rules, lambda r: within(i, r)))
    missing = F.filter(rules, lambda r: r["obligatoria"] & ~F.exists(items, lambda i: named(i, r)))
    counts = {"ajenas": F.size(items) - F.size(own), "fuera_de_limite": F.size(outside), "faltantes": F.size(missing)}
    return rows.select("id_poliza", "ramo", *[F.when(rules.isNotNull(), n).alias(c) for c, n in counts.items()]) \
        .withColumn("conforme", F.col("ajenas") + F.col("fuera_de_limite") + F.col("faltantes") == 0)


def coverage_limit_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every policy's coverage list checked against the coverage catalogue of its line.

    The number of policies and of conforming ones per line goes to ``out_dir/conformes_por_ramo``.
    """
    out = out_dir or run_folder(spark, "coverage_limit_audit")
    lines = unfilled_policies(spark, data_dir).select("id_poliza", "ramo")
    listed = load(spark, data_dir, "coberturas_poliza").join(lines, "id_poliza", "left")
    audit = publish_parquet(audit_coverages(listed, load(spark, data_dir, "coberturas")), os.path.join(out, "auditoria"))
    write_parquet(audit.groupBy("ramo").agg(F.count(F.lit(1)).alias("polizas"), F.count_if("conforme").alias("conformes")),
                  os.path.join(out, "conformes_por_ramo"))
    return audit
