"""Nested reinsurance responses and coverage lists: flattening, exploding, reconciling, comparing."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.operators.params import broadcast_if_small
from actuaria.session import reuse
from actuaria.sources.files import explode_records, flatten_struct, publish_parquet
from actuaria.sources.tables import load

log = logging.getLogger(__name__)


def flatten_reinsurance(envelopes: DataFrame) -> DataFrame:
    """One row per reinsured policy with its envelope's time and origin; nested fields as parent_child."""
    distinct = envelopes.distinct()
    rows = explode_records(distinct, "polizas_reaseguradas", ["timestamp", "origen"])
    return flatten_struct(rows)


def reinsurance_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reinsurance responses flattened to one row per reinsured policy."""
    out = flatten_reinsurance(load(spark, data_dir, "reaseguro"))
    return out.select("timestamp", "origen", "posicion", "id_poliza", "ramo", "reasegurador_nombre",
                      "reasegurador_participacion", "reasegurador_prima", "limites_maximo", "limites_retencion")


ENVELOPE = ("struct<timestamp string, origen string, polizas_reaseguradas array<struct<id_poliza string, ramo string, "
            "reasegurador struct<nombre string, participacion double, prima double>, limites struct<maximo bigint, retencion bigint>>>>")


def read_envelopes(texts: DataFrame) -> DataFrame:
    """(value, envelope) for each JSON text in ``value``; the envelope is null where the text is not one whole object.

    The parser accepts whatever follows a complete value, so the last character is checked as well.
    """
    whole = F.when(F.rtrim("value").endswith("}"), F.try_parse_json("value"))
    return texts.select("value", F.try_variant_get(whole, "$", ENVELOPE).alias("envelope"))


def load_reinsurance_json(spark: SparkSession, delivered: str, out_dir: str) -> DataFrame:
    """The latest terms of each policy from reinsurance responses that arrive as JSON texts, one in a line.

    Broken texts go unchanged to ``out_dir/cuarentena``, and the number of whole and broken ones to
    ``out_dir/recuento``. Of a policy's terms those with the latest timestamp stay; equal ones count once.
    """
    texts = reuse(read_envelopes(spark.read.text(delivered)))
    texts.where("envelope is null").select("value").write.mode("overwrite").text(os.path.join(out_dir, "cuarentena"))
    counts = texts.agg(F.count("envelope").alias("completos"), F.count_if(F.col("envelope").isNull()).alias("rotos"))
    log.info("reinsurance responses: %s", publish_parquet(counts.coalesce(1), os.path.join(out_dir, "recuento")).first().asDict())
    envelopes = texts.where("envelope is not null").select(F.col("envelope.timestamp").cast("timestamp_ntz").alias("timestamp"),
                                                           "envelope.origen", "envelope.polizas_reaseguradas")
    terms = flatten_reinsurance(envelopes).where("id_poliza is not null").drop("posicion")
    latest = terms.groupBy(F.col("id_poliza").alias("_id")).agg(F.max("timestamp").alias("_latest"))
    return terms.join(latest, (F.col("id_poliza") == F.col("_id")) & F.col("timestamp").eqNullSafe(F.col("_latest"))).distinct() \
        .select("id_poliza", "timestamp", "origen", "ramo", "reasegurador_nombre", "reasegurador_participacion", "reasegurador_prima",
                "limites_maximo", "limites_retencion")


def coverage_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per coverage item of each policy's nested list."""
    return explode_records(load(spark, data_dir, "coberturas_poliza"), "coberturas", ["id_poliza", "plan"]) \
        .select("id_poliza", "plan", "posicion", "tipo", "suma")


def reconcile_reinsurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reinsured-line policies found in both systems, only in policies or only in responses."""
    lines = load(spark, data_dir, "ramos").where(F.col("reasegurado")).select("ramo")
    a = load(spark, data_dir, "polizas").join(broadcast_if_small(lines), "ramo", "left_semi") \
        .select("id_poliza").distinct().withColumn("en_polizas", F.lit(True))
    b = load(spark, data_dir, "reaseguro").select(F.explode("polizas_reaseguradas.id_poliza").alias("id_poliza")) \
        .where(F.col("id_poliza").isNotNull()).distinct().withColumn("en_reaseguro", F.lit(True))
    j = a.join(b, "id_poliza", "full")
    ea, eb = F.coalesce("en_polizas", F.lit(False)), F.coalesce("en_reaseguro", F.lit(False))
    estado = F.when(ea & eb, "ambos").when(ea, "solo_polizas").otherwise("solo_reaseguro")
    return j.select("id_poliza", ea.alias("en_polizas"), eb.alias("en_reaseguro"), estado.alias("estado"))


def plan_coverage_sets(cov: DataFrame) -> DataFrame:
    """Distinct trimmed, upper-cased coverage items per plan."""
    items = cov.select("plan", F.explode("coberturas.tipo").alias("t")) \
        .select("plan", F.upper(F.trim(F.col("t"))).alias("t")).where(F.col("t").isNotNull())
    return items.distinct().groupBy("plan").agg(F.sort_array(F.collect_list("t")).alias("items"))


def compare_plan_coverages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union, overlap, difference and subset test of coverage sets for every ordered pair of plans.

    The result has a row for each pair, so the work is that of writing it.
    """
    sets = reuse(plan_coverage_sets(load(spark, data_dir, "coberturas_poliza")).where("size(items) > 0 and plan is not null"))
    j = sets.toDF("plan_a", "a").join(sets.toDF("plan_b", "b"), F.col("plan_a") != F.col("plan_b"))
    return j.select("plan_a", "plan_b", F.size(F.array_union("a", "b")).alias("n_union"),
                    F.size(F.array_intersect("a", "b")).alias("n_comun"),
                    F.sort_array(F.array_except("a", "b")).alias("solo_a"),
                    (F.size(F.array_except("a", "b")) == 0).alias("a_en_b"))


RECONCILE_REINSURANCE_SQL = """
WITH a AS (SELECT DISTINCT id_poliza FROM polizas JOIN ramos USING (ramo) WHERE reasegurado AND id_poliza IS NOT NULL),
b AS (SELECT DISTINCT e.id_poliza FROM (SELECT unnest(polizas_reaseguradas) AS e FROM reaseguro) WHERE e.id_poliza IS NOT NULL)
SELECT coalesce(a.id_poliza, b.id_poliza) AS id_poliza, a.id_poliza IS NOT NULL AS en_polizas,
  b.id_poliza IS NOT NULL AS en_reaseguro, CASE WHEN b.id_poliza IS NULL THEN 'solo_polizas'
    WHEN a.id_poliza IS NULL THEN 'solo_reaseguro' ELSE 'ambos' END AS estado FROM a FULL JOIN b ON a.id_poliza = b.id_poliza
"""

REINSURANCE_FLATTEN_SQL = """
WITH e AS (SELECT DISTINCT * FROM reaseguro), i AS (SELECT *, unnest(range(1, len(polizas_reaseguradas) + 1)) AS pos FROM e),
r AS (SELECT timestamp, origen, pos, polizas_reaseguradas[pos] AS r FROM i)
SELECT timestamp, origen, pos::INTEGER AS posicion, r.id_poliza, r.ramo, r.reasegurador.nombre AS reasegurador_nombre, r.reasegurador.participacion AS reasegurador_participacion,
  r.reasegurador.prima AS reasegurador_prima, r.limites.maximo AS limites_maximo, r.limites.retencion AS limites_retencion FROM r
"""

COVERAGE_EXPLODE_SQL = """
WITH i AS (SELECT *, unnest(range(1, len(coberturas) + 1)) AS pos FROM coberturas_poliza)
SELECT id_poliza, plan, pos::INTEGER AS posicion, coberturas[pos].tipo AS tipo, coberturas[pos].suma AS suma FROM i
"""

COMPARE_PLAN_COVERAGES_SQL = """
WITH i AS (SELECT DISTINCT plan, upper(trim(c.tipo)) AS t FROM (SELECT plan, unnest(coberturas) AS c FROM coberturas_poliza) WHERE c.tipo IS NOT NULL AND plan IS NOT NULL),
s AS (SELECT plan, list(t) AS items FROM i GROUP BY plan)
SELECT a.plan AS plan_a, b.plan AS plan_b, len(list_distinct(a.items || b.items))::INTEGER AS n_union, len(list_intersect(a.items, b.items))::INTEGER AS n_comun,
  list_sort(list_filter(a.items, lambda x: NOT list_contains(b.items, x))) AS solo_a, list_has_all(b.items, a.items) AS a_en_b
FROM s AS a JOIN s AS b ON a.plan <> b.plan
"""
