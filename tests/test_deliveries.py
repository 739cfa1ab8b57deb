"""Reinsurance responses as JSON text, and the policy table in compact types."""

import datetime as dt
import json

import pytest

from actuaria.plans import reinsurance, reports


def test_latest_terms_and_quarantine(spark, scratch_dir):
    term = lambda i, share: {"id_poliza": i, "ramo": "Vida", "reasegurador": share and {"nombre": "Cóndor", "participacion": share, "prima": None},
                             "limites": {"maximo": 5_000_000_000, "retencion": 1}}
    response = lambda time, *terms: json.dumps({"timestamp": time, "origen": "v3", "polizas_reaseguradas": list(terms)}, ensure_ascii=False)
    old, new = response("2020-01-01 00:00:00.000001", term("a", 0.1), term("b", 0.2)), response("2020-01-01 00:00:00.000002", term("a", 0.35), term(None, 0.5))
    broken = [new[:50], new + " {", "[1]", "", response("2021-01-01 00:00:00")[:-1]]  # made up: texts as a broken transfer leaves them
    lines = [new, *broken, old, new, response("2021-01-01 00:00:00", term("c", None), term("c", None)), response("2022-01-01 00:00:00")]
    spark.createDataFrame([(t,) for t in lines], "value string").coalesce(1).write.text(f"{scratch_dir}/in")
    found = sorted(map(tuple, reinsurance.load_reinsurance_json(spark, f"{scratch_dir}/in", scratch_dir).collect()))
    assert found == [("a", dt.datetime(2020, 1, 1, microsecond=2), "v3", "Vida", "Cóndor", 0.35, None, 5_000_000_000, 1),
                     ("b", dt.datetime(2020, 1, 1, microsecond=1), "v3", "Vida", "Cóndor", 0.2, None, 5_000_000_000, 1),
                     ("c", dt.datetime(2021, 1, 1), "v3", "Vida", None, None, None, 5_000_000_000, 1)]
    assert sorted(r.value for r in spark.read.text(f"{scratch_dir}/cuarentena").collect()) == sorted(broken)
    assert tuple(spark.read.parquet(f"{scratch_dir}/recuento").first()) == (5, 5)


def test_compact_table_is_smaller_and_equal(spark, odd_dir, scratch_dir):
    found = reports.compact_policies(spark, odd_dir, scratch_dir).collect()
    assert all(r.cambiados == 0 for r in found) and {r.columna: r.tipo_nuevo for r in found}["edad"] == "tinyint"
    sizes = {r.tabla: r.bytes for r in spark.read.parquet(f"{scratch_dir}/tamanos").collect()}
    assert 0 < sizes["polizas_compactas"] <= sizes["polizas"] * 1.01


@pytest.mark.parametrize("after, changed", [([(1, "a"), (2, None)], 0), ([(1, "b"), (2, None)], 1), ([(1, "a")], 1), ([(1, "a"), (2, "x")], 1)])
def test_changed_values(spark, after, changed):
    table = lambda rows: spark.createDataFrame(rows, "k int, v string")
    assert {r.columna: r.cambiados for r in reports.changed_values(table([(1, "a"), (2, None)]), table(after), "k").collect()}["v"] == changed


def test_compact_types_of_any_table(spark):
    rows = spark.range(100).selectExpr("id", "id * 400 AS wide", "CAST(id AS string) AS name", "'a' AS kind", "id / 2 AS amount")
    found = {r.columna: r.tipo_propuesto for r in reports.compact_types(rows).collect()}
    assert found == {"id": "tinyint", "wide": "int", "name": "string", "kind": "category", "amount": "double"}
