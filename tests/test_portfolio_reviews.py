"""Worklist, tariff experience, coverage audit, claims development, rule comparison and the beneficiary handover."""

import os

import pytest
from pyspark.sql import functions as F

from actuaria.plans import development, requests, review
from actuaria.plans.handover import hand_over_beneficiaries
from actuaria.plans.ingest import master_rows
from actuaria.plans.pricing import band_rate
from actuaria.sources.files import write_csv
from actuaria.sources.tables import SCHEMAS, MissingColumnError


def test_worklist_is_in_order_and_without_gaps(spark, odd_dir):
    worklist = review.risk_worklist(spark, odd_dir)
    live = [r for r in master_rows(spark, odd_dir).collect() if r.nivel_riesgo != "BAJO" and r.status_poliza != "Cancelada"]
    live.sort(key=lambda r: (r.nivel_riesgo != "ALTO", r.prima_total is None, -(r.prima_total or 0), r.id_poliza))
    got = worklist.orderBy("posicion").collect()
    assert [r.id_poliza for r in got] == [r.id_poliza for r in live]
    assert [(r.posicion, r.pagina) for r in got] == [(i + 1, i // 500 + 1) for i in range(len(live))]
    assert review.worklist_page(worklist, 1).collect() == got[:500]


def test_tariff_experience_counts_rated_policies_only(spark):
    master = spark.createDataFrame([("Vida", 25, 1000.0, 9.0), ("Vida", 30, 1000.0, 0.0), ("Vida", 80, 1000.0, 5.0),
                                    ("Vida", 40, None, 5.0), (None, 65, 0.0, 1.0)],
                                   "ramo string, edad int, suma_asegurada double, monto_pagado double")
    got = {(r.ramo, r.banda): (r.polizas, r.esperado, r.pagado) for r in review.tariff_experience(master).collect()}
    assert got[("Vida", "18-30")] == (2, pytest.approx(36.0), 9.0)
    assert got[("Vida", None)][0] == 2
    assert got[(None, "61-70")] == (1, 0.0, 1.0)


@pytest.mark.parametrize("bands", [[(18, 30, 1.0), (30, 45, 2.0)], [(30, 45, 2.0), (18, 30, 1.0)], [(18, 60, 1.0), (20, 30, 1.0)]])
def test_overlapping_bands_fail(spark, bands):
    with pytest.raises(ValueError, match="overlap"):
        band_rate(F.lit(20), bands)


def test_coverage_audit(spark):
    items = "array<struct<tipo:string,suma:bigint>>"
    listed = spark.createDataFrame([
        ("good", "Vida", [(" muerte\t", 10), ("Renta", None)]), ("bad", "Vida", [("Robo", 5), (None, 5), ("RENTA", 99), ("Renta", 99)]),
        ("none", "Vida", None), ("no line", None, [("Robo", 5)]), ("unlisted", "Otro", [])],
        f"id_poliza string, ramo string, coberturas {items}")
    catalogue = spark.createDataFrame([("Muerte", "Vida", 1, 10, True), ("Renta", "Vida", 1, 10, False), ("Robo", "Autos", 1, 10, True)],
                                      "nombre string, ramo string, suma_minima long, suma_maxima long, obligatoria boolean")
    got = {r.id_poliza: tuple(r)[2:] for r in review.audit_coverages(listed, catalogue).collect()}
    assert got == {"good": (0, 0, 0, True), "bad": (2, 2, 1, False), "none": (0, 0, 1, False),
                   "no line": (None,) * 4, "unlisted": (None,) * 4}


def test_chain_ladder_by_hand(spark):
    claims = spark.sql("""SELECT ramo, CAST(o AS DATE) fecha_ocurrencia, CAST(r AS DATE) fecha_reporte, CAST(m AS DOUBLE) monto_reclamado
        FROM VALUES (NULL, '2023-05-01', '2023-06-01', 100), (NULL, '2023-05-01', '2024-06-01', 50), (NULL, '2023-05-01', '2025-06-01', 30),
                    (NULL, '2024-05-01', '2024-06-01', 200), (NULL, '2024-05-01', '2025-06-01', 40), (NULL, '2025-05-01', '2025-06-01', 10),
                    (NULL, '2025-05-01', '2026-01-01', 999), (NULL, '2025-05-01', NULL, 999), ('Vida', '2025-01-01', '2025-01-01', NULL)
        AS t(ramo, o, r, m)""")
    got = {(r.ramo, r.anio): r for r in development.chain_ladder(development.development_triangle(claims)).collect()}
    first, second = 390 / 300, 180 / 150
    assert got[(None, 2023)].factor == 1 and got[(None, 2023)].reportado == 180
    assert got[(None, 2024)].ultimo == pytest.approx(240 * second)
    assert got[(None, 2025)].factor == pytest.approx(first * second)
    assert got[(None, 2025)].ibnr == pytest.approx(10 * first * second - 10, abs=0.005)
    assert got[("Vida", 2025)].ibnr == 0 and len(got) == 4


def test_rule_sets_side_by_side(spark):
    rows = spark.createDataFrame([("40", "41", "1000", "0", "no"), ("40", "20", "1000", "3", "no"), (None, None, None, None, None),
                                  ("40", "20", "600000", "0", "Si")], "edad string, imc string, suma_asegurada string, "
                                 "siniestros_previos string, padecimientos_previos string")
    parsed = requests.parse_requests(rows)
    got = parsed.select(requests.decide(requests.underwriting_rules())[0], requests.decide(requests.stricter_claim_rules())[0]).collect()
    assert [tuple(r) for r in got] == [("RECHAZAR", "REVISAR"), ("REVISAR", "RECHAZAR"), ("ACEPTAR", "ACEPTAR"), ("ACEPTAR", "REVISAR")]


def test_beneficiary_texts_pass_unchanged(spark, scratch_dir):
    # names made up to hold everything that CSV and JSON treat specially
    names = ["  Ana ", 'say "hi", twice', "back\\slash", 'end\\"', "two\nlines", "two\r\nlines", "Núñez", "tab\t", '"', "#x", "'", "a,b"]
    rows = [(str(i), "p", name, " N/D ", "Hijo", 12.5, True) for i, name in enumerate(names)]
    rows += [rows[0], ("off", "p", "x", "x", "x", 50.0, False), ("unknown", "p", "x", "x", "x", 50.0, None), ("alone", "q", "", None, None, None, True)]
    write_csv(spark.createDataFrame(rows, SCHEMAS["beneficiarios"]), os.path.join(scratch_dir, "in"))
    got = {r.id_beneficiario: r for r in hand_over_beneficiaries(spark, os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")).collect()}
    assert {k: r.nombre for k, r in got.items()} == {**{str(i): name for i, name in enumerate(names)}, "alone": None}
    assert got["0"].porcentaje_poliza == 12.5 * len(names) and got["0"].apellido_paterno is None
    assert got["alone"].porcentaje_poliza is None


def test_csv_without_a_required_column_fails(spark, scratch_dir):
    write_csv(spark.createDataFrame([("1",)], "id_beneficiario string"), os.path.join(scratch_dir, "in"))
    with pytest.raises(MissingColumnError):
        hand_over_beneficiaries(spark, os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out"))
