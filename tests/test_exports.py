"""The executive report writes its tables: the enriched policies as Parquet and as CSV with a header,
and the ranking and pivots equal to their own jobs."""

import os

from actuaria.plans import reports
from tests.sqlcompare import rows


def test_executive_report_writes_its_exports(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    report = reports.executive_report(spark, sf001, out_dir=out)
    parquet = spark.read.parquet(os.path.join(out, "polizas_enriquecidas"))
    csv = spark.read.option("header", True).csv(os.path.join(out, "polizas_enriquecidas_csv"))
    assert csv.columns == parquet.columns
    assert csv.count() == parquet.count() > 0
    assert "nombre_largo" in parquet.columns
    for name, job in (("agent_ranking", reports.agent_ranking), ("premium_pivot", reports.premium_pivot),
                      ("state_line_pivot", reports.state_line_pivot)):
        written = spark.read.parquet(os.path.join(out, name))
        assert rows(written.toPandas()) == rows(job(spark, sf001).toPandas())
    summary = spark.read.parquet(os.path.join(out, "executive_report"))
    assert rows(summary.toPandas()) == rows(report.toPandas())


def test_policy_ingest_writes_clean_table_and_repeat_count(spark, odd_dir, scratch_dir):
    from actuaria.plans import ingest
    from actuaria.sources.tables import load
    written = ingest.publish_policies(spark, odd_dir, out_dir=scratch_dir)
    stored = spark.read.parquet(os.path.join(scratch_dir, "polizas_limpias"))
    assert rows(stored.toPandas()) == rows(ingest.ingest_policies(spark, odd_dir).toPandas())
    assert written.count() == stored.count()
    raw = load(spark, odd_dir, "polizas")
    summary = spark.read.parquet(os.path.join(scratch_dir, "resumen_polizas")).first()
    assert summary["filas_leidas"] == raw.count()
    assert summary["repetidas_descartadas"] == raw.count() - raw.select("id_poliza").distinct().count()
    assert summary["filas_escritas"] == stored.count()


def test_master_job_writes_one_row_per_clean_policy(spark, odd_dir, scratch_dir):
    from actuaria.plans import ingest
    written = ingest.publish_master(spark, odd_dir, out_dir=scratch_dir)
    assert rows(written.toPandas()) == rows(ingest.master_table(spark, odd_dir).toPandas())
    assert spark.read.parquet(os.path.join(scratch_dir, "master")).count() == \
        ingest.ingest_policies(spark, odd_dir).count()


def test_claim_ingest_and_join_audit_write_their_tables(spark, odd_dir, scratch_dir):
    from actuaria.plans import ingest
    from actuaria.sources.tables import load
    ingest.publish_claims(spark, odd_dir, out_dir=scratch_dir)
    stored = spark.read.parquet(os.path.join(scratch_dir, "siniestros_actuales"))
    assert rows(stored.toPandas()) == rows(ingest.ingest_claims(spark, odd_dir).toPandas())
    ingest.master_join_audit(spark, odd_dir, out_dir=scratch_dir)
    agents = {r[0] for r in load(spark, odd_dir, "agentes").select("agente_id").collect()}
    policy_agents = {r[0] for r in ingest.ingest_policies(spark, odd_dir).select("agente_id").collect()}
    listed = {r[0] for r in spark.read.parquet(os.path.join(scratch_dir, "agentes_sin_catalogo")).collect()}
    assert listed == {a for a in policy_agents if a is not None and a not in agents}
    policies = {r[0] for r in ingest.ingest_policies(spark, odd_dir).select("id_poliza").collect()}
    claimed = {r[0] for r in stored.select("id_poliza").collect()}
    orphans = {r[0] for r in spark.read.parquet(os.path.join(scratch_dir, "polizas_huerfanas")).collect()}
    assert orphans == {p for p in claimed if p not in policies}


def test_request_jobs_write_quarantine_and_decision_counts(spark, odd_dir, scratch_dir):
    from collections import Counter

    from actuaria.plans import requests
    validated = requests.validate_requests(spark, odd_dir, out_dir=scratch_dir).toPandas()
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "cuarentena")).toPandas()
    failed = validated[~validated["ok"]]
    assert sorted(zip(quarantine["id_solicitud"], quarantine["error"])) == \
        sorted(zip(failed["id_solicitud"], failed["error"]))
    decisions = requests.underwrite_requests(spark, odd_dir, out_dir=scratch_dir).toPandas()
    counts = spark.read.parquet(os.path.join(scratch_dir, "decisiones_por_motivo")).toPandas()
    expected = Counter(zip(decisions["decision"], decisions["motivo"].where(decisions["motivo"].notna(), None)))
    got = {(d, m if isinstance(m, str) else None): n for d, m, n in zip(counts["decision"], counts["motivo"],
                                                                         counts["n"])}
    assert got == dict(expected)


def test_stale_claims_writes_the_critical_list(spark, odd_dir, scratch_dir):
    import datetime as dt

    from actuaria.plans import ingest, pricing
    summary = pricing.stale_claims(spark, odd_dir, out_dir=scratch_dir).toPandas()
    listed = spark.read.parquet(os.path.join(scratch_dir, "siniestros_criticos")).toPandas()
    claims = ingest.ingest_claims(spark, odd_dir).toPandas()
    as_of = dt.date(2026, 1, 1)
    crit = claims[claims["fecha_cierre"].isna() & claims["fecha_reporte"].map(
        lambda d: d is not None and d == d and (as_of - d).days > 180)]
    assert sorted(listed["id_siniestro"]) == sorted(crit["id_siniestro"])
    assert int(summary["criticos"].sum()) == len(crit)


def test_model_and_feature_jobs_write_their_outputs(spark, sf001, scratch_dir):
    from actuaria.plans import features
    table = features.feature_table(spark, sf001, out_dir=scratch_dir)
    csv = spark.read.option("header", True).csv(os.path.join(scratch_dir, "tabla_features"))
    assert csv.columns == table.columns and csv.count() == table.count()
    features.cost_model_training(spark, sf001, out_dir=scratch_dir)
    coefs = spark.read.parquet(os.path.join(scratch_dir, "coeficientes")).toPandas()
    assert "intercepto" in set(coefs["feature"])
    assert len(coefs) == len(features.model_features(table)) + 1
    preds = spark.read.parquet(os.path.join(scratch_dir, "predicciones_test"))
    assert preds.count() == table.where("split = 'test'").count()
    assert preds.where("prediccion IS NULL").count() == 0


def test_audits_report_complete_count_and_code_agreement(spark, sf001, scratch_dir):
    from actuaria.plans import ingest, reports
    incomplete = reports.incomplete_policies(spark, sf001, out_dir=scratch_dir).count()
    counts = spark.read.parquet(os.path.join(scratch_dir, "completitud")).first()
    total = ingest.ingest_policies(spark, sf001).count()
    assert counts["incompletas"] == incomplete and counts["completas"] == total - incomplete
    audit = reports.policy_number_audit(spark, sf001, out_dir=scratch_dir).toPandas()
    share = spark.read.parquet(os.path.join(scratch_dir, "coincidencia_codigo")).first()["share_coincide"]
    assert abs(share - audit["coincide"].mean()) < 1e-12
