"""Scalers and features fitted on training rows and applied to all."""

import statistics

import pytest

from actuaria.operators.scaling import apply_scaler, fit_minmax, fit_robust, fit_standard, undo_scaler
from actuaria.plans import features, transform_jobs


def test_scalers_apply_to_other_rows_and_back(spark):
    schema = "id long, columna string, valor double"
    train = spark.createDataFrame([(i, "a", float(v)) for i, v in enumerate([1, 2, 3, 10])] + [(9, "b", 5.0)], schema)
    test = spark.createDataFrame([(20, "a", 19.0), (21, "a", None), (22, "b", 7.0)], schema)
    by = ["columna"]
    wanted = {"minmax": (2.0, 2.0), "standard": (15 / statistics.pstdev([1, 2, 3, 10]), 2.0), "robust": (16.5 / 3.0, 2.0)}
    for name, params in {"minmax": fit_minmax(train, by), "standard": fit_standard(train, by), "robust": fit_robust(train, by, "id")}.items():
        scaled = apply_scaler(test, params, by)
        got = {r.id: r for r in undo_scaler(scaled, params, by, "escalado", "back").collect()}
        assert (got[20].escalado, got[22].escalado) == pytest.approx(wanted[name])
        assert got[21].escalado is None
        assert all(r.back == pytest.approx(r.valor) for r in got.values() if r.valor is not None)


def test_held_out_records_come_back(spark, odd_dir):
    rows = transform_jobs.holdout_scaling(spark, odd_dir).collect()
    assert {r.split for r in rows} == {"train", "test"}
    assert all(r.restaurado == pytest.approx(r.valor) if r.valor is not None else r.restaurado is None for r in rows)
    train = [r.minmax for r in rows if r.split == "train" and r.columna == "gasto"]
    assert (min(train), max(train)) == (0, 1)


def test_motor_numbers_are_standardised_on_training_rows(spark, odd_dir):
    rows = features.motor_feature_table(spark, odd_dir).collect()
    train = [r for r in rows if r.split == "train"]
    assert {r.id_poliza[-1] in "05" for r in train} == {False}
    for name in ("edad_z", "prima_log_z", "exposicion_z"):
        values = [r[name] for r in train]
        assert statistics.fmean(values) == pytest.approx(0, abs=1e-9)
        assert statistics.pstdev(values) == pytest.approx(1)
    assert {r.target_siniestro for r in rows} == {0, 1}
