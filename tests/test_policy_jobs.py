"""Samples, splits, names, column profiles and imputation checks of policies against direct computation."""

import itertools

import numpy as np
import pandas as pd
import pytest

from actuaria.plans import reports
from actuaria.plans.ingest import ingest_policies, unfilled_policies
from actuaria.sources.tables import load


def test_sample_is_exact_and_does_not_depend_on_partitions(spark, odd_dir):
    policies = ingest_policies(spark, odd_dir)
    known = {r[0] for r in policies.select("id_poliza").collect()}
    ids = [r.id_poliza for r in reports.sample_policies(spark, odd_dir).collect()]
    assert len(ids) == len(set(ids)) == min(1000, len(known)) and set(ids) <= known
    small = [[r.id_poliza for r in reports.sample_policies_of(df, 50).collect()] for df in (policies, policies.repartition(7))]
    assert set(small[0]) == set(small[1]) and len(small[0]) == 50
    assert set(small[0]) != {r.id_poliza for r in reports.sample_policies_of(policies, 50, seed=43).collect()}


def test_split_depends_on_the_id_alone(spark, odd_dir):
    got = reports.train_test_split(spark, odd_dir).toPandas()
    assert len(got) == got.id_poliza.nunique() == unfilled_policies(spark, odd_dir).count()
    assert set(got.split) == {"train", "test"}
    share = (got.split == "test").mean()
    assert abs(share - 0.2) < 4 * np.sqrt(0.2 * 0.8 / len(got))
    part = reports.split_of(spark.createDataFrame(got[["id_poliza"]].iloc[::3]).repartition(5), "id_poliza").toPandas()
    assert part.set_index("id_poliza").split.to_dict() == got.iloc[::3].set_index("id_poliza").split.to_dict()


def test_names_are_tidy(spark, odd_dir):
    fields = reports.NAME_COLUMNS
    raw = {r.id_poliza: r for r in unfilled_policies(spark, odd_dir).select("id_poliza", *fields).collect()}
    got = reports.name_cleanup(spark, odd_dir).collect()
    assert len(got) == len(raw)
    for row in got:
        wanted = [None if raw[row.id_poliza][c] is None else " ".join(raw[row.id_poliza][c].split()).title() for c in fields]
        assert [row[c] for c in fields] == wanted
        assert row.primer_nombre == (None if wanted[0] is None else wanted[0].split(" ")[0])
        assert row.nombre_completo == (" ".join(w for w in wanted if w is not None) or None)


def test_profile_of_each_column(spark, odd_dir):
    raw = load(spark, odd_dir, "polizas")
    values = raw.collect()
    got = {r.columna: r for r in reports.column_profile(spark, odd_dir).collect()}
    assert set(got) == set(raw.columns)
    for name, kind in raw.dtypes:
        known = [r[name] for r in values if r[name] is not None]
        row = got[name]
        assert (row.tipo, row.nulos, row.distintos) == (kind, len(values) - len(known), len(set(known)))
        assert row.pct_nulos == pytest.approx(100 * (1 - len(known) / len(values)))
        assert (row.ejemplo is None) == (not known)
        if known and kind == "string":
            assert row.ejemplo == min(known, key=lambda v: v.encode())


def test_proposed_types_hold_every_value(spark, odd_dir):
    policies = ingest_policies(spark, odd_dir)
    values = policies.collect()
    limits = {"tinyint": 127, "smallint": 32_767, "int": 2**31 - 1, "bigint": 2**63 - 1}
    got = {r.columna: r for r in reports.type_compaction_plan(spark, odd_dir).collect()}
    assert set(got) == set(policies.columns)
    for name, kind in policies.dtypes:
        known, row = [r[name] for r in values if r[name] is not None], got[name]
        assert (row.tipo_actual, row.distintos) == (kind, len(set(known)))
        assert row.ratio == pytest.approx(len(set(known)) / len(values))
        if kind == "string":
            assert row.tipo_propuesto == ("category" if len(set(known)) / len(values) < 0.05 else "string")
        elif kind in limits:
            largest = max(map(abs, known), default=0)
            assert row.tipo_propuesto == next(t for t, limit in limits.items() if largest <= limit)
        else:
            assert row.tipo_propuesto == kind
