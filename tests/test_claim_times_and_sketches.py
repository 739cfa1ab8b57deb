"""Hours of loss from odd notices, and rolling percentiles from sketches within their error."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from actuaria.plans import claim_times, rolling


@pytest.mark.parametrize("text, hour", [("09:30", 9), (" 23:59 ", 23), ("00:00", 0), ("24:10", None), ("12:60", None), ("7:5", None),
                                        ("1830", None), ("por la tarde", None), ("N/D", None), ("", None), (None, None), ("12:30:00", None)])
def test_hour_of_day(spark, text, hour):
    assert spark.createDataFrame([(text,)], "t string").select(claim_times.hour_of_day(F.col("t"))).first()[0] == hour


def test_notices_that_repeat_or_lack(spark):
    claims = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "id_siniestro string")
    notices = spark.createDataFrame([("a", "05:59"), ("a", "05:59"), ("b", "24:10"), ("b", "06:00"), ("c", None)], "id_siniestro string, hora_ocurrencia string")
    found = {r[0]: (r[1], r[2]) for r in claim_times.claim_hours(claims, notices).collect()}
    assert found == {"a": (5, True), "b": (6, False), "c": (None, None), "d": (None, None)}


def test_rolling_percentiles_stay_within_one_percent_of_the_ranks(spark):
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 7 > 0, "Autos").alias("ramo"), F.expr("date_add(date'2020-01-15', cast(31 * (id % 20) as int))").alias("fecha_ocurrencia"),
        F.exp(F.randn(3)).alias("monto_pagado"), (F.col("id") % 900).cast("string").alias("id_poliza"))
    late = spark.createDataFrame([("Autos", dt.date(2023, 6, 5), 10.0, "x"), ("Autos", dt.date(2023, 6, 5), -1.0, "y"), ("Autos", None, 5.0, "z")], rows.schema)
    rows = rows.union(late).cache()
    claims = rows.toPandas()
    claims = claims[(claims.monto_pagado > 0) & claims.fecha_ocurrencia.notna()]
    month = claims.fecha_ocurrencia.map(lambda d: d.year * 12 + d.month)
    found = rolling.rolling_year(rolling.monthly_summaries(rows)).collect()
    assert sum(r.siniestros == 0 for r in found) > 0
    assert {(r.ramo, r.mes) for r in found if r.mes.year == 2023} == {("Autos", dt.date(2023, m, 1)) for m in range(1, 7)}
    for r in found:
        at = r.mes.year * 12 + r.mes.month
        own = claims[(claims.ramo.isna() if r.ramo is None else claims.ramo == r.ramo) & (month <= at) & (month > at - 12)]
        amounts, n = sorted(own.monto_pagado), len(own)
        assert (r.siniestros, r.polizas) == (n, own.id_poliza.nunique())
        for p in (0.5, 0.95, 0.99):
            value = r[f"p{round(p * 100)}"]
            if n == 0:
                assert value is None
                continue
            low, high = max(1, math.floor((p - 0.01) * n)), min(n, math.ceil((p + 0.01) * n))
            assert amounts[low - 1] <= value <= amounts[high - 1]
