"""Report formatting against Python's format mini-language, and value counts against a brute-force count."""

import datetime as dt
from collections import Counter

from pyspark.sql import types as T

from actuaria.functions.formatting import format_columns, padded_id
from actuaria.operators.reshape import value_counts


def test_formats_match_python_formatting(spark):
    # Halves, negatives, zero, a null and large amounts; the ids include one wider than the padding.
    amounts = [0.0, 0.5, 1.5, 2.5, 999.5, 1234.5678, -1234.5, 25000.0, 2_500_000.0, 987_654_321.987, None]
    rows = [(a, (a / 10 if a is not None else None), i + 1 if i < 9 else 1225 + i, dt.date(2024, 3, 5 + i % 3))
            for i, a in enumerate(amounts)]
    schema = T.StructType([T.StructField("monto", T.DoubleType()), T.StructField("pct", T.DoubleType()),
                           T.StructField("n", T.IntegerType()), T.StructField("fecha", T.DateType())])
    df = spark.createDataFrame(rows, schema).selectExpr("*", "monto AS m_k", "monto AS m_m", "monto AS m_g", "n AS n_id", "fecha AS f_mx")
    out = format_columns(df, {"monto": "currency", "m_k": "thousands", "m_m": "millions", "m_g": ("grouped", 2),
                              "pct": "percent", "f_mx": ("date", "dd/MM/yyyy")})
    out = out.withColumn("n_id", padded_id("GMM-", out["n"]))
    got = {r["n"]: r for r in out.collect()}
    for a, p, n, f in rows:
        r = got[n]
        if a is None:
            assert r["monto"] is None and r["m_k"] is None and r["m_m"] is None and r["pct"] is None
        else:
            assert r["monto"] == f"${a:,.0f}"
            assert r["m_k"] == f"${a / 1_000:,.0f}k"
            assert r["m_m"] == f"${a / 1_000_000:,.1f}M"
            assert r["m_g"] == f"{a:,.2f}"
            assert r["pct"] == f"{p:,.1f}%"
        assert r["n_id"] == f"GMM-{n:03d}"
        assert r["f_mx"] == f.strftime("%d/%m/%Y")


def test_value_counts_match_brute_force(spark):
    # A hot value, a null value, a null group and a single-row group.
    rows = [("A", "x", "1")] * 7 + [("A", "y", None), ("A", None, "1"), ("B", "x", "2"), (None, "x", "2"),
                                     (None, None, None), ("C", "z", "3")]
    df = spark.createDataFrame(rows, "g string, a string, b string")
    for dropna in (True, False):
        got = {(r["g"], r["columna"], r["valor"]): (r["n"], r["pct"])
               for r in value_counts(df, ["a", "b"], ["g"], dropna=dropna).collect()}
        want = {}
        for j, col in ((1, "a"), (2, "b")):
            for g in {r[0] for r in rows}:
                vals = [r[j] for r in rows if r[0] == g and (r[j] is not None or not dropna)]
                for v, n in Counter(vals).items():
                    want[(g, col, v)] = (n, n * 100.0 / len(vals))
        assert got.keys() == want.keys()
        for key, (n, pct) in want.items():
            assert got[key][0] == n
            assert abs(got[key][1] - pct) < 1e-9
