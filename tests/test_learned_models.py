"""Saved cost models, claim propensity against Newton's method, and the imputers' regressions."""

import numpy as np
from pyspark.sql import functions as F
from actuaria.plans import cost_model, features, propensity
from actuaria.plans.outlier_jobs import medical_records


def test_saved_model_scores_each_record_alone(spark, odd_dir, scratch_dir):
    scored = {r[0]: (r[1], r[2]) for r in cost_model.cost_model_scoring(spark, odd_dir, scratch_dir).collect()}
    known = {r.id_expediente: r.prediccion for r in features.ridge_predictions(spark, odd_dir)[0].where("split = 'test'").collect()}
    assert scored.keys() == known.keys()
    assert all(np.isclose(scored[i][0], known[i], rtol=1e-9) and scored[i][1] > 0 for i in known)
    model = cost_model.MedicalCostModel.load(f"{scratch_dir}/ampliado")
    one = medical_records(spark, odd_dir).where("id_expediente % 5 = 0").orderBy("id_expediente").limit(1).drop("gasto")
    alone = model.transform(one)
    assert alone.columns == [*one.columns, "gasto_estimado"]
    assert np.isclose(alone.first().gasto_estimado, scored[one.first().id_expediente][1], rtol=1e-12)
    strange = one.withColumns({"imc": F.lit(None).cast("double"), "region": F.lit("luna")})
    none = one.withColumns({"imc": F.lit(model.getOrDefault(model.fitted)["imc"]), "region": F.lit(None).cast("string")})
    assert model.transform(strange).first().gasto_estimado == model.transform(none).first().gasto_estimado


def test_propensity_is_the_minimum(spark):
    rng = np.random.default_rng(5)
    rows = [("train" if i % 4 else "test", int(rng.random() < 0.2 + 0.4 * (i % 3 == 0)), float(rng.normal()), [None, "a", "b", "c"][i % 4 if i % 5 else 0])
            for i in range(400)] + [("test", 1, 0.5, "unseen")]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, split string, y int, x double, level string")
    scored, coefficients = propensity.fit_propensity(table, ["x"], ["level"], "y")
    levels = sorted({r[3] for r in rows if r[0] == "train" and r[3]})
    features_of = np.array([[r[2], *(float(r[3] == v) for v in levels), 1.0] for r in rows])
    target, train = np.array([r[1] for r in rows]), np.array([r[0] == "train" for r in rows])
    weights, penalty = np.zeros(len(levels) + 2), np.array([2.0] * (len(levels) + 1) + [0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-features_of[train] @ weights))
        slope = features_of[train].T @ (p - target[train]) + penalty * weights
        weights -= np.linalg.solve((features_of[train].T * (p * (1 - p))) @ features_of[train] + np.diag(penalty), slope)
    found = [r.probabilidad for r in scored.orderBy("id").collect()]
    assert np.allclose(found, 1 / (1 + np.exp(-features_of @ weights)), atol=1e-5)
    named = {r.feature: r.coeficiente for r in coefficients.collect()}
    assert np.allclose([named[n] for n in ["x", *(f"level={v}" for v in levels), "intercepto"]], weights, atol=1e-4)


def test_any_number_of_levels(spark):
    rows = spark.range(120_000).select(F.concat(F.lit("v"), "id").alias("level")).union(spark.createDataFrame([(None,)], "level string"))
    encoded, levels = propensity.sparse_one_hot(rows, rows.where("level <> 'v7'"), "level")
    assert levels.count() == 119_999
    places = levels.where("level in ('v0', 'v99999')").collect()
    vectors = {r.level: r.level_vec for r in encoded.where("level is null or level in ('v0', 'v7', 'v99999')").collect()}
    assert vectors[None].numNonzeros() == vectors["v7"].numNonzeros() == 0
    assert all(vectors[r.level].indices.tolist() == [r.cod] and vectors[r.level].size == 119_999 for r in places)
