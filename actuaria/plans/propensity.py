"""How likely a motor policy is to have a claim, from its features, agent and postal code."""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.plans.features import label_codes, motor_feature_table
from actuaria.plans.ingest import unfilled_policies
from actuaria.session import reuse, run_folder
from actuaria.sources.files import write_parquet


def sparse_one_hot(rows: DataFrame, learned_from: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with the sparse 0/1 vector ``<column>_vec``, and the levels behind its places: (column, cod).

    The levels are those of ``learned_from``, however many there are. They are numbered and joined as a
    table and never gathered. A null or a level not learned gives a vector of zeros.
    """
    levels = reuse(label_codes(learned_from, column))
    size = levels.count()
    place = f"_{column}_place"
    placed = rows.join(levels.withColumnRenamed("cod", place), column, "left").withColumn(place, F.coalesce(place, F.lit(size)).cast("double"))
    bounds = rows.sparkSession.createDataFrame([(float(i),) for i in {0, max(size - 1, 0)}], f"{place} double")
    encoder = OneHotEncoder(inputCols=[place], outputCols=[f"{column}_vec"], handleInvalid="keep", dropLast=True)
    return encoder.fit(bounds).transform(placed).drop(place), levels  # "keep" gives unknown levels the last place, which is dropped


def fit_propensity(rows: DataFrame, numbers: list[str], categories: list[str], target: str, penalty: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``probabilidad``, and the coefficients by name, learned from those with split 'train'.

    The loss is the summed logistic loss plus ``penalty`` times the squared coefficients; the intercept is free.
    """
    train, names = rows.where("split = 'train'"), []
    for column in categories:
        rows, levels = sparse_one_hot(rows, train, column)
        names.append((column, levels))
    vectors = [f"{column}_vec" for column in categories]
    ready = reuse(VectorAssembler(inputCols=[*numbers, *vectors], outputCol="_x").transform(rows).drop(*vectors))
    train = ready.where("split = 'train'")
    model = LogisticRegression(featuresCol="_x", labelCol=target, probabilityCol="_p", regParam=2.0 * penalty / max(train.count(), 1),
                               standardization=False, maxIter=1000, tol=1e-10).fit(train)

    spark, start = rows.sparkSession, len(numbers)
    places = spark.createDataFrame([(i, name) for i, name in enumerate(numbers)] + [(-1, "intercepto")], "place int, feature string")
    for column, levels in names:
        places = places.union(levels.select(F.col("cod") + start, F.concat(F.lit(f"{column}="), column)))
        start += max(levels.count(), 1)
    values = spark.createDataFrame([(-1, float(model.intercept)), *enumerate(map(float, model.coefficients.toArray()))], "place int, coeficiente double")
    scored = model.transform(ready).withColumn("probabilidad", vector_to_array("_p")[1])
    return scored, places.join(values, "place").select("feature", "coeficiente")


def claim_propensity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Claim probability of every motor policy. The coefficients with their names go to ``out_dir/coeficientes``."""
    out = out_dir or run_folder(spark, "claim_propensity")
    table = motor_feature_table(spark, data_dir, os.path.join(out, "tabla"))
    numbers = table.columns[table.columns.index("target_siniestro") + 1:]
    rows = table.fillna(0.0, numbers).join(unfilled_policies(spark, data_dir).select("id_poliza", "agente_id", "codigo_postal"), "id_poliza")
    scored, coefficients = fit_propensity(rows, numbers, ["agente_id", "codigo_postal"], "target_siniestro")
    write_parquet(coefficients, os.path.join(out, "coeficientes"))
    return scored.select("id_poliza", "split", "target_siniestro", "probabilidad")
