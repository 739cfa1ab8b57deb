"""A saved model of yearly medical cost that scores records it has not seen.

``MedicalCost`` learns medians, ranges, categories and ridge coefficients from records with a known
cost. What it learned is one parameter of ``MedicalCostModel``, so Spark's own writer saves the model
and its reader restores it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.operators.ranking import quantile_params
from actuaria.plans.features import fit_ridge, is_test, levels_of
from actuaria.plans.outlier_jobs import medical_records
from actuaria.session import reuse, run_folder

BASIC = {"edad": "edad", "imc": "imc", "hijos": "hijos"}
SCALED = {"imc2": "imc * imc", "hijos_max3": "least(hijos, 3)", "imc_fumador": "imc * int(fumador = 'yes')",
          "edad_imc": "edad * imc", "edad_fumador": "edad * int(fumador = 'yes')"}
FLAGS = {"obeso": "imc >= 30", "mayor_50": "edad >= 50", "alto_riesgo": "imc >= 30 and fumador = 'yes'"}


def feature_columns(fitted: dict) -> dict[str, Column]:
    """Every feature by name, from what was learned. ``imc`` must be filled."""
    numbers = {**BASIC, **(SCALED if fitted["extended"] else {})}
    flags = {"sexo_male": "sexo = 'male'", "fumador_yes": "fumador = 'yes'", **(FLAGS if fitted["extended"] else {})}
    flags = {**{name: F.expr(condition) for name, condition in flags.items()},
             **{f"region_{level}": F.col("region") == level for level in fitted["regions"][1:]}}
    return {**{f"{name}_rs": (F.expr(numbers[name]) - F.lit(middle)) / F.lit(spread) for name, (middle, spread) in fitted["scales"].items()},
            **{name: F.coalesce(condition, F.lit(False)).cast("int") for name, condition in flags.items()}}


class MedicalCostModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``gasto_estimado``. A missing BMI takes the training median; an unknown region counts as none."""

    fitted = Param(Params._dummy(), "fitted", "fill value, scales, regions, coefficients and intercept")

    def _transform(self, records: DataFrame) -> DataFrame:
        fitted = self.getOrDefault(self.fitted)
        columns = feature_columns(fitted)
        filled = records.withColumns({"_own_imc": F.col("imc"), "imc": F.coalesce("imc", F.lit(fitted["imc"]))})
        log_cost = reduce(Column.__add__, [columns[name] * coefficient for name, coefficient in fitted["coefficients"].items()], F.lit(fitted["intercept"]))
        return filled.withColumn("gasto_estimado", F.exp(log_cost)).withColumn("imc", F.col("_own_imc")).drop("_own_imc")


class MedicalCost(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Ridge regression of the log of ``gasto``; ``extended`` adds thresholds, squares and products."""

    extended = Param(Params._dummy(), "extended", "whether derived features take part", TypeConverters.toBoolean)
    alpha = Param(Params._dummy(), "alpha", "penalty on squared coefficients", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, extended: bool = False, alpha: float = 1.0):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(extended=False, alpha=1.0)

    def _fit(self, records: DataFrame) -> MedicalCostModel:
        quartiles = lambda rows, name: quantile_params(rows, name, {"q1": 0.25, "middle": 0.5, "q3": 0.75}, [], ["id_expediente"])[0].first()
        fitted = {"extended": self.getOrDefault(self.extended), "imc": quartiles(records, "imc")["middle"], "regions": levels_of(records, "region")}
        filled = records.withColumn("imc", F.coalesce("imc", F.lit(fitted["imc"])))
        numbers = {**BASIC, **(SCALED if fitted["extended"] else {})}
        measured = reuse(filled.select("*", *[F.expr(c).cast("double").alias(f"_{name}") for name, c in numbers.items()]))
        found = {name: quartiles(measured, f"_{name}") for name in numbers}
        fitted["scales"] = {name: [float(q["middle"]), float(q["q3"] - q["q1"]) or 1.0] for name, q in found.items()}
        columns = feature_columns(fitted)
        rows = measured.select(F.ln("gasto").alias("_y"), *[c.alias(name) for name, c in columns.items()])
        coefficients, intercept = fit_ridge(rows, list(columns), "_y", self.getOrDefault(self.alpha))
        fitted |= {"coefficients": dict(zip(columns, map(float, coefficients))), "intercept": intercept}
        return MedicalCostModel()._set(fitted=fitted)


def cost_model_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a basic and an extended model, save both, and estimate the cost of the held-out records with the loaded ones."""
    out = out_dir or run_folder(spark, "cost_model_scoring")
    records = reuse(medical_records(spark, data_dir))
    for name, extended in (("basico", False), ("ampliado", True)):
        MedicalCost(extended=extended).fit(records.where(~is_test())).write().overwrite().save(os.path.join(out, name))
    scored = records.where(is_test()).drop("gasto")
    for name in ("basico", "ampliado"):
        scored = MedicalCostModel.load(os.path.join(out, name)).transform(scored).withColumnRenamed("gasto_estimado", f"gasto_{name}")
    return scored.select("id_expediente", "gasto_basico", "gasto_ampliado")
