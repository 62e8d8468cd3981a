"""Fitted models stored under a name, and their use on tables of readings or windows.

Two kinds are kept: any fitted Spark ML model, and nearest-neighbour models, whose
examples are stored with the scaling learned from them. ``load`` returns either by name.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import Model as FittedModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.operators import knn
from pumpwatch.operators.features import with_model_inputs
from pumpwatch.session import staged


@dataclass(frozen=True)
class Pipeline:
    """A fitted Spark ML model that reads ``features`` by name and writes the columns ``outputs``."""

    fitted: FittedModel
    features: list[str]
    outputs: list[str]

    def applied(self, rows: DataFrame) -> DataFrame:
        return self.fitted.transform(rows)


@dataclass(frozen=True)
class Neighbours:
    """Examples with scaled features, and the lowest and highest value that each feature was scaled by."""

    examples: DataFrame
    features: list[str]
    targets: list[str]
    k: int
    low: list[float]
    high: list[float]

    @property
    def outputs(self) -> list[str]:
        return [f"prediction_{i}" for i in range(len(self.targets))]

    def applied(self, rows: DataFrame) -> DataFrame:
        model = knn.Model(self.examples, self.features, tuple(self.targets), "_estimates", self.k)
        scored = knn.predict_all(rows.withColumns(scaled(self.features, self.low, self.high)), [model], impute=False)
        return scored.withColumns({name: F.col("_estimates")[i] for i, name in enumerate(self.outputs)})


def scaled(features: list[str], low: list[float], high: list[float]) -> dict[str, Column]:
    """Each feature as its place between the lowest and highest value, or 0.0 if these are equal."""
    return {c: (F.col(c) - a) / (b - a) if b > a else F.lit(0.0) for c, a, b in zip(features, low, high)}


def _store_description(spark: SparkSession, folder: str, name: str, about: dict) -> None:
    # Written last: a model whose storing was cut off can't be loaded.
    spark.createDataFrame([(json.dumps(about),)], "about string").coalesce(1).write.text(f"{folder}/{name}/about")


def store_pipeline(fitted: FittedModel, folder: str, name: str, features: list[str], outputs: list[str], spark: SparkSession) -> None:
    """Store any fitted Spark ML model; a name that is taken is an error."""
    fitted.write().save(f"{folder}/{name}/model")
    _store_description(spark, folder, name, {"kind": "pipeline", "features": features, "outputs": outputs})


def store_neighbours(examples: DataFrame, folder: str, name: str, features: list[str], targets: list[str], k: int = 5) -> None:
    """Store a nearest-neighbour model of one or more targets, its features scaled to 0 to 1 over the examples."""
    spark = examples.sparkSession
    ends = examples.agg(*[F.min(c) for c in features], *[F.max(c) for c in features]).first()
    low, high = list(ends[: len(features)]), list(ends[len(features) :])
    if None in low:
        raise ValueError(f"no examples of {features} to learn {name!r} from")
    examples.withColumns(scaled(features, low, high)).select("example_id", *features, *targets).write.parquet(f"{folder}/{name}/examples")
    about = {"kind": "neighbours", "features": features, "targets": targets, "k": k, "low": low, "high": high}
    _store_description(spark, folder, name, about)


def load(spark: SparkSession, folder: str, name: str) -> Pipeline | Neighbours:
    """The model stored under ``name``; raises ``KeyError`` if there is none."""
    try:
        about = json.loads(spark.read.text(f"{folder}/{name}/about").first()[0])
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        raise KeyError(f"no model {name!r} in {folder}") from missing
    if about.pop("kind") == "neighbours":
        return Neighbours(spark.read.parquet(f"{folder}/{name}/examples"), **about)
    return Pipeline(DefaultParamsReader.loadParamsInstance(f"{folder}/{name}/model", spark), **about)


def score(
    rows: DataFrame, model: Pipeline | Neighbours, outputs: dict[str, str] | None = None, on_error: str = "raise", stand_ins: dict[str, str] | None = None
) -> DataFrame:
    """``rows`` with the model's estimates; ``outputs`` renames them and picks those wanted.

    Features are taken by name. A null one counts as the mean of the row's well, or 0.0 if
    the well has none, and one that ``rows`` lacks is read from its stand-in or 0.0 (see
    :func:`pumpwatch.operators.features.with_model_inputs`). The columns of ``rows`` stay as they are. A model that fails raises.
    ``on_error="zero"`` runs it at once instead and gives 0.0 everywhere if it fails.
    """
    wanted = outputs or {c: c for c in model.outputs}
    inputs = with_model_inputs(rows.withColumn("_row", F.struct("*")), model.features, stand_ins)
    own = inputs.select("_row", "well", *[F.col(c).cast("double").alias(c) for c in model.features])

    def estimated() -> DataFrame:
        found = model.applied(knn.impute_by_well(own, model.features))
        return found.select("_row.*", *[F.col(c).alias(name) for c, name in wanted.items()])

    if on_error != "zero":
        return estimated()
    try:
        return staged(estimated(), "scored")
    except Exception:  # whatever the model raises, the caller asked for zeros
        return rows.withColumns({name: F.lit(0.0) for name in wanted.values()})
