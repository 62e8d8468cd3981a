"""Jobs around fitted models: training, storing under a name, loading and scoring the fleet with them."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions.numeric import format_fixed
from pumpwatch.functions.time import format_timestamp
from pumpwatch.operators.windows import window_slopes
from pumpwatch.plans.common import CLEAN_READINGS_SQL, readings, readings_once, table
from pumpwatch.plans.models import ID, K, knn_sql, with_label
from pumpwatch.schema import DP_FEATURES, SLOPE_COLUMNS
from pumpwatch.session import staged, work_dir
from pumpwatch.sources import fitted
from pumpwatch.sources.readings import write_partitioned

JOINT_FEATURES = ["amps", "freq", "intake_pressure"]
JOINT_TARGETS = ["discharge_pressure", "rate"]


def fit_linear(examples: DataFrame, features: list[str], target: str) -> fitted.FittedModel:
    """Ordinary least squares with an intercept and no penalty."""
    regression = LinearRegression(featuresCol="features", labelCol=target, regParam=0.0, solver="normal")
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), regression]).fit(examples)


def fitted_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discharge pressure of every reading by a stored linear regression, beside the measured value."""
    folder = work_dir(spark, "models")
    model = fit_linear(table(spark, tables_dir, "dp_examples"), DP_FEATURES, "discharge_pressure")
    fitted.store_pipeline(model, folder, "linear_discharge_pressure", DP_FEATURES, ["prediction"], spark)
    stored = fitted.load(spark, folder, "linear_discharge_pressure")
    rows = readings_once(spark, tables_dir, *ID, *DP_FEATURES, "discharge_pressure")
    scored = fitted.score(rows, stored, {"prediction": "predicted_discharge_pressure"})
    return scored.select(*ID, "discharge_pressure", "predicted_discharge_pressure")


def joint_pressure_rate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discharge pressure and rate of every reading by one stored neighbour model with scaled features.

    Also writes the estimates as text tables, one folder per well.
    """
    folder = work_dir(spark, "models")
    fitted.store_neighbours(table(spark, tables_dir, "rate_examples"), folder, "pressure_and_rate", JOINT_FEATURES, JOINT_TARGETS, K)
    rows = readings_once(spark, tables_dir, *ID, *JOINT_FEATURES)
    scored = fitted.score(rows, fitted.load(spark, folder, "pressure_and_rate"))
    estimates = scored.select(*ID, *[F.round(c, 4).alias(c) for c in ("prediction_0", "prediction_1")])
    target = work_dir(spark, "joint_predictions")
    estimates.write.parquet(f"{target}/estimates")
    estimates = spark.read.parquet(f"{target}/estimates")
    text = estimates.select("well", format_timestamp(F.col("reading_time")).alias("timestamp"), *[format_fixed(F.col(c), 4).alias(c) for c in ("prediction_0", "prediction_1")])
    write_partitioned(text, f"{target}/text", "well", csv={"header": True})
    return estimates


def fit_failure_classes(archive: DataFrame) -> fitted.FittedModel:
    """Gaussian naive Bayes over the seven slopes: a mean and a spread per class and slope."""
    stages = [
        StringIndexer(inputCol="label", outputCol="class", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=SLOPE_COLUMNS, outputCol="slopes"),
        StandardScaler(inputCol="slopes", outputCol="scaled", withMean=True),
        NaiveBayes(modelType="gaussian", featuresCol="scaled", labelCol="class", predictionCol="predicted_class"),
    ]
    model = Pipeline(stages=stages).fit(archive)
    # Scoring needs no label, so the step that numbers labels gives way to one that turns numbers back.
    names = IndexToString(inputCol="predicted_class", outputCol="predicted_label", labels=model.stages[0].labels)
    return Pipeline(stages=[*model.stages[1:], names]).fit(archive)


def failure_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and confidence that a model learned from the archive gives the labelled examples kept apart.

    The model is stored and loaded by name. It also scores every window of the fleet;
    codes and statuses are written beside it.
    """
    folder = work_dir(spark, "models")
    outputs = ["predicted_label", "probability"]
    fitted.store_pipeline(fit_failure_classes(table(spark, tables_dir, "failure_archive")), folder, "failure_classes", SLOPE_COLUMNS, outputs, spark)
    stored = fitted.load(spark, folder, "failure_classes")
    label = F.col("predicted_label").cast("int")
    windows = fitted.score(staged(window_slopes(readings(spark, tables_dir)), "window-slopes"), stored).withColumn("model_code", label)
    statuses = with_label(windows, table(spark, tables_dir, "status_codes"), "model_code", "model_status")
    write_partitioned(statuses.select("well", "window_start", "model_code", "model_status"), f"{folder}/window_classes", "well")
    tested = stored.applied(table(spark, tables_dir, "failure_examples"))
    confidence = F.array_max(vector_to_array("probability"))
    return tested.select("example_id", "label", label.alias("predicted_label"), confidence.alias("confidence"))


# --- DuckDB statements -----------------------------------------------------------


def _scaled_sql(value: str, column: str) -> str:
    low, high = (f"(SELECT {f}({column}) FROM rate_examples)" for f in ("min", "max"))
    return f"CASE WHEN {high} > {low} THEN ({value} - {low}) / ({high} - {low}) ELSE 0.0 END"


_FILLED = ", ".join(f"{_scaled_sql(f'coalesce({c}, avg({c}) OVER (PARTITION BY well), 0.0)', c)} AS {c}" for c in JOINT_FEATURES)
_JOINT_EXAMPLES = f"SELECT example_id, discharge_pressure, rate, {', '.join(f'{_scaled_sql(c, c)} AS {c}' for c in JOINT_FEATURES)} FROM rate_examples"
_JOINT_NEIGHBOURS = knn_sql(f"SELECT reading_id, {_FILLED} FROM ({CLEAN_READINGS_SQL})", "reading_id", f"({_JOINT_EXAMPLES})", JOINT_FEATURES, "discharge_pressure")

JOINT_PRESSURE_RATE_MODEL_SQL = f"""
WITH nn AS ({_JOINT_NEIGHBOURS}),
p AS (SELECT _key AS reading_id, avg(_target) AS p0, avg(rate) AS p1 FROM nn JOIN rate_examples USING (example_id) GROUP BY _key)
SELECT r.reading_id, r.well, r.reading_time, round(p0, 4) AS prediction_0, round(p1, 4) AS prediction_1
FROM ({CLEAN_READINGS_SQL}) r JOIN p USING (reading_id)
"""
