"""Stored models: what is loaded, how they score, and how the jobs' results compare with plain computations."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer

from pumpwatch.operators import knn
from pumpwatch.operators.features import with_model_inputs
from pumpwatch.plans import fitted as jobs
from pumpwatch.plans import models
from pumpwatch.schema import DP_FEATURES, SLOPE_COLUMNS, SLOPES
from pumpwatch.session import work_dir
from pumpwatch.sources import fitted
from tests.oracle import duckdb_result


def _rows(spark):
    rows = [(1, "A", 1.0, 10.0), (2, "A", None, 10.0), (3, "A", 3.0, None), (4, "B", None, 2.0)]
    return spark.createDataFrame(rows, "reading_id long, well string, x double, prediction double")


def _stored(spark, statement, features=("x",)):
    folder = work_dir(spark, "models")
    model = Pipeline(stages=[SQLTransformer(statement=statement)]).fit(_rows(spark))
    fitted.store_pipeline(model, folder, "any", list(features), ["y"], spark)
    return folder, fitted.load(spark, folder, "any")


def test_any_fitted_model_scores_by_name_with_gaps_filled(spark):
    folder, model = _stored(spark, "SELECT *, x * 2 AS y FROM __THIS__")
    got = {r["reading_id"]: (r["x"], r["prediction"], r["z"]) for r in fitted.score(_rows(spark), model, {"y": "z"}).collect()}
    assert got == {1: (1.0, 10.0, 2.0), 2: (None, 10.0, 4.0), 3: (3.0, None, 6.0), 4: (None, 2.0, 0.0)}
    with pytest.raises(KeyError, match="never"):
        fitted.load(spark, folder, "never")
    with pytest.raises(Exception, match="already exists"):
        fitted.store_pipeline(model.fitted, folder, "any", ["x"], ["y"], spark)


def test_a_failing_model_raises_or_gives_zeros(spark):
    _, model = _stored(spark, "SELECT *, CASE WHEN x > 2 THEN raise_error('made to fail') ELSE x END AS y FROM __THIS__")
    with pytest.raises(Exception, match="made to fail"):
        fitted.score(_rows(spark), model).collect()
    assert [r["y"] for r in fitted.score(_rows(spark), model, on_error="zero").collect()] == [0.0] * 4


def test_scaling_is_stored_and_used_on_both_sides(spark):
    folder = work_dir(spark, "models")
    examples = spark.createDataFrame([(1, 0.0, 5.0, 7.0, 1.0, 10.0), (2, 1000.0, 5.0, 8.0, 2.0, 20.0), (3, 500.0, 5.0, 9.0, 4.0, 50.0)], "example_id long, a double, same double, b double, t double, u double")
    fitted.store_neighbours(examples, folder, "joint", ["a", "same", "b"], ["t", "u"], k=1)
    rows = spark.createDataFrame([(1, "W", 100.0, 1e9, 8.9), (2, "W", 990.0, None, 8.1)], "reading_id long, well string, a double, same double, b double")
    got = {r["reading_id"]: (r["a"], r["prediction_0"], r["prediction_1"]) for r in fitted.score(rows, fitted.load(spark, folder, "joint")).collect()}
    assert got == {1: (100.0, 4.0, 50.0), 2: (990.0, 2.0, 20.0)}


def test_linear_regression_equals_least_squares(spark, odd_tables):
    examples = duckdb_result("SELECT * FROM dp_examples", odd_tables)
    inputs = np.column_stack([examples[DP_FEATURES].to_numpy(), np.ones(len(examples))])
    weights = np.linalg.lstsq(inputs, examples["discharge_pressure"].to_numpy(), rcond=None)[0]
    filled = ", ".join(f"coalesce({c}, avg({c}) OVER (PARTITION BY well), 0.0) AS {c}" for c in DP_FEATURES)
    rows = duckdb_result(f"SELECT reading_id, {filled} FROM ({jobs.CLEAN_READINGS_SQL})", odd_tables).set_index("reading_id")
    want = rows[DP_FEATURES].to_numpy() @ weights[:-1] + weights[-1]
    got = jobs.fitted_model_scoring(spark, odd_tables).toPandas().set_index("reading_id").loc[rows.index]
    assert np.allclose(got["predicted_discharge_pressure"], want, rtol=1e-6)


def test_failure_classes_beat_the_neighbour_rule(spark, small_tables):
    archive, examples = (spark.read.parquet(f"{small_tables}/{name}.parquet") for name in ("failure_archive", "failure_examples"))
    got = jobs.failure_model_training(spark, small_tables).toPandas()
    assert sorted(got["example_id"]) == sorted(r[0] for r in examples.select("example_id").collect())
    assert got["confidence"].between(0, 1, inclusive="right").all()
    by_rule = knn.predict(examples, archive, SLOPE_COLUMNS, "label", "p", classify=True, impute=False).where("p = label").count()
    assert (got["label"] == got["predicted_label"]).sum() >= by_rule


def test_absent_inputs_have_stand_ins(spark):
    rows = spark.createDataFrame([(1.0, 2.0)], "a double, estimate double")
    pick = lambda *args, **rest: with_model_inputs(rows, *args, **rest).select(*args[0]).first()
    assert tuple(pick(["a", "b", "c"], {"b": "estimate"})) == (1.0, 2.0, 0.0)
    assert tuple(pick(["x", "y"], levels={"x": "estimate", "y": "none"})) == (2.0, 0.0)
    with pytest.raises(ValueError, match="none of the model's inputs"):
        pick(["x", "y"])


def test_windows_without_slopes_are_classified_by_levels(spark, small_tables):
    levels = spark.createDataFrame([("W", *[0.01 * i for i in range(7)])], f"well string, {', '.join(f'{c} double' for c in SLOPES.values())}")
    slopes = levels.withColumnsRenamed({c: s for s, c in SLOPES.items()})
    codes = [models.classify(spark, small_tables, some).first()["model_code"] for some in (levels, slopes)]
    assert codes[0] == codes[1]
