import datetime as dt

from pumpwatch.operators import rules, windows
from pumpwatch.sources.readings import analysis_readings
from tests.helpers import at, readings_df

ZEROS = {"intake_pressure": 0.0, "discharge_pressure": 0.0, "intake_temp": 0.0, "motor_temp": 0.0, "vibration": 0.0, "rate": 0.0}
IDLE_CONSTANT = {"amps": 0.0, "freq": 0.0, "intake_pressure": 300.0, "discharge_pressure": 1000.0, "intake_temp": 150.0, "motor_temp": 180.0, "vibration": 0.5}


def flags(spark, rows):
    feats = windows.window_features(analysis_readings(readings_df(spark, rows)))
    return feats.select(
        rules.shut_in_app().alias("app"),
        rules.shut_in_variation().alias("notebook"),
        rules.electrical_fault().alias("electrical"),
    ).first()


def test_null_current_counts_as_zero_only_in_the_app(spark):
    row = flags(spark, [{"reading_time": at(0), **ZEROS}, {"reading_time": at(60), **ZEROS}])
    assert row["app"] is True
    assert row["notebook"] is False


def test_idle_with_only_intake_pressure_varying(spark):
    a = {**IDLE_CONSTANT, "rate": 0.0}
    row = flags(spark, [{"reading_time": at(0), **a}, {"reading_time": at(60), **a, "intake_pressure": 301.0}])
    assert row["app"] is False
    assert row["notebook"] is True
    assert row["electrical"] is False


def test_idle_constant_with_zero_rate_is_electrical(spark):
    a = {**IDLE_CONSTANT, "rate": 0.0}
    row = flags(spark, [{"reading_time": at(0), **a}, {"reading_time": at(60), **a}])
    assert row["app"] is False
    assert row["notebook"] is False
    assert row["electrical"] is True


def test_drifting_idle_well_is_shut_in_for_the_app(spark):
    a = {**IDLE_CONSTANT, "rate": 0.0}
    row = flags(spark, [{"reading_time": at(0), **a}, {"reading_time": at(60), **a, "motor_temp": 170.0}])
    assert row["app"] is True


def test_rule_order_watercut_first(spark):
    feats = windows.window_features(analysis_readings(readings_df(spark, [{"reading_time": at(0), "amps": 0.0, "freq": 0.0, **ZEROS}])))
    wc = spark.createDataFrame([("W-1", dt.date(2024, 1, 1), 99.9995)], "well string, prod_date date, watercut double")
    status = rules.rule_status(rules.with_watercut(feats, wc)).first()
    assert (status["code"], status["status"]) == (12, "100% Watercut")
    none = spark.createDataFrame([], "well string, prod_date date, watercut double")
    status = rules.rule_status(rules.with_watercut(feats, none)).first()
    assert (status["code"], status["status"]) == (11, "Shut-in")


def test_app_status_reduces_classes(spark):
    # A small status vocabulary made up for the test.
    vocab = spark.createDataFrame(
        [(0, "Running", " ", 0), (1, "Low PI", "low", 0), (2, "Pump Wear", "wear", 0), (11, "Shut-in", "shut", 2)],
        "code int, label string, advice string, severity int",
    )
    feats = windows.window_features(
        analysis_readings(readings_df(spark, [{"reading_time": at(0), "amps": 40.0, "freq": 50.0, **IDLE_CONSTANT, "amps": 40.0, "freq": 50.0}]))
    )
    from pyspark.sql import functions as F

    for model_code, code, status, advice, reason in [
        (2, 0, "Running", " ", ""),
        (1, 1, "Low PI", "low", "Model: Low PI"),
    ]:
        row = rules.app_status(feats.withColumn("model_code", F.lit(model_code)), vocab).first()
        assert (row["code"], row["status"], row["recommendation"], row["reason"]) == (code, status, advice, reason)
