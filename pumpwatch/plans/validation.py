"""Rate validation jobs: measured well-test rates against sensor virtual rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.operators import windows
from pumpwatch.plans.common import CLEAN_READINGS_SQL, readings, readings_once, table
from pumpwatch.session import staged


def measured_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    tests = table(spark, tables_dir, "rate_tests")
    return tests.where(F.col("measured_rate").isNotNull() & ~F.isnan("measured_rate")).dropDuplicates(["test_id"])


def rate_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each measured test rate beside the daily mean virtual rate of its well and day."""
    daily = windows.daily_mean(readings(spark, tables_dir), "rate").where(F.col("mean_rate").isNotNull())
    tests = measured_tests(spark, tables_dir).withColumn("day", F.to_date("test_time"))
    return tests.join(daily, ["well", "day"]).select(
        "test_id", "well", "test_time", "day", "measured_rate", F.col("mean_rate").alias("daily_mean_rate")
    )


def rate_overlay_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured test rates and sensor virtual rates as one tagged series per well."""
    virtual = readings(spark, tables_dir).where(F.col("rate").isNotNull()).select(
        "well", F.lit("virtual").alias("series"), F.col("reading_id").alias("source_id"),
        F.col("reading_time").alias("ts"), F.col("rate").alias("value"),
    )
    measured = measured_tests(spark, tables_dir).select(
        "well", F.lit("measured").alias("series"), F.col("test_id").alias("source_id"),
        F.col("test_time").alias("ts"), F.col("measured_rate").alias("value"),
    )
    return virtual.unionByName(measured)


def factors_of_tests(tests: DataFrame, readings: DataFrame) -> DataFrame:
    """(well, test_end, test_time, test_id, factor): measured over mean virtual rate during each test.

    Tests without a virtual rate in their span, or with a mean of 0, have no factor and drop out.
    """
    span = F.make_dt_interval(secs=(F.col("test_hours") * 3600).cast("decimal(18, 6)"))
    timed = tests.withColumn("test_end", F.col("test_time") + span)
    days = F.explode(F.sequence(F.to_date("test_time"), F.to_date("test_end")))
    rates = readings.where(F.col("rate").isNotNull()).select("well", F.to_date("reading_time").alias("_day"), "reading_time", "rate")
    during = timed.withColumn("_day", days).join(rates, ["well", "_day"]).where((F.col("reading_time") >= F.col("test_time")) & (F.col("reading_time") < F.col("test_end")))
    means = during.groupBy("well", "test_end", "test_time", "test_id", "measured_rate").agg(F.avg("rate").alias("_mean"))
    return means.where(F.col("_mean") != 0).select("well", "test_end", "test_time", "test_id", (F.col("measured_rate") / F.col("_mean")).alias("factor"))


def calibrated_virtual_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every virtual rate times the factor of the well's latest test that had ended by then.

    Rates before a well's first usable test have no factor. A well's tests, some dozens a
    year, travel with its readings as one array.
    """
    rows = readings_once(spark, tables_dir, "reading_id", "well", "reading_time", "rate").where(F.col("rate").isNotNull())
    factors = staged(factors_of_tests(measured_tests(spark, tables_dir), rows), "test-factors")
    of_well = factors.groupBy("well").agg(F.collect_list(F.struct("test_end", "test_time", "test_id", "factor")).alias("tests"))
    latest = F.array_max(F.filter("tests", lambda t: t["test_end"] <= F.col("reading_time")))
    applied = rows.join(of_well, "well", "left").withColumn("test", latest)
    return applied.select(
        "reading_id", "well", "reading_time", "rate", "test.test_id", "test.factor", (F.col("rate") * F.col("test.factor")).alias("calibrated_rate")
    )


# --- DuckDB statements -----------------------------------------------------------

_TESTS = "SELECT DISTINCT ON (test_id) * FROM rate_tests WHERE measured_rate IS NOT NULL AND NOT isnan(measured_rate)"

RATE_VALIDATION_SQL = f"""
WITH d AS (
    SELECT well, reading_time::DATE AS day, avg(rate) AS daily_mean_rate FROM ({CLEAN_READINGS_SQL}) GROUP BY ALL
)
SELECT t.test_id, t.well, t.test_time, t.test_time::DATE AS day, t.measured_rate, d.daily_mean_rate
FROM ({_TESTS}) t JOIN d ON d.well = t.well AND d.day = t.test_time::DATE
WHERE d.daily_mean_rate IS NOT NULL
"""

RATE_OVERLAY_SERIES_SQL = f"""
SELECT well, 'virtual' AS series, reading_id AS source_id, reading_time AS ts, rate AS value
FROM ({CLEAN_READINGS_SQL}) WHERE rate IS NOT NULL
UNION ALL
SELECT well, 'measured', test_id, test_time, measured_rate FROM ({_TESTS})
"""

CALIBRATED_VIRTUAL_RATE_SQL = f"""
WITH r AS (SELECT * FROM ({CLEAN_READINGS_SQL}) WHERE rate IS NOT NULL),
t AS (SELECT *, test_time + to_microseconds(round(test_hours * 3600000000)::BIGINT) AS test_end FROM ({_TESTS})),
f AS (
    SELECT t.well, test_end, test_time, test_id, any_value(measured_rate) / avg(rate) AS factor
    FROM t JOIN r ON r.well = t.well AND reading_time >= test_time AND reading_time < test_end
    GROUP BY ALL HAVING avg(rate) <> 0
)
SELECT r.reading_id, r.well, r.reading_time, r.rate, f.test_id, f.factor, r.rate * f.factor AS calibrated_rate
FROM r LEFT JOIN f ON f.well = r.well AND f.test_end <= r.reading_time
QUALIFY row_number() OVER (PARTITION BY r.reading_id ORDER BY f.test_end DESC NULLS LAST, f.test_time DESC, f.test_id DESC) = 1
"""
