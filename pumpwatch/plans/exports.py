"""Export jobs: status tables as CSV, dense window series and slope feature matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions.status import REASON_SHUT_IN, SHUT_IN
from pumpwatch.operators import rules, windows
from pumpwatch.plans.common import CLEAN_READINGS_SQL, readings, table
from pumpwatch.plans.status import RULE_WINDOW_STATUS_SQL, WINDOW_FEATURES_VARIES_SQL, rule_statuses
from pumpwatch.schema import SLOPE_SHORT_CODES, SLOPES
from pumpwatch.session import work_dir
from pumpwatch.sources.exports import read_status_csv, write_status_csv
from pumpwatch.sources.readings import read_declared, write_partitioned


def status_table_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statuses with advice and reason, exported as CSV per well and read back unchanged."""
    statuses = rules.with_advice(rule_statuses(spark, tables_dir), table(spark, tables_dir, "status_codes"))
    export = statuses.select(
        "well",
        F.col("window_start").alias("Window_Start_Time"),
        F.col("code").alias("Prediction"),
        F.col("status").alias("Status"),
        F.col("advice").alias("Recommendation"),
        F.when(F.col("code") == SHUT_IN, F.lit(REASON_SHUT_IN)).otherwise(F.lit("")).alias("Reason"),
    )
    target = work_dir(spark, "status_csv")
    write_status_csv(export, target)
    back = read_status_csv(spark, target)
    return back.select(
        "well",
        F.col("Window_Start_Time").alias("window_start"),
        F.col("Prediction").alias("prediction"),
        F.col("Status").alias("status"),
        F.col("Recommendation").alias("recommendation"),
        F.col("Reason").alias("reason"),
    )


def write_window_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 30-minute discharge pressure and virtual rate series, one table per well."""
    means = windows.window_means(readings(spark, tables_dir))
    series = means.select(
        "well",
        "window_start",
        F.col("mean_discharge_pressure").alias("discharge_pressure"),
        F.col("mean_rate").alias("virtual_rate"),
    )
    target = work_dir(spark, "window_series")
    write_partitioned(series, target, "well")
    return read_declared(spark, target, series.schema)


def write_slope_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-slope matrix per well, written with and without window times; returns the timed one."""
    slopes = windows.window_slopes(readings(spark, tables_dir))
    matrix = slopes.select("well", "window_start", *[F.col(s).alias(SLOPE_SHORT_CODES[s]) for s in SLOPES])
    target = work_dir(spark, "slope_features")
    write_partitioned(matrix, f"{target}/with_times", "well")
    write_partitioned(matrix.drop("window_start"), f"{target}/features_only", "well")
    return read_declared(spark, f"{target}/with_times", matrix.schema)


# --- DuckDB statements -----------------------------------------------------------

STATUS_TABLE_EXPORT_SQL = f"""
SELECT r.well, r.window_start, r.code AS prediction, r.status, s.advice AS recommendation,
    CASE WHEN r.code = 11 THEN 'Rule: Shut-in (Amps & Frequency ~ 0)' ELSE '' END AS reason
FROM ({RULE_WINDOW_STATUS_SQL}) r LEFT JOIN status_codes s ON s.code = r.code
"""

WRITE_WINDOW_SERIES_SQL = f"""
WITH s AS (
    SELECT well, time_bucket(INTERVAL '30 minutes', reading_time, TIMESTAMP '1970-01-01') AS window_start,
        avg(discharge_pressure) AS discharge_pressure, avg(rate) AS virtual_rate
    FROM ({CLEAN_READINGS_SQL}) GROUP BY ALL
), spine AS (
    SELECT well, unnest(generate_series(min(window_start), max(window_start), INTERVAL '30 minutes')) AS window_start
    FROM s GROUP BY well
)
SELECT spine.well, spine.window_start, s.discharge_pressure, s.virtual_rate FROM spine LEFT JOIN s USING (well, window_start)
"""

WRITE_SLOPE_FEATURES_SQL = f"""
SELECT well, window_start, {', '.join(f'{s} AS "{SLOPE_SHORT_CODES[s]}"' for s in SLOPES)}
FROM ({WINDOW_FEATURES_VARIES_SQL})
"""
