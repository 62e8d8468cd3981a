"""Daily operations summary per well: sensor activity beside the day's production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pumpwatch.operators import rules, windows
from pumpwatch.plans.common import CLEAN_READINGS_SQL, readings, table
from pumpwatch.plans.ingest import INGEST_PRODUCTION_SQL
from pumpwatch.plans.status import WINDOW_FEATURES_VARIES_SQL, _APP_SHUT_IN
from pumpwatch.sources.production import merge_daily


def well_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well and day with readings or a production line: sensor windows, pump hours and production.

    Columns: well, day; n_windows (non-empty 30-minute windows); running_hours
    (0.5 per window whose mean current or frequency is not zero, nulls as
    zero); shut_in_hours (0.5 per window the app's shut-in rule marks);
    mean_rate and mean_intake_pressure over the day's readings; oil, water and
    watercut from the day's first production line.
    """
    rows = readings(spark, tables_dir)
    feats = windows.window_features(rows).select(
        "well",
        F.to_date("window_start").alias("day"),
        (~rules.idle(True)).alias("_running"),
        rules.shut_in_app().alias("_shut"),
    )
    sensor_windows = feats.groupBy("well", "day").agg(
        F.count(F.lit(1)).alias("n_windows"),
        (F.count(F.when(F.col("_running"), 1)) * 0.5).alias("running_hours"),
        (F.count(F.when(F.col("_shut"), 1)) * 0.5).alias("shut_in_hours"),
    )
    sensor_means = rows.groupBy("well", F.to_date("reading_time").alias("day")).agg(
        F.avg("rate").alias("mean_rate"), F.avg("intake_pressure").alias("mean_intake_pressure")
    )
    daily = merge_daily(None, table(spark, tables_dir, "production")).select(
        "well", F.col("prod_date").alias("day"), "oil", "water", "watercut"
    )
    sensor = sensor_windows.join(sensor_means, ["well", "day"])
    both = sensor.join(daily, ["well", "day"], "full_outer")
    return both.select(
        "well",
        "day",
        F.coalesce("n_windows", F.lit(0)).cast("long").alias("n_windows"),
        F.coalesce("running_hours", F.lit(0.0)).alias("running_hours"),
        F.coalesce("shut_in_hours", F.lit(0.0)).alias("shut_in_hours"),
        "mean_rate",
        "mean_intake_pressure",
        "oil",
        "water",
        "watercut",
    )


def pump_run_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of back-to-back 30-minute windows in which the pump runs, per well.

    A window runs when its mean current or frequency is not zero (nulls as
    zero); a run continues while each running window starts exactly where the
    previous one ends. Columns: well, run_start, run_end, n_windows,
    n_readings and mean_rate (over the run's readings with a rate). The
    windows of a well are few (48 a day), so ordering them per well is cheap.
    """
    rows = readings(spark, tables_dir)
    binned = rows.withColumn("window_start", F.window("reading_time", "30 minutes").start)
    per_window = binned.groupBy("well", "window_start").agg(
        F.avg("amps").alias("mean_amps"),
        F.avg("freq").alias("mean_freq"),
        F.count(F.lit(1)).alias("n_readings"),
        F.sum("rate").alias("_rate_sum"),
        F.count("rate").alias("_rate_n"),
    )
    running = per_window.where(~rules.idle(True))
    order = Window.partitionBy("well").orderBy("window_start")
    previous_end = F.lag("window_start").over(order) + F.expr("INTERVAL 30 MINUTES")
    starts = F.coalesce(previous_end != F.col("window_start"), F.lit(True)).cast("int")
    numbered = running.withColumn("_new", starts).withColumn(
        "_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = numbered.groupBy("well", "_run").agg(
        F.min("window_start").alias("run_start"),
        (F.max("window_start") + F.expr("INTERVAL 30 MINUTES")).alias("run_end"),
        F.count(F.lit(1)).alias("n_windows"),
        F.sum("n_readings").alias("n_readings"),
        F.try_divide(F.sum("_rate_sum"), F.sum("_rate_n")).alias("mean_rate"),
    )
    return runs.select("well", "run_start", "run_end", "n_windows", "n_readings", "mean_rate")


# --- DuckDB statements -----------------------------------------------------------

_RUNNING = "NOT (abs(coalesce(mean_amps, 0.0)) <= 1e-8 AND abs(coalesce(mean_freq, 0.0)) <= 1e-8)"

WELL_DAILY_SUMMARY_SQL = f"""
WITH w AS (
    SELECT well, window_start::DATE AS day, count(*) AS n_windows,
        0.5 * count(*) FILTER (WHERE {_RUNNING}) AS running_hours,
        0.5 * count(*) FILTER (WHERE {_APP_SHUT_IN}) AS shut_in_hours
    FROM ({WINDOW_FEATURES_VARIES_SQL}) GROUP BY ALL
), m AS (
    SELECT well, reading_time::DATE AS day, avg(rate) AS mean_rate, avg(intake_pressure) AS mean_intake_pressure
    FROM ({CLEAN_READINGS_SQL}) GROUP BY ALL
), p AS (
    SELECT well, prod_date AS day, oil, water, watercut FROM ({INGEST_PRODUCTION_SQL})
    QUALIFY row_number() OVER (PARTITION BY well, prod_date ORDER BY entry_id) = 1
), s AS (SELECT * FROM w JOIN m USING (well, day))
SELECT coalesce(s.well, p.well) AS well, coalesce(s.day, p.day) AS day,
    coalesce(s.n_windows, 0) AS n_windows, coalesce(s.running_hours, 0.0) AS running_hours,
    coalesce(s.shut_in_hours, 0.0) AS shut_in_hours, s.mean_rate, s.mean_intake_pressure,
    p.oil, p.water, p.watercut
FROM s FULL OUTER JOIN p ON s.well = p.well AND s.day = p.day
"""

PUMP_RUN_EPISODES_SQL = f"""
WITH w AS (
    SELECT well, time_bucket(INTERVAL '30 minutes', reading_time, TIMESTAMP '1970-01-01') AS window_start,
        avg(amps) AS mean_amps, avg(freq) AS mean_freq, count(*) AS n_readings,
        sum(rate) AS rate_sum, count(rate) AS rate_n
    FROM ({CLEAN_READINGS_SQL}) GROUP BY ALL
), r AS (SELECT * FROM w WHERE {_RUNNING}),
f AS (
    SELECT *, CASE WHEN lag(window_start) OVER (PARTITION BY well ORDER BY window_start) + INTERVAL 30 MINUTE = window_start
                   THEN 0 ELSE 1 END AS new
    FROM r
), g AS (SELECT *, sum(new) OVER (PARTITION BY well ORDER BY window_start) AS run FROM f)
SELECT well, min(window_start) AS run_start, max(window_start) + INTERVAL 30 MINUTE AS run_end,
    count(*) AS n_windows, sum(n_readings) AS n_readings, sum(rate_sum) / sum(rate_n) AS mean_rate
FROM g GROUP BY well, run
"""
