"""Status rule jobs: shut-in, electrical and water-cut rules, rule statuses and shut-in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.operators import rollup, rules, stats, windows
from pumpwatch.plans.common import (
    CLEAN_READINGS_SQL,
    DAY_WATERCUT_SQL,
    bucket_sql,
    readings,
    seconds_sql,
    slope_sql,
    table,
)
from pumpwatch.schema import CHANNELS, SLOPE_COLUMNS, SLOPES, VARIATION_CHANNELS
from pumpwatch.session import staged
from pumpwatch.sources.production import day_watercut


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window features with the variation flag, one row per non-empty window."""
    return windows.window_features(readings(spark, tables_dir))


def features_with_watercut(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.with_watercut(features(spark, tables_dir), day_watercut(table(spark, tables_dir, "production")))


def rule_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-only status of every non-empty window (the stand-in status of the reports)."""
    return rules.rule_status(features_with_watercut(spark, tables_dir))


def app_rule_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shut-in by the app's rule, Running otherwise."""
    feats = features(spark, tables_dir)
    label = F.when(rules.shut_in_app(), F.lit(rollup.SHUT_IN_LABEL)).otherwise(F.lit(rollup.RUNNING_LABEL))
    return feats.select("well", "window_start", label.alias("status"))


def impute_window_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null window slopes take the well's mean slope, 0.0 when the well has none."""
    slopes = staged(windows.window_slopes(readings(spark, tables_dir)), "window-slopes")
    return stats.fill_with_well_mean(slopes, SLOPE_COLUMNS, default=0.0).select("well", "window_start", *SLOPE_COLUMNS)


def shutin_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app's shut-in rule per window (nulls count as zero)."""
    return features(spark, tables_dir).select("well", "window_start", rules.shut_in_app().alias("shut_in"))


def shutin_variation_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook's shut-in rule per window (idle and dead or varying)."""
    return features(spark, tables_dir).select("well", "window_start", rules.shut_in_variation().alias("shut_in"))


def electrical_fault_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle windows with zero rate and constant readings."""
    return features(spark, tables_dir).select("well", "window_start", rules.electrical_fault().alias("electrical_fault"))


def watercut_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-empty window's water cut of its day, from the day's first production line."""
    return features_with_watercut(spark, tables_dir).select("well", "window_start", "watercut")


def watercut_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows on days with a 100 % water cut."""
    return features_with_watercut(spark, tables_dir).select(
        "well", "window_start", rules.full_watercut(F.col("watercut")).alias("full_watercut")
    )


def restrict_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status code mapped to the app's three statuses, with advice and reason."""
    return rules.restricted_vocabulary(table(spark, tables_dir, "status_codes"))


def rule_window_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each non-empty window from the engineering rules alone."""
    return rule_statuses(spark, tables_dir)


def shut_in_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3-hour blocks whose dominant status under the app's shut-in rule is Shut-in."""
    dominant = rollup.dominant_status(app_rule_statuses(spark, tables_dir))
    shut = dominant.where(F.col("dominant_status") == rollup.SHUT_IN_LABEL)
    return shut.select(
        "well",
        "block_start",
        "block_end",
        "n_windows",
        F.col("non_running_count").alias("n_shut_in"),
    )


def shut_in_hours_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per well and day in windows that the app's shut-in rule marks."""
    marked = features(spark, tables_dir).select("well", F.to_date("window_start").alias("day"), rules.shut_in_app().alias("s"))
    return marked.groupBy("well", "day").agg(
        F.count(F.lit(1)).alias("n_windows"),
        (F.count(F.when(F.col("s"), 1)) * 0.5).alias("shut_in_hours"),
    )


def field_daily_shut_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field and day: registered wells reporting, wells shut in at some time, shut-in hours."""
    register = table(spark, tables_dir, "wells").select("well", "field")
    marked = features(spark, tables_dir).select(
        "well", F.to_date("window_start").alias("day"), rules.shut_in_app().alias("s")
    )
    per_well = marked.groupBy("well", "day").agg(F.count(F.when(F.col("s"), 1)).alias("n_shut"))
    return (
        per_well.join(register, "well")
        .groupBy("field", "day")
        .agg(
            F.count(F.lit(1)).alias("n_wells"),
            F.count(F.when(F.col("n_shut") > 0, 1)).alias("n_wells_shut_in"),
            (F.sum("n_shut") * 0.5).alias("shut_in_hours"),
        )
    )


# --- DuckDB statements -----------------------------------------------------------

_MEANS = ", ".join(f"avg({c}) AS mean_{c}" for c in CHANNELS)
_SLOPES = ", ".join(f"{slope_sql(c, 'x')} AS {name}" for name, c in SLOPES.items())
_VARIES = " OR ".join(f"coalesce(count(DISTINCT {c}) >= 2, false)" for c in VARIATION_CHANNELS)

def window_features_sql(readings_sql: str) -> str:
    """Window features with the variation flag over the readings of ``readings_sql``."""
    return f"""
SELECT well, window_start, count(*) AS n_readings, {_MEANS}, {_SLOPES}, ({_VARIES}) AS varies
FROM (
    SELECT *, {seconds_sql('window_start', 'reading_time')} AS x FROM (
        SELECT *, {bucket_sql('30 minutes')} AS window_start FROM ({readings_sql})
    )
)
GROUP BY well, window_start
"""


# Window features with the variation flag.
WINDOW_FEATURES_VARIES_SQL = window_features_sql(CLEAN_READINGS_SQL)

_FIVE = ["discharge_pressure", "intake_temp", "motor_temp", "vibration", "rate"]
_FIVE_SLOPES = ["slope_dp", "slope_it", "slope_mt", "slope_v", "slope_r"]


def _z_null_zero(x: str) -> str:
    return f"(abs(coalesce({x}, 0.0)) <= 1e-8)"


def _z_strict(x: str) -> str:
    return f"coalesce(abs({x}) <= 1e-8, false)"


_APP_SHUT_IN = (
    f"({_z_null_zero('mean_amps')} AND {_z_null_zero('mean_freq')} AND ("
    + " AND ".join(_z_null_zero(f"mean_{c}") for c in _FIVE)
    + " OR "
    + " OR ".join(f"NOT {_z_null_zero(s)}" for s in _FIVE_SLOPES)
    + "))"
)
_IDLE_STRICT = f"({_z_strict('mean_amps')} AND {_z_strict('mean_freq')})"
_VARIATION_SHUT_IN = (
    f"({_IDLE_STRICT} AND (" + " AND ".join(_z_strict(f"mean_{c}") for c in _FIVE) + " OR varies))"
)
_ELECTRICAL = (
    f"({_IDLE_STRICT} AND {_z_strict('mean_rate')} AND NOT varies AND "
    + " AND ".join(_z_strict(s) for s in _FIVE_SLOPES)
    + ")"
)

SHUTIN_RULE_SQL = f"SELECT well, window_start, {_APP_SHUT_IN} AS shut_in FROM ({WINDOW_FEATURES_VARIES_SQL})"
SHUTIN_VARIATION_RULE_SQL = f"SELECT well, window_start, {_VARIATION_SHUT_IN} AS shut_in FROM ({WINDOW_FEATURES_VARIES_SQL})"
ELECTRICAL_FAULT_RULE_SQL = f"SELECT well, window_start, {_ELECTRICAL} AS electrical_fault FROM ({WINDOW_FEATURES_VARIES_SQL})"

def with_watercut_sql(features_sql: str) -> str:
    return f"""
SELECT f.*, d.watercut FROM ({features_sql}) f
LEFT JOIN ({DAY_WATERCUT_SQL}) d ON d.well = f.well AND d.prod_date = f.window_start::DATE
"""


_WITH_WATERCUT = with_watercut_sql(WINDOW_FEATURES_VARIES_SQL)

WATERCUT_LOOKUP_SQL = f"SELECT well, window_start, watercut FROM ({_WITH_WATERCUT})"
_FULL_WC = "coalesce(abs(watercut - 100.0) <= 1e-8 + 1e-5 * 100.0, false)"
WATERCUT_RULE_SQL = f"SELECT well, window_start, {_FULL_WC} AS full_watercut FROM ({_WITH_WATERCUT})"

def rule_status_sql(features_with_watercut_sql: str) -> str:
    """Rule-only window status (code and label) over window features with their water cut."""
    return f"""
SELECT well, window_start, code::INTEGER AS code,
    CASE code WHEN 12 THEN '100% Watercut' WHEN 11 THEN 'Shut-in'
              WHEN 10 THEN 'Electrical Downhole Problem' ELSE 'Running' END AS status
FROM (
    SELECT well, window_start,
        CASE WHEN {_FULL_WC} THEN 12 WHEN {_VARIATION_SHUT_IN} THEN 11 WHEN {_ELECTRICAL} THEN 10 ELSE 0 END AS code
    FROM ({features_with_watercut_sql})
)
"""


# Rule-only window status: code and label.
RULE_WINDOW_STATUS_SQL = rule_status_sql(_WITH_WATERCUT)

IMPUTE_WINDOW_SLOPES_SQL = f"""
WITH s AS (SELECT well, window_start, {', '.join(n for n in SLOPES)} FROM ({WINDOW_FEATURES_VARIES_SQL}))
SELECT well, window_start,
    {', '.join(f'coalesce({n}, avg({n}) OVER (PARTITION BY well), 0.0) AS {n}' for n in SLOPES)}
FROM s
"""

RESTRICT_STATUS_SQL = """
SELECT s.code, r.code AS restricted_code, r.label AS restricted_label, r.advice,
    CASE r.code WHEN 11 THEN 'Rule: Shut-in (Amps & Frequency ~ 0)' WHEN 1 THEN 'Model: Low PI' ELSE '' END AS reason
FROM status_codes s
JOIN status_codes r ON r.code = CASE WHEN s.code IN (1, 11) THEN s.code ELSE 0 END
"""

_APP_RULE_STATUS = f"""
SELECT well, window_start, CASE WHEN {_APP_SHUT_IN} THEN 'Shut-in' ELSE 'Running' END AS status
FROM ({WINDOW_FEATURES_VARIES_SQL})
"""


def dominant_sql(statuses_sql: str) -> str:
    """Dominant status per 3-hour block with the app's tie rules, over (well, window_start, status)."""
    return f"""
WITH w AS (
    SELECT *, {bucket_sql('3 hours', 'window_start')} AS block_start FROM ({statuses_sql})
), c AS (
    SELECT well, block_start, block_start::DATE AS day, status, count(*) AS n, min(window_start) AS first_window
    FROM w GROUP BY ALL
), r AS (
    SELECT *, sum(n) OVER (PARTITION BY well, day, status) AS day_n,
        sum(n) OVER (PARTITION BY well, block_start) AS block_n,
        sum(CASE WHEN status <> 'Running' THEN n ELSE 0 END) OVER (PARTITION BY well, block_start) AS faults,
        CASE status WHEN 'Increase in Watercut' THEN 3 WHEN 'Shut-in' THEN 2
                    WHEN 'Electrical Downhole Problem' THEN 1 ELSE 0 END AS severity
    FROM c
)
SELECT well, day, block_start, block_start + INTERVAL 3 HOUR AS block_end, status AS dominant_status,
    faults AS non_running_count, block_n AS n_windows
FROM r
QUALIFY row_number() OVER (PARTITION BY well, block_start
    ORDER BY n DESC, day_n DESC, severity DESC, first_window) = 1
"""


SHUT_IN_BLOCKS_SQL = f"""
SELECT well, block_start, block_end, n_windows, non_running_count AS n_shut_in
FROM ({dominant_sql(_APP_RULE_STATUS)}) WHERE dominant_status = 'Shut-in'
"""

SHUT_IN_HOURS_BY_DAY_SQL = f"""
SELECT well, window_start::DATE AS day, count(*) AS n_windows,
    0.5 * count(*) FILTER (WHERE {_APP_SHUT_IN}) AS shut_in_hours
FROM ({WINDOW_FEATURES_VARIES_SQL}) GROUP BY ALL
"""

FIELD_DAILY_SHUT_IN_SQL = f"""
WITH d AS (
    SELECT well, window_start::DATE AS day, count(*) FILTER (WHERE {_APP_SHUT_IN}) AS n_shut
    FROM ({WINDOW_FEATURES_VARIES_SQL}) GROUP BY ALL
)
SELECT w.field, d.day, count(*) AS n_wells, count(*) FILTER (WHERE n_shut > 0) AS n_wells_shut_in,
    0.5 * sum(n_shut) AS shut_in_hours
FROM d JOIN wells w USING (well) GROUP BY ALL
"""
