"""Per-reading preparation jobs: defaults, completeness, fills, rolling features and rates of change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions.numeric import is_zero
from pumpwatch.functions.time import calendar_features as calendar_columns
from pumpwatch.operators import sequence, stats
from pumpwatch.plans.common import CLEAN_READINGS_SQL, readings, readings_once
from pumpwatch.schema import CHANNEL_DEFAULTS, CHANNELS, DP_FEATURES
from pumpwatch.session import staged

ID = ["reading_id", "well", "reading_time"]
ZSCORE_CHANNELS = ["amps", "freq", "intake_pressure", "motor_temp", "vibration"]


def fill_absent_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels a well never reports take their default value on all its readings."""
    return stats.fill_absent(readings_once(spark, tables_dir, *ID, *CHANNELS)).select(*ID, *CHANNELS)


def drop_incomplete_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with no missing identifier or channel value."""
    return readings(spark, tables_dir).na.drop(subset=["uwi", *CHANNELS]).select("reading_id", "well", "reading_time", "uwi", *CHANNELS)


def forward_fill_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps take the well's last earlier value; pressure-model inputs still missing take the well mean."""
    filled = sequence.forward_fill(readings_once(spark, tables_dir, *ID, *CHANNELS), CHANNELS)
    return stats.fill_with_well_mean(filled, DP_FEATURES).select(*ID, *CHANNELS)


def rolling_stats_24(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling mean and deviation over the last 24 readings of each pressure-model input."""
    out = sequence.rolling_stats(readings_once(spark, tables_dir, *ID, *DP_FEATURES), DP_FEATURES, 24)
    cols = [f"{c}_rolling_{s}_24" for c in DP_FEATURES for s in ("mean", "std")]
    return out.select(*ID, *cols)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, day of week (Monday 0) and month of every reading."""
    return readings(spark, tables_dir).select(*ID, *[c.alias(n) for n, c in calendar_columns(F.col("reading_time")).items()])


def rolling_slope_3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope per second of intake pressure over each reading and the two before it."""
    return sequence.rolling_slope3(readings_once(spark, tables_dir, *ID, "intake_pressure"), "intake_pressure").select(*ID, "slope_3")


def rate_of_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of virtual rate per minute since the well's previous reading."""
    return sequence.rate_of_change(readings_once(spark, tables_dir, *ID, "rate"), "rate", "roc").select(*ID, "roc")


def smoothed_rate_of_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred moving average of the rate change, over a width set by the well's median gap."""
    roc = sequence.rate_of_change(readings_once(spark, tables_dir, *ID, "rate"), "rate", "roc", positions=True)
    roc = staged(roc.select(*ID, "pos", "gap_min", "roc"), "rate-changes")
    widths = sequence.smoothing_width(roc, 30.0)
    smoothed = sequence.centred_mean(roc.drop("gap_min"), "roc", widths, "smoothed")
    return smoothed.select(*ID, "smoothed")


def channel_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard scores of five channels against the well's own mean and deviation."""
    return stats.zscores(readings_once(spark, tables_dir, *ID, *ZSCORE_CHANNELS), ZSCORE_CHANNELS).select(*ID, *[f"z_{c}" for c in ZSCORE_CHANNELS])


def zero_rate_when_idle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Virtual rate set to 0 while current and frequency are both exactly 0 (null as 0)."""
    idle = is_zero(F.col("amps"), True, 0.0) & is_zero(F.col("freq"), True, 0.0)
    return readings(spark, tables_dir).select(*ID, F.when(idle, F.lit(0.0)).otherwise(F.col("rate")).alias("rate"))


def approx_channel_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each channel per well."""
    return stats.approx_percentiles(readings(spark, tables_dir))


def approx_median_reading_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median seconds between consecutive readings of each well."""
    g = sequence.gaps(readings_once(spark, tables_dir, *ID))
    return g.groupBy("well").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.percentile_approx("gap_s", 0.5, stats.QUANTILE_ACCURACY).alias("median_gap_s"),
    )


def reading_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communication gaps longer than one hour between consecutive readings."""
    g = sequence.gaps(readings_once(spark, tables_dir, *ID))
    return g.where(F.col("gap_s") > 3600).select("well", "gap_start", "gap_end", (F.col("gap_s") / 3600.0).alias("gap_hours"))


# --- DuckDB statements -----------------------------------------------------------

_ORDERED = f"SELECT * FROM ({CLEAN_READINGS_SQL})"
_W = "PARTITION BY well ORDER BY reading_time, reading_id"

FILL_ABSENT_CHANNELS_SQL = f"""
SELECT reading_id, well, reading_time,
    {', '.join(f'CASE WHEN count({c}) OVER (PARTITION BY well) = 0 THEN {v} ELSE {c} END AS {c}' for c, v in CHANNEL_DEFAULTS.items())}
FROM ({CLEAN_READINGS_SQL})
"""

DROP_INCOMPLETE_READINGS_SQL = f"""
SELECT reading_id, well, reading_time, uwi, {', '.join(CHANNELS)} FROM ({CLEAN_READINGS_SQL})
WHERE uwi IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in CHANNELS)}
"""

_FFILLED = f"""
SELECT reading_id, well, reading_time,
    {', '.join(f'last({c} IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}' for c in CHANNELS)}
FROM ({CLEAN_READINGS_SQL})
"""

FORWARD_FILL_READINGS_SQL = f"""
SELECT reading_id, well, reading_time,
    {', '.join((f'coalesce({c}, avg({c}) OVER (PARTITION BY well)) AS {c}' if c in DP_FEATURES else c) for c in CHANNELS)}
FROM ({_FFILLED})
"""

ROLLING_STATS_24_SQL = f"""
SELECT reading_id, well, reading_time,
    {', '.join(f'avg({c}) OVER w AS {c}_rolling_mean_24, stddev_samp({c}) OVER w AS {c}_rolling_std_24' for c in DP_FEATURES)}
FROM ({CLEAN_READINGS_SQL})
WINDOW w AS ({_W} ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
"""

CALENDAR_FEATURES_SQL = f"""
SELECT reading_id, well, reading_time, hour(reading_time)::INTEGER AS hour,
    (isodow(reading_time) - 1)::INTEGER AS day_of_week, month(reading_time)::INTEGER AS month
FROM ({CLEAN_READINGS_SQL})
"""

# Slope of three points by the closed form, with times measured from the current reading.
ROLLING_SLOPE_3_SQL = f"""
WITH p AS (
    SELECT reading_id, well, reading_time, row_number() OVER ({_W}) AS pos,
        (epoch_us(lag(reading_time, 2) OVER ({_W})) - epoch_us(reading_time)) / 1000000.0 AS x0,
        (epoch_us(lag(reading_time, 1) OVER ({_W})) - epoch_us(reading_time)) / 1000000.0 AS x1,
        0.0 AS x2,
        lag(intake_pressure, 2) OVER ({_W}) AS y0, lag(intake_pressure, 1) OVER ({_W}) AS y1, intake_pressure AS y2
    FROM ({CLEAN_READINGS_SQL})
), m AS (SELECT *, (x0 + x1 + x2) / 3.0 AS xm, (y0 + y1 + y2) / 3.0 AS ym FROM p),
s AS (
    SELECT *, (x0 - xm) * (y0 - ym) + (x1 - xm) * (y1 - ym) + (x2 - xm) * (y2 - ym) AS sxy,
        (x0 - xm) * (x0 - xm) + (x1 - xm) * (x1 - xm) + (x2 - xm) * (x2 - xm) AS sxx
    FROM m
)
SELECT reading_id, well, reading_time,
    CASE WHEN pos <= 2 THEN 0.0 WHEN sxx <> 0 THEN sxy / sxx END AS slope_3
FROM s
"""

_ROC = f"""
SELECT *,
    CASE WHEN gap > 0 AND gap <= 1440 AND rate IS NOT NULL AND prev_rate IS NOT NULL
              AND isfinite((rate - prev_rate) / gap)
         THEN (rate - prev_rate) / gap ELSE 0.0 END AS roc
FROM (
    SELECT *, lag(rate) OVER ({_W}) AS prev_rate,
        (epoch_us(reading_time) - epoch_us(lag(reading_time) OVER ({_W}))) / 60000000.0 AS gap
    FROM ({CLEAN_READINGS_SQL})
)
"""

RATE_OF_CHANGE_SQL = f"SELECT reading_id, well, reading_time, roc FROM ({_ROC})"

SMOOTHED_RATE_OF_CHANGE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER ({_W}) AS pos FROM ({_ROC})),
m AS (SELECT well, median(gap) AS m FROM r WHERE gap IS NOT NULL GROUP BY well),
n AS (SELECT well, greatest(1, floor(30.0 / CASE WHEN m = 0 THEN 1.0 ELSE m END))::BIGINT AS n FROM m),
rn AS (SELECT r.*, coalesce(n.n, 1) AS n FROM r LEFT JOIN n USING (well))
SELECT a.reading_id, a.well, a.reading_time, sum(b.roc) / a.n AS smoothed
FROM rn a JOIN rn b ON b.well = a.well AND b.pos BETWEEN a.pos - a.n // 2 AND a.pos + (a.n - 1) // 2
GROUP BY a.reading_id, a.well, a.reading_time, a.n
"""

CHANNEL_ZSCORES_SQL = f"""
SELECT reading_id, well, reading_time,
    {', '.join(f'''CASE WHEN stddev_samp({c}) OVER (PARTITION BY well) IS NOT NULL THEN
        ({c} - avg({c}) OVER (PARTITION BY well)) /
        CASE WHEN stddev_samp({c}) OVER (PARTITION BY well) = 0 THEN 1.0 ELSE stddev_samp({c}) OVER (PARTITION BY well) END
        END AS z_{c}''' for c in ZSCORE_CHANNELS)}
FROM ({CLEAN_READINGS_SQL})
"""

ZERO_RATE_WHEN_IDLE_SQL = f"""
SELECT reading_id, well, reading_time,
    CASE WHEN coalesce(amps, 0.0) = 0 AND coalesce(freq, 0.0) = 0 THEN 0.0 ELSE rate END AS rate
FROM ({CLEAN_READINGS_SQL})
"""

READING_GAP_REPORT_SQL = f"""
SELECT well, prev AS gap_start, reading_time AS gap_end, (epoch_us(reading_time) - epoch_us(prev)) / 3600000000.0 AS gap_hours
FROM (SELECT well, reading_time, lag(reading_time) OVER ({_W}) AS prev FROM ({CLEAN_READINGS_SQL}))
WHERE (epoch_us(reading_time) - epoch_us(prev)) > 3600000000
"""
