"""Window, resampling and summary jobs over the analytics readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.operators import stats, windows
from pumpwatch.plans.common import CLEAN_READINGS_SQL, CleanedTables, bucket_sql, readings, seconds_sql, slope_sql
from pumpwatch.schema import CHANNELS, SLOPES, VARIATION_CHANNELS
from pumpwatch.plans.common import raw_readings
from pumpwatch.session import work_dir
from pumpwatch.sources.readings import clean_readings, first_deliveries, store_bucketed


def window_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 30-minute grid of channel means per well, empty windows included."""
    target = work_dir(spark, "window_means")
    windows.window_means(readings(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target)


def window_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second slopes of seven channels in every non-empty 30-minute window."""
    return windows.window_slopes(readings(spark, tables_dir))


def window_slopes_min_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window slopes of the windows holding at least two readings."""
    return windows.window_slopes(readings(spark, tables_dir), min_readings=2)


def window_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a pressure, temperature, vibration or rate channel varies within each window."""
    agg = windows.window_aggregates(readings(spark, tables_dir), means=False, slopes=False, variation=True)
    return agg.select("well", "window_start", "n_readings", "varies")


def window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means and slopes of each non-empty window: the input of the rules and the classifier."""
    agg = windows.window_aggregates(readings(spark, tables_dir), means=True, slopes=True)
    return agg.select("well", "window_start", *windows.mean_columns(), *SLOPES)


def sensor_overview_3h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 3-hour grid of channel means per well."""
    return windows.window_means(readings(spark, tables_dir), windows.THREE_HOURS, "block_start")


def resample_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense hourly mean, sum, first and last virtual rate per well."""
    return windows.resample(readings(spark, tables_dir), "rate", "1 hour", "hour_start")


def calendar_period_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sum, first and last virtual rate of every calendar week and month per well."""
    return windows.calendar_resample(readings(spark, tables_dir), "rate")


BUCKETS = 64


def bucketed_window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window features from clean readings that are stored in buckets once, as jobs that share them would.

    The stored table serves every job through ``CleanedTables``; see :func:`window_features`
    for the result.
    """
    target = work_dir(spark, "bucketed_readings")
    name = f"readings_{target.rsplit('-', 1)[-1]}"
    store_bucketed(clean_readings(raw_readings(spark, tables_dir)), name, target, BUCKETS)
    return window_features(spark, CleanedTables(tables_dir, name))


def daily_trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well and day, the least-squares trend of virtual rate per hour."""
    return windows.daily_trend(readings(spark, tables_dir), "rate")


def daily_mean_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean virtual rate per well and day."""
    return windows.daily_mean(readings(spark, tables_dir), "rate").select("well", "day", "mean_rate", "n_rate")


def column_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-well count, mean, deviation, min and max of every channel, over all readings."""
    return stats.column_statistics(first_deliveries(raw_readings(spark, tables_dir)))


# --- DuckDB statements -----------------------------------------------------------

_MEANS = ", ".join(f"avg({c}) AS mean_{c}" for c in CHANNELS)
_SLOPES = ", ".join(f"{slope_sql(c, 'x')} AS {name}" for name, c in SLOPES.items())
_MEAN_NAMES = ", ".join(f"s.mean_{c}" for c in CHANNELS)


def _binned(width: str, key: str) -> str:
    return f"""
    SELECT *, {seconds_sql(key, 'reading_time')} AS x FROM (
        SELECT *, {bucket_sql(width)} AS {key} FROM ({CLEAN_READINGS_SQL})
    )"""


def _dense_means(width: str, key: str) -> str:
    return f"""
WITH s AS (
    SELECT well, {key}, count(*) AS n_readings, {_MEANS}
    FROM ({_binned(width, key)}) GROUP BY well, {key}
), spine AS (
    SELECT well, unnest(generate_series(min({key}), max({key}), INTERVAL '{width}')) AS {key}
    FROM s GROUP BY well
)
SELECT spine.well, spine.{key}, coalesce(s.n_readings, 0) AS n_readings, {_MEAN_NAMES}
FROM spine LEFT JOIN s USING (well, {key})
"""


WINDOW_MEANS_SQL = _dense_means("30 minutes", "window_start")
SENSOR_OVERVIEW_3H_SQL = _dense_means("3 hours", "block_start")

WINDOW_SLOPES_SQL = f"""
SELECT well, window_start, count(*) AS n_readings, {_SLOPES}
FROM ({_binned('30 minutes', 'window_start')})
GROUP BY well, window_start
"""

WINDOW_SLOPES_MIN_ROWS_SQL = WINDOW_SLOPES_SQL + "HAVING count(*) >= 2\n"

_VARIES = " OR ".join(f"coalesce(count(DISTINCT {c}) >= 2, false)" for c in VARIATION_CHANNELS)
WINDOW_VARIATION_SQL = f"""
SELECT well, window_start, count(*) AS n_readings, ({_VARIES}) AS varies
FROM ({_binned('30 minutes', 'window_start')})
GROUP BY well, window_start
"""

WINDOW_FEATURES_SQL = f"""
SELECT well, window_start, {_MEANS}, {_SLOPES}
FROM ({_binned('30 minutes', 'window_start')})
GROUP BY well, window_start
"""

RESAMPLE_HOURLY_SQL = f"""
WITH s AS (
    SELECT well, hour_start, count(*) AS n_readings, avg(rate) AS rate_mean, sum(rate) AS rate_sum,
        first(rate ORDER BY reading_time, reading_id) FILTER (WHERE rate IS NOT NULL) AS rate_first,
        last(rate ORDER BY reading_time, reading_id) FILTER (WHERE rate IS NOT NULL) AS rate_last
    FROM (SELECT *, {bucket_sql('1 hour')} AS hour_start FROM ({CLEAN_READINGS_SQL}))
    GROUP BY well, hour_start
), spine AS (
    SELECT well, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL '1 hour')) AS hour_start
    FROM s GROUP BY well
)
SELECT spine.well, spine.hour_start, coalesce(s.n_readings, 0) AS n_readings, s.rate_mean,
    coalesce(s.rate_sum, 0.0) AS rate_sum, s.rate_first, s.rate_last
FROM spine LEFT JOIN s USING (well, hour_start)
"""

DAILY_TREND_SLOPE_SQL = f"""
SELECT well, day, count(rate) AS n_points,
    CASE WHEN count(rate) < 2 THEN 0.0
         WHEN count(DISTINCT CASE WHEN rate IS NOT NULL THEN reading_time END) >= 2 THEN regr_slope(rate, x)
    END AS slope_per_hour
FROM (
    SELECT *, reading_time::DATE AS day,
        {seconds_sql('reading_time::DATE::TIMESTAMP', 'reading_time')} / 3600.0 AS x
    FROM ({CLEAN_READINGS_SQL})
)
GROUP BY well, day
"""

DAILY_MEAN_RATE_SQL = f"""
SELECT well, reading_time::DATE AS day, avg(rate) AS mean_rate, count(rate) AS n_rate
FROM ({CLEAN_READINGS_SQL})
GROUP BY well, day
"""

_STATS = ", ".join(
    f"count({c}) AS {c}_count, avg({c}) AS {c}_mean, stddev_samp({c}) AS {c}_std, min({c}) AS {c}_min, max({c}) AS {c}_max"
    for c in CHANNELS
)
_NAN_AS_NULL = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in CHANNELS)
COLUMN_STATISTICS_SQL = f"""
SELECT well, {_STATS}
FROM (SELECT DISTINCT ON (reading_id) reading_id, well, {_NAN_AS_NULL} FROM readings ORDER BY reading_id, loaded_at, source_file)
GROUP BY well
"""

BUCKETED_WINDOW_FEATURES_SQL = WINDOW_FEATURES_SQL

CALENDAR_PERIOD_RATES_SQL = f"""
WITH r AS (
    SELECT *, unnest(['week', 'month']) AS unit FROM ({CLEAN_READINGS_SQL})
), p AS (
    SELECT *, CASE unit WHEN 'week' THEN date_trunc('week', reading_time)::DATE + 6 ELSE last_day(reading_time) END AS period_end FROM r
), g AS (
    SELECT well, unit, period_end, count(*) AS n_readings, avg(rate) AS rate_mean, sum(rate) AS rate_sum,
        first(rate ORDER BY reading_time, reading_id) FILTER (rate IS NOT NULL) AS rate_first,
        last(rate ORDER BY reading_time, reading_id) FILTER (rate IS NOT NULL) AS rate_last
    FROM p GROUP BY ALL
), ends AS (SELECT well, unit, min(period_end) AS lo, max(period_end) AS hi FROM g GROUP BY ALL),
days AS (SELECT well, unit, lo, hi, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM ends),
spine AS (SELECT well, unit, day AS period_end FROM days WHERE CASE unit WHEN 'week' THEN isodow(day) = 7 ELSE last_day(day) = day END)
SELECT s.well, s.unit, s.period_end, coalesce(n_readings, 0) AS n_readings, rate_mean, coalesce(rate_sum, 0.0) AS rate_sum, rate_first, rate_last
FROM spine s LEFT JOIN g USING (well, unit, period_end)
"""
