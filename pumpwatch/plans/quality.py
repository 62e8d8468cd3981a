"""Data quality, coverage and register jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions.time import floor_time
from pumpwatch.operators import quality
from pumpwatch.operators.windows import HALF_HOUR
from pumpwatch.plans.common import CLEAN_READINGS_SQL, PRODUCTION_LINES_SQL, raw_readings, readings, table
from pumpwatch.schema import CHANNELS, PRODUCTION_TEXT_FIELDS
from pumpwatch.sources.production import parse_production
from pumpwatch.session import work_dir


def readings_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well: repeats, missing times, late arrivals and missing channel values; written and returned."""
    report = quality.readings_quality(raw_readings(spark, tables_dir))
    target = work_dir(spark, "readings_quality")
    report.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def production_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded production file: header repeats, blank and total lines, undated lines, repeated days."""
    return quality.production_quality(table(spark, tables_dir, "production"))


def data_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well and day: readings, non-empty windows and production lines."""
    rows = readings(spark, tables_dir)
    sensor = rows.groupBy("well", F.to_date("reading_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct(floor_time(F.col("reading_time"), HALF_HOUR)).alias("n_windows"),
    )
    lines = parse_production(table(spark, tables_dir, "production")).groupBy(
        "well", F.col("prod_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("n_production_lines"))
    both = sensor.join(lines, ["well", "day"], "full_outer")
    return both.select(
        "well",
        "day",
        F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
        F.coalesce("n_windows", F.lit(0)).cast("long").alias("n_windows"),
        F.coalesce("n_production_lines", F.lit(0)).cast("long").alias("n_production_lines"),
    )


def unregistered_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells with readings but no register entry, and registered wells without readings."""
    return quality.register_mismatch(raw_readings(spark, tables_dir), table(spark, tables_dir, "wells"))


# --- DuckDB statements -----------------------------------------------------------

_MISSING = ", ".join(
    f"count(DISTINCT reading_id) FILTER (WHERE {c} IS NULL OR isnan({c})) AS {c}_missing" for c in CHANNELS
)

READINGS_QUALITY_REPORT_SQL = f"""
WITH first_load AS (SELECT reading_id, min(loaded_at) AS first_loaded FROM readings GROUP BY reading_id)
SELECT well, count(*) AS n_rows, count(DISTINCT reading_id) AS n_readings,
    count(*) - count(DISTINCT reading_id) AS n_repeated,
    count(DISTINCT reading_id) FILTER (WHERE reading_time IS NULL) AS n_null_time,
    count(DISTINCT reading_id) FILTER (WHERE first_loaded > reading_time + INTERVAL 1 DAY) AS n_late,
    {_MISSING}
FROM readings JOIN first_load USING (reading_id)
GROUP BY well
"""

_BLANK = " AND ".join(f"coalesce(regexp_replace({c}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') = '', true)" for c in PRODUCTION_TEXT_FIELDS)

PRODUCTION_QUALITY_REPORT_SQL = rf"""
WITH t AS (
    SELECT source_file, prod_date = 'Date' AS header, {_BLANK} AS blank,
        try_strptime(prod_date, '%d-%b-%y')::DATE AS d,
        TRY_CAST(regexp_replace(wc, '[^0-9.\-]', '', 'g') AS DOUBLE) AS wc_value
    FROM production
)
SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE header) AS n_header,
    count(*) FILTER (WHERE blank) AS n_blank, count(*) FILTER (WHERE d IS NULL) AS n_undated,
    count(d) - count(DISTINCT d) AS n_repeated_days,
    count(*) FILTER (WHERE d IS NOT NULL AND wc_value IS NULL) AS n_wc_missing
FROM t GROUP BY source_file
"""

DATA_COVERAGE_BY_DAY_SQL = f"""
WITH s AS (
    SELECT well, reading_time::DATE AS day, count(*) AS n_readings,
        count(DISTINCT time_bucket(INTERVAL '30 minutes', reading_time, TIMESTAMP '1970-01-01')) AS n_windows
    FROM ({CLEAN_READINGS_SQL}) GROUP BY ALL
), p AS (
    SELECT well, prod_date AS day, count(*) AS n_production_lines
    FROM ({PRODUCTION_LINES_SQL}) WHERE prod_date IS NOT NULL GROUP BY ALL
)
SELECT coalesce(s.well, p.well) AS well, coalesce(s.day, p.day) AS day, coalesce(n_readings, 0) AS n_readings,
    coalesce(n_windows, 0) AS n_windows, coalesce(n_production_lines, 0) AS n_production_lines
FROM s FULL OUTER JOIN p ON s.well = p.well AND s.day = p.day
"""

UNREGISTERED_WELLS_SQL = """
WITH r AS (SELECT well, count(DISTINCT reading_id) AS n FROM readings GROUP BY well)
SELECT r.well, 'readings_only' AS side, r.n AS n_readings FROM r WHERE r.well NOT IN (SELECT well FROM wells)
UNION ALL
SELECT w.well, 'register_only', 0 FROM wells w WHERE w.well NOT IN (SELECT well FROM r)
"""
