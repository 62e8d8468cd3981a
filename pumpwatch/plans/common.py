"""Shared inputs of the jobs and SQL building blocks of their DuckDB statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.session import staged
from pumpwatch.sources.readings import analysis_readings, read_readings
from pumpwatch.sources.tables import load_table
from pumpwatch.schema import CHANNELS


class CleanedTables(str):
    """A folder of tables whose clean readings are stored already.

    Jobs given one instead of a plain folder name read ``clean``, a table as stored by
    :func:`pumpwatch.sources.readings.store_bucketed`, rather than dropping repeat deliveries anew.
    """

    clean: str

    def __new__(cls, tables_dir: str, clean: str) -> CleanedTables:
        tables = super().__new__(cls, tables_dir)
        tables.clean = clean
        return tables


def raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_readings(spark, f"{tables_dir.rstrip('/')}/readings.parquet")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings for analytics: usable time, NaN as null, one row per reading id.

    Those of a bucketed table keep its column ``day``, by which windows are then grouped in place.
    """
    if isinstance(tables_dir, CleanedTables):
        return spark.table(tables_dir.clean).drop("source_file", "loaded_at")
    return analysis_readings(raw_readings(spark, tables_dir))


def readings_once(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``readings``, or the named columns of them, staged for jobs that use them more than once.

    The raw deliveries are then scanned and de-duplicated a single time. Stored clean
    readings are read as they are.
    """
    rows = readings(spark, tables_dir)
    rows = rows.select(*columns) if columns else rows
    return rows if isinstance(tables_dir, CleanedTables) else staged(rows, "readings")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


# --- SQL fragments (DuckDB) ------------------------------------------------------

_CLEAN_CHANNELS = ",\n    ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in CHANNELS)

# Readings with a time, NaN as NULL, one row per reading id: its first-loaded copy.
CLEAN_READINGS_SQL = f"""
SELECT DISTINCT ON (reading_id)
    reading_id, well, uwi, reading_time,
    {_CLEAN_CHANNELS}
FROM readings
WHERE reading_time IS NOT NULL
ORDER BY reading_id, loaded_at, source_file
"""


def bucket_sql(width: str, ts: str = "reading_time") -> str:
    """Start of the epoch-aligned bin of ``width`` holding ``ts``."""
    return f"time_bucket(INTERVAL '{width}', {ts}, TIMESTAMP '1970-01-01')"


def seconds_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1000000.0)"


def slope_sql(y: str, x: str, t: str = "reading_time") -> str:
    """Least-squares slope, null unless the non-null values span two distinct times."""
    return (
        f"CASE WHEN count(DISTINCT CASE WHEN {y} IS NOT NULL THEN {t} END) >= 2 "
        f"THEN regr_slope({y}, {x}) END"
    )


# Typed production lines: cleaned well name, parsed date and water cut.
PRODUCTION_LINES_SQL = r"""
SELECT
    entry_id,
    upper(regexp_replace(well, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS well,
    try_strptime(prod_date, '%d-%b-%y')::DATE AS prod_date,
    TRY_CAST(regexp_replace(wc, '[^0-9.\-]', '', 'g') AS DOUBLE) AS watercut
FROM production
"""

# Water cut of each well and day from its first production line.
DAY_WATERCUT_SQL = f"""
SELECT well, prod_date, first(watercut ORDER BY entry_id) AS watercut
FROM ({PRODUCTION_LINES_SQL}) p
WHERE prod_date IS NOT NULL
GROUP BY well, prod_date
"""
