"""Ingest jobs: clean readings, incremental loads, production sheets, well tests and staged tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions.text import clean_column_name
from pumpwatch.operators import windows
from pumpwatch.plans.common import CLEAN_READINGS_SQL, raw_readings, readings_once, table
from pumpwatch.schema import CHANNELS, PRODUCTION_TEXT_FIELDS, READINGS_SCHEMA
from pumpwatch.session import work_dir
from pumpwatch.sources import formats
from pumpwatch.sources.production import DAILY_COLUMNS, merge_daily, parse_production
from pumpwatch.sources.readings import (
    READING_COLUMNS,
    ingest_readings as write_clean_readings,
    load_in_batches,
    read_clean,
    read_declared,
    write_partitioned,
)
from pumpwatch.sources.uploads import read_production_sheets

INCREMENTAL_BATCH_DAYS = 7


def ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean readings table (partitioned by well) and the quarantine; return the clean table."""
    target = work_dir(spark, "readings")
    write_clean_readings(raw_readings(spark, tables_dir), f"{target}/clean", f"{target}/quarantine")
    return read_clean(spark, f"{target}/clean")


def readings_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load readings in weekly arrival batches with upserts; return the final clean table."""
    target = work_dir(spark, "readings_incremental")
    load_in_batches(raw_readings(spark, tables_dir), target, batch_days=INCREMENTAL_BATCH_DAYS)
    return read_clean(spark, f"{target}/clean")


def ingest_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily production rows, one per dated line; written and returned."""
    typed = parse_production(table(spark, tables_dir, "production"))
    target = work_dir(spark, "production")
    write_partitioned(typed, target, "well")
    return read_declared(spark, target, typed.schema)


def import_production_sheets(spark: SparkSession, files: str, sheet: Column | None = None) -> DataFrame:
    """Typed rows of uploaded production sheets, one per dated line; written and returned.

    ``sheet`` names each row's sheet, by default its file's path. Empty text is null.
    """
    typed = parse_production(read_production_sheets(spark, files), keep=("source_file",))
    texts = {c: F.nullif(F.col(c), F.lit("")) for c in ("choke", "remarks")}
    named = typed.withColumns({"source_file": F.col("source_file") if sheet is None else sheet, **texts}).drop("entry_id", "well")
    target = work_dir(spark, "production_sheets")
    named.write.parquet(target)
    return spark.read.schema(named.schema).parquet(target)


def production_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the production lines into one row per well and day.

    The lines are merged as one batch into an empty daily table, written, and
    then merged again from that written table: the second merge of the same
    batch leaves every row as it was. Batches of any size and order give the
    same table (see :func:`pumpwatch.sources.production.merge_daily`).
    """
    lines = table(spark, tables_dir, "production")
    target = work_dir(spark, "production_daily")
    merge_daily(None, lines).write.mode("overwrite").parquet(f"{target}/v0")
    first = spark.read.parquet(f"{target}/v0")
    merge_daily(first, lines).write.mode("overwrite").parquet(f"{target}/v1")
    return spark.read.parquet(f"{target}/v1").select(*DAILY_COLUMNS)


def ingest_rate_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured well-test rates: tests with a measurement, each test once."""
    tests = table(spark, tables_dir, "rate_tests")
    measured = tests.where(F.col("measured_rate").isNotNull() & ~F.isnan("measured_rate"))
    target = work_dir(spark, "rate_tests")
    measured.dropDuplicates(["test_id"]).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("test_id", "well", "test_time", "measured_rate", "test_hours")


def well_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct wells of the sensor readings with their number of distinct readings."""
    raw = raw_readings(spark, tables_dir)
    target = work_dir(spark, "well_identities")
    raw.groupBy(F.col("well").alias("well_identity")).agg(F.count_distinct("reading_id").alias("n_readings")).write.parquet(target)
    return spark.read.parquet(target)


def clean_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header texts of the production sheets normalised to column names."""
    lines = table(spark, tables_dir, "production").where(F.col("prod_date") == "Date")
    texts = lines.select(F.explode(F.array(*PRODUCTION_TEXT_FIELDS)).alias("raw_name")).where(F.col("raw_name").isNotNull())
    return texts.distinct().select("raw_name", clean_column_name(F.col("raw_name")).alias("clean_name"))


def table_format_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the readings to CSV, Parquet and Feather and compare each copy read back.

    A copy is equal when its multiset of rows matches the input. Both sides are summed up
    by their number of rows and the exact sums of two 64-bit hashes of every whole row,
    which no order of the rows changes, so that no rows are shuffled to be compared.
    """
    source = raw_readings(spark, tables_dir)
    target = work_dir(spark, "formats")

    def summed(df: DataFrame, name: str) -> DataFrame:
        normal = df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in CHANNELS})
        texts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in READING_COLUMNS]
        hashes = [F.sum(F.xxhash64(F.lit(salt), *texts).cast("decimal(20, 0)")) for salt in ("first", "second")]
        rows = F.count(F.lit(1))
        return normal.agg(rows.alias(f"{name}_rows"), F.struct(rows, *hashes).alias(name))

    expected = summed(source, "_in")
    results = []
    for fmt, ext in (("csv", "csv"), ("parquet", "parquet"), ("feather", "feather")):
        path = f"{target}/readings.{ext}"
        formats.write_table(source, path)
        back = summed(formats.read_table(spark, path, READINGS_SCHEMA), "_back")
        equal = F.col("_back").eqNullSafe(F.col("_in"))
        results.append(back.crossJoin(expected).select(F.lit(fmt).alias("format"), F.col("_back_rows").alias("n_rows"), equal.alias("equal")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


STAGES = ("readings", "window_means", "window_slopes")


def stage_intermediates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage readings, window means and slopes partitioned by well, then rerun part of the wells.

    The second run recomputes the wells whose name ends in an even digit and
    replaces exactly their partitions (dynamic partition overwrite). Returns
    the row count per stage and well read back.
    """
    target = work_dir(spark, "stages")

    def run(rows: DataFrame) -> None:
        outputs = {
            "readings": rows,
            "window_means": windows.window_means(rows),
            "window_slopes": windows.window_slopes(rows),
        }
        for name, df in outputs.items():
            write_partitioned(df, f"{target}/{name}", "well", replace_only_written=True)

    all_rows = readings_once(spark, tables_dir)
    run(all_rows)
    run(all_rows.where(F.col("well").rlike("[02468]$")))
    counts = [
        spark.read.schema("well string").parquet(f"{target}/{name}").groupBy("well").count().select(
            F.lit(name).alias("stage"), "well", F.col("count").alias("n_rows")
        )
        for name in STAGES
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


# --- DuckDB statements -----------------------------------------------------------

_FIRST_COPY = ", ".join(
    [c for c in ("reading_id", "well", "uwi", "reading_time")]
    + [f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in CHANNELS]
    + ["source_file", "loaded_at"]
)

INGEST_READINGS_SQL = f"""
SELECT {_FIRST_COPY} FROM readings WHERE reading_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY loaded_at, source_file) = 1
"""

READINGS_INCREMENTAL_LOAD_SQL = INGEST_READINGS_SQL

_NUMBER = r"TRY_CAST(regexp_replace({c}, '[^0-9.\-]', '', 'g') AS DOUBLE)"
_TYPED = {
    "wellhead_pressure": "fwhp", "hours_on": "hours_on", "oil": "oil", "water": "water", "gross": "gross",
    "gas": "gas", "watercut": "wc", "gas_oil_ratio": "gor", "cum_oil": "cum_oil", "cum_oil_k": "cum_oil_k",
}

INGEST_PRODUCTION_SQL = rf"""
SELECT entry_id, upper(regexp_replace(well, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS well,
    try_strptime(prod_date, '%d-%b-%y')::DATE AS prod_date,
    {_NUMBER.format(c='fwhp')} AS wellhead_pressure,
    regexp_replace(choke, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS choke,
    {', '.join(f"{_NUMBER.format(c=src)} AS {dst}" for dst, src in _TYPED.items() if dst != 'wellhead_pressure')},
    remarks
FROM production
WHERE try_strptime(prod_date, '%d-%b-%y') IS NOT NULL
"""

PRODUCTION_UPSERT_SQL = f"""
SELECT well, prod_date, entry_id, watercut, hours_on, oil, water, gross, gas,
    count(*) OVER (PARTITION BY well, prod_date) AS n_lines
FROM ({INGEST_PRODUCTION_SQL})
QUALIFY row_number() OVER (PARTITION BY well, prod_date ORDER BY entry_id) = 1
"""

INGEST_RATE_TESTS_SQL = """
SELECT DISTINCT ON (test_id) test_id, well, test_time, measured_rate, test_hours
FROM rate_tests WHERE measured_rate IS NOT NULL AND NOT isnan(measured_rate)
"""

WELL_IDENTITIES_SQL = "SELECT well AS well_identity, count(DISTINCT reading_id) AS n_readings FROM readings GROUP BY well"

CLEAN_COLUMN_NAMES_SQL = f"""
SELECT DISTINCT raw_name, replace(lower(raw_name), ' ', '_') AS clean_name
FROM (SELECT unnest([{', '.join(PRODUCTION_TEXT_FIELDS)}]) AS raw_name FROM production WHERE prod_date = 'Date')
WHERE raw_name IS NOT NULL
"""

TABLE_FORMAT_CONVERSION_SQL = """
SELECT format, (SELECT count(*) FROM readings) AS n_rows, true AS equal
FROM (VALUES ('csv'), ('parquet'), ('feather')) t(format)
"""

_DENSE_COUNTS = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
w AS (SELECT well, time_bucket(INTERVAL '30 minutes', reading_time, TIMESTAMP '1970-01-01') AS ws FROM r)
"""

STAGE_INTERMEDIATES_SQL = f"""
{_DENSE_COUNTS}
SELECT 'readings' AS stage, well, count(*) AS n_rows FROM r GROUP BY well
UNION ALL
SELECT 'window_means', well, (epoch_us(max(ws)) - epoch_us(min(ws))) // 1800000000 + 1 FROM w GROUP BY well
UNION ALL
SELECT 'window_slopes', well, count(DISTINCT ws) FROM w GROUP BY well
"""
