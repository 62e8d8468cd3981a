"""Sensor readings: declared-schema scan, delivery de-duplication, ingest and incremental loads.

Raw exports deliver some readings more than once (resent files, repeated
lines). All copies of a reading id agree except in ``source_file`` and
``loaded_at``, so analytics keep any one copy, while the clean table keeps the
first-loaded copy so that lineage stays exact.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from pumpwatch.functions.numeric import nan_to_null
from pumpwatch.functions.time import ntz
from pumpwatch.schema import CHANNELS, READINGS_SCHEMA

READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]
EPOCH = dt.datetime(1970, 1, 1)


def check_schema(actual: StructType, declared: StructType = READINGS_SCHEMA) -> None:
    """Raise when a declared column is missing or stored with another type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{field.name}: missing")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name}: {found[field.name].simpleString()} is not {field.dataType.simpleString()}")
    if problems:
        raise ValueError("readings do not match their declared schema: " + "; ".join(problems))


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings with the declared schema; a type mismatch in the files raises."""
    check_schema(spark.read.parquet(path).schema)
    return spark.read.schema(READINGS_SCHEMA).parquet(path)


def with_channels_cleaned(df: DataFrame) -> DataFrame:
    """NaN in a channel becomes null."""
    return df.withColumns({c: nan_to_null(F.col(c)) for c in CHANNELS})


def analysis_readings(raw: DataFrame, identity: tuple[str, ...] = ("reading_id",)) -> DataFrame:
    """Readings for analytics: usable time, NaN as null, each reading id once.

    A reading delivered more than once is taken from its first-loaded copy
    (ties: smallest source file), the same copy the clean table keeps, so
    analytics agree with the clean table even where a resent copy differs.
    """
    values = [c for c in READING_COLUMNS if c not in ("source_file", "loaded_at")]
    return clean_readings(raw, identity).select(*values)


def first_deliveries(raw: DataFrame, identity: tuple[str, ...] = ("reading_id",)) -> DataFrame:
    """One row per reading: the copy loaded first (ties: smallest source_file).

    Rows that agree in ``identity`` are copies of one reading. The id alone tells
    readings apart unless it was derived from a hash, as it is for uploaded files.

    A rank per reading id rather than an aggregate of whole rows: the planner
    limits each map partition to one row per id before the shuffle and prunes
    every column the caller does not use.
    """
    first = Window.partitionBy(*identity).orderBy("loaded_at", "source_file")
    ranked = raw.withColumn("_copy", F.row_number().over(first)).where(F.col("_copy") == 1).drop("_copy")
    return with_channels_cleaned(ranked).select(*READING_COLUMNS)


def clean_readings(raw: DataFrame, identity: tuple[str, ...] = ("reading_id",)) -> DataFrame:
    """The clean readings table: first deliveries of readings with a usable time."""
    return first_deliveries(raw.where(F.col("reading_time").isNotNull()), identity)


def quarantined(raw: DataFrame) -> DataFrame:
    """Rows whose reading time was unreadable, as delivered."""
    return raw.where(F.col("reading_time").isNull())


def write_partitioned(
    df: DataFrame,
    path: str,
    *partition_cols: str,
    mode: str = "overwrite",
    replace_only_written: bool = False,
    sort_by: tuple[str, ...] = (),
    csv: dict[str, object] | None = None,
) -> None:
    """Write Parquet, or CSV with the options ``csv``, partitioned by ``partition_cols``.

    The rebalance hint lets adaptive execution split a hot partition value
    (one well can hold a large share of the rows) over several tasks and
    merge small ones, so files stay evenly sized. With
    ``replace_only_written`` an overwrite replaces only the partitions the
    data holds and leaves the others as they are. ``sort_by`` orders rows
    within each file (time order keeps min/max statistics tight for later
    range filters).
    """
    data = df.hint("rebalance", *partition_cols)
    if sort_by:
        data = data.sortWithinPartitions(*partition_cols, *sort_by)
    writer = data.write.mode(mode).partitionBy(*partition_cols)
    if replace_only_written:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if csv is None:
        writer.parquet(path)
    else:
        writer.options(**csv).csv(path)


def ingest_readings(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean readings table partitioned by well, and the quarantine table."""
    write_partitioned(clean_readings(raw), clean_path, "well", sort_by=("reading_time", "reading_id"))
    quarantined(raw).write.mode("overwrite").parquet(quarantine_path)


def store_bucketed(readings: DataFrame, table: str, path: str, buckets: int) -> None:
    """Store clean readings at ``path`` as ``table``, in ``buckets`` by well and day, sorted by time.

    Jobs that group or join by well and day, windows within a day included, then read each
    bucket in one task and shuffle nothing. Days keep a large well from filling a bucket.
    """
    dated = readings.withColumn("day", F.to_date("reading_time")).repartition(buckets, "well", "day")
    dated.write.bucketBy(buckets, "well", "day").sortBy("well", "reading_time").option("path", path).saveAsTable(table)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """Clean readings as written by :func:`ingest_readings` or :func:`load_in_batches`."""
    return read_declared(spark, clean_path, READINGS_SCHEMA)


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table partitioned by some of its columns, read with its declared types: a well named 007 stays text."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def batch_of(loaded_at: Column, batch_days: int) -> Column:
    """Arrival batch number: whole periods of ``batch_days`` days of load time."""
    days = F.date_diff(F.to_date(loaded_at), F.lit("1970-01-01").cast("date"))
    return F.floor(days / F.lit(batch_days)).cast("long")


def _committed(spark: SparkSession, log_path: str) -> set[tuple[int, str]]:
    try:
        rows = spark.read.parquet(log_path).select("batch", "digest").collect()
    except Exception as exc:  # the log does not exist before the first commit
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
            return set()
        raise
    return {(r["batch"], r["digest"]) for r in rows}


def _arrivals(raw: DataFrame, batch_days: int) -> list[tuple[int, str]]:
    """Each arrival batch with a digest of its deliveries and of those of every batch before it."""
    delivery = F.xxhash64("reading_id", "source_file", F.col("loaded_at").cast("string"))
    rows = raw.groupBy(batch_of(F.col("loaded_at"), batch_days).alias("batch")).agg(
        F.count("*").alias("n"), F.max("loaded_at").alias("last"), F.bit_xor(delivery).alias("content")
    )
    batches, digest = [], ""
    for r in rows.orderBy("batch").collect():
        digest = hashlib.sha256(f"{digest}/{r['batch']}/{r['n']}/{r['last']}/{r['content']}".encode()).hexdigest()
        batches.append((r["batch"], digest))
    return batches


def load_in_batches(
    raw: DataFrame,
    target_path: str,
    batch_days: int = 1,
    stop_after: int | None = None,
) -> list[int]:
    """Upsert readings into ``target_path`` one arrival batch at a time.

    Batches are taken in ascending ``loaded_at``. Each batch keeps its first
    deliveries whose reading id is not in an earlier batch and writes them as its
    own partition (``load_batch``), replacing that partition only, then records
    the batch in ``_commits`` with a digest of all deliveries up to it. A rerun
    skips the batches whose digest is on record. When more readings have arrived
    in a batch since, that batch and all after it are redone, and so is a batch
    stopped before its commit; a stopped or repeated load neither loses nor
    double counts rows. Rows without a time go to ``quarantine``. Returns the
    batches committed by this call; ``stop_after`` ends the run after that many.
    """
    spark = raw.sparkSession
    clean_path = f"{target_path}/clean"
    quarantine_path = f"{target_path}/quarantine"
    log_path = f"{target_path}/_commits"
    done = _committed(spark, log_path)
    committed_now: list[int] = []
    for position, (batch, digest) in enumerate(_arrivals(raw, batch_days)):
        if (batch, digest) in done:
            continue
        start = EPOCH + dt.timedelta(days=batch * batch_days)
        loaded = F.col("loaded_at")
        rows = raw.where((loaded >= ntz(start)) & (loaded < ntz(start + dt.timedelta(days=batch_days))))
        fresh = clean_readings(rows)
        if position:
            earlier = spark.read.parquet(clean_path).where(F.col("load_batch") < batch).select("reading_id")
            fresh = fresh.join(earlier, "reading_id", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{clean_path}/load_batch={batch}")
        quarantined(rows).write.mode("overwrite").parquet(f"{quarantine_path}/load_batch={batch}")
        spark.createDataFrame([(batch, digest)], "batch long, digest string").write.mode("append").parquet(log_path)
        committed_now.append(batch)
        if stop_after is not None and len(committed_now) >= stop_after:
            break
    return committed_now
