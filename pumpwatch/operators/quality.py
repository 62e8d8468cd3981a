"""Data quality and coverage reports over raw and cleaned inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.text import parse_day_month_year, parse_dirty_number, strip_spaces
from pumpwatch.schema import CHANNELS, PRODUCTION_TEXT_FIELDS

LATE_AFTER_DAYS = 1


def readings_quality(raw: DataFrame) -> DataFrame:
    """Per well: rows, distinct readings, repeats, missing times, late loads and missing values.

    Each reading is first reduced to one row (its copies, earliest load
    time, and whether any copy misses a value), then counted per well.
    """
    per_reading = raw.groupBy("well", "reading_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("reading_time").isNull()).alias("_no_time"),
        F.min("reading_time").alias("reading_time"),
        F.min("loaded_at").alias("loaded_at"),
        *[F.max(F.col(c).isNull() | F.isnan(c)).alias(f"_miss_{c}") for c in CHANNELS],
    )
    # Late when the first load came more than a day after a copy's reading time;
    # the earliest reading time is the one that decides.
    late = F.col("loaded_at") > F.col("reading_time") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAY")
    return per_reading.groupBy("well").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_readings"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("n_repeated"),
        F.count(F.when(F.col("_no_time"), 1)).alias("n_null_time"),
        F.count(F.when(late, 1)).alias("n_late"),
        *[F.count(F.when(F.col(f"_miss_{c}"), 1)).alias(f"{c}_missing") for c in CHANNELS],
    )


def production_quality(lines: DataFrame) -> DataFrame:
    """Per uploaded file: lines, header repeats, blank lines, undated lines, repeated days, unreadable water cuts."""
    blank = F.lit(True)
    for c in PRODUCTION_TEXT_FIELDS:
        blank = blank & F.coalesce(strip_spaces(F.col(c)) == "", F.lit(True))
    date = parse_day_month_year(F.col("prod_date"))
    tagged = lines.select(
        "source_file",
        (F.col("prod_date") == "Date").alias("_header"),
        blank.alias("_blank"),
        date.alias("_date"),
        parse_dirty_number(F.col("wc")).alias("_wc"),
    )
    return tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_header"), 1)).alias("n_header"),
        F.count(F.when(F.col("_blank"), 1)).alias("n_blank"),
        F.count(F.when(F.col("_date").isNull(), 1)).alias("n_undated"),
        (F.count("_date") - F.count_distinct("_date")).alias("n_repeated_days"),
        F.count(F.when(F.col("_date").isNotNull() & F.col("_wc").isNull(), 1)).alias("n_wc_missing"),
    )


def register_mismatch(raw: DataFrame, wells: DataFrame) -> DataFrame:
    """Wells in exactly one of readings and the register, with their distinct reading counts."""
    seen = raw.groupBy("well").agg(F.count_distinct("reading_id").alias("n_readings"))
    registered = wells.select("well").distinct().withColumn("_registered", F.lit(True))
    both = seen.join(registered, "well", "full_outer")
    return both.where(F.col("n_readings").isNull() | F.col("_registered").isNull()).select(
        "well",
        F.when(F.col("_registered").isNull(), "readings_only").otherwise("register_only").alias("side"),
        F.coalesce(F.col("n_readings"), F.lit(0)).cast("long").alias("n_readings"),
    )
