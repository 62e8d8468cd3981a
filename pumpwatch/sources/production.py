"""Daily production sheets: typed parsing, first-line-per-day lookup and idempotent merges.

Sheets arrive as uploaded text: names typed by hand, a non-breaking space after
every value, thousands separators, repeated header lines, TOTAL lines, blank
lines and corrections further down the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.text import parse_day_month_year, parse_dirty_number, strip_spaces, well_key
from pumpwatch.schema import PRODUCTION_NUMBERS

PRODUCTION_COLUMNS = ["entry_id", "well", "prod_date", "wellhead_pressure", "choke"] + [
    c for c in PRODUCTION_NUMBERS if c != "wellhead_pressure"
] + ["remarks"]

DAILY_COLUMNS = ["well", "prod_date", "entry_id", "watercut", "hours_on", "oil", "water", "gross", "gas", "n_lines"]


def parse_production(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed production rows, one per line whose date parses, with the columns ``keep`` as they are.

    Repeated headers, TOTAL lines and blank lines carry no date and drop out.
    """
    typed = lines.select(
        "entry_id",
        well_key(F.col("well")).alias("well"),
        parse_day_month_year(F.col("prod_date")).alias("prod_date"),
        *[parse_dirty_number(F.col(src)).alias(dst) for dst, src in PRODUCTION_NUMBERS.items()],
        strip_spaces(F.col("choke")).alias("choke"),
        "remarks",
        *keep,
    )
    return typed.where(F.col("prod_date").isNotNull()).select(*keep, *PRODUCTION_COLUMNS)


def day_watercut(lines: DataFrame) -> DataFrame:
    """Water cut of each well and day from the day's first line (smallest entry_id).

    The first line wins even when its water cut is unreadable.
    """
    typed = parse_production(lines)
    return typed.groupBy("well", "prod_date").agg(
        F.min_by("watercut", "entry_id").alias("watercut")
    )


_DAILY_VALUES = ["watercut", "hours_on", "oil", "water", "gross", "gas"]


def _as_daily(typed: DataFrame) -> DataFrame:
    return typed.groupBy("well", "prod_date").agg(
        F.min(F.struct("entry_id", *_DAILY_VALUES)).alias("_kept"),
        F.array_sort(F.collect_set("entry_id")).alias("entry_ids"),
    )


def merge_daily(existing: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge production lines into the daily table: one row per well and day.

    The kept line of a day is its smallest entry_id; a later line never replaces
    it. The table carries the entry ids merged so far, so merging the same lines
    again changes nothing and batches may come in any order.
    """
    batch = _as_daily(parse_production(lines))
    if existing is not None:
        prior = existing.select(
            "well",
            "prod_date",
            F.struct("entry_id", *_DAILY_VALUES).alias("_kept"),
            "entry_ids",
        )
        batch = (
            batch.unionByName(prior)
            .groupBy("well", "prod_date")
            .agg(
                F.min("_kept").alias("_kept"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("entry_ids")))).alias("entry_ids"),
            )
        )
    return batch.select(
        "well",
        "prod_date",
        *[F.col(f"_kept.{c}").alias(c) for c in ["entry_id"] + _DAILY_VALUES],
        F.size("entry_ids").cast("long").alias("n_lines"),
        "entry_ids",
    )
