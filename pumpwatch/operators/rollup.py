"""Roll-ups of 30-minute window statuses into 3-hour blocks, days and well summaries.

Window statuses are small next to the readings (one row per well and half
hour). Block and day tie-breaks need counts per block and per calendar day, so
the statuses are hash-partitioned once by (well, day); every later aggregate
and window in this module partitions by keys that include both, and so reuses
that single exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pumpwatch.functions.status import severity
from pumpwatch.functions.time import floor_time, format_timestamp
from pumpwatch.operators.windows import THREE_HOURS

RUNNING_LABEL = "Running"
SHUT_IN_LABEL = "Shut-in"
BLOCK_HOURS = 3


def status_counts(statuses: DataFrame) -> DataFrame:
    """Windows per well, 3-hour block and status, with block and day totals.

    Columns: well, day, block_start, block_end, status, n (windows of the
    status in the block), first_window, day_n (windows of the status over
    the block's day), block_n (all windows of the block).
    """
    blocks = statuses.withColumn("block_start", floor_time(F.col("window_start"), THREE_HOURS)).withColumn(
        "day", F.to_date("block_start")
    )
    per_status = (
        blocks.repartition("well", "day")
        .groupBy("well", "day", "block_start", "status")
        .agg(F.count(F.lit(1)).alias("n"), F.min("window_start").alias("first_window"))
    )
    by_day = Window.partitionBy("well", "day", "status")
    by_block = Window.partitionBy("well", "day", "block_start")
    return per_status.select(
        "well",
        "day",
        "block_start",
        (F.col("block_start") + F.expr(f"INTERVAL {BLOCK_HOURS} HOURS")).alias("block_end"),
        "status",
        "n",
        "first_window",
        F.sum("n").over(by_day).alias("day_n"),
        F.sum("n").over(by_block).alias("block_n"),
        F.sum(F.when(F.col("status") != RUNNING_LABEL, F.col("n")).otherwise(0)).over(by_block).alias("block_faults"),
        F.sum(F.when(F.col("status") == SHUT_IN_LABEL, F.col("n")).otherwise(0)).over(by_block).alias("block_shut_in"),
    )


def _top(counts: DataFrame, *order) -> DataFrame:
    pick = Window.partitionBy("well", "day", "block_start").orderBy(*order)
    return counts.withColumn("_rank", F.row_number().over(pick)).where(F.col("_rank") == 1).drop("_rank")


def dominant_status(statuses: DataFrame) -> DataFrame:
    """Dominant status per 3-hour block, with the app's tie rules.

    Most windows in the block; ties go to the status with more windows that
    day, then the higher severity, then the earliest first window.
    """
    top = _top(
        status_counts(statuses),
        F.col("n").desc(),
        F.col("day_n").desc(),
        severity(F.col("status")).desc(),
        F.col("first_window").asc(),
    )
    return top.select(
        "well",
        "day",
        "block_start",
        "block_end",
        F.col("status").alias("dominant_status"),
        F.col("block_faults").cast("long").alias("non_running_count"),
        F.col("block_n").cast("long").alias("n_windows"),
    )


def modal_status(statuses: DataFrame) -> DataFrame:
    """Plain most frequent status per 3-hour block; ties to the earliest first window."""
    top = _top(status_counts(statuses), F.col("n").desc(), F.col("first_window").asc())
    return top.select(
        "well",
        "block_start",
        "block_end",
        F.col("status").alias("modal_status"),
        F.col("block_n").cast("long").alias("n_windows"),
    )


def majority_status(statuses: DataFrame) -> DataFrame:
    """The notebook's block status.

    Shut-in when Shut-in holds more than half the block. Otherwise, with the
    Shut-in windows set aside, the most frequent fault (ties: more windows
    that day, then earliest) when faults fill at least half the rest, else
    Running.
    """
    counts = status_counts(statuses)
    faults = counts.where(~F.col("status").isin(RUNNING_LABEL, SHUT_IN_LABEL))
    leading = _top(faults, F.col("n").desc(), F.col("day_n").desc(), F.col("first_window").asc()).select(
        "well", "day", "block_start", F.col("status").alias("leading_fault")
    )
    blocks = counts.select("well", "day", "block_start", "block_end", "block_n", "block_faults", "block_shut_in").distinct()
    rest = F.col("block_n") - F.col("block_shut_in")
    faults_in_rest = F.col("block_faults") - F.col("block_shut_in")
    status = (
        F.when(F.col("block_shut_in") * 2 > F.col("block_n"), F.lit(SHUT_IN_LABEL))
        .when((faults_in_rest > 0) & (faults_in_rest * 2 >= rest), F.col("leading_fault"))
        .otherwise(F.lit(RUNNING_LABEL))
    )
    return blocks.join(leading, ["well", "day", "block_start"], "left").select(
        "well",
        "block_start",
        "block_end",
        status.alias("majority_status"),
        F.col("block_n").cast("long").alias("n_windows"),
    )


def events(dominant: DataFrame) -> DataFrame:
    """Blocks whose dominant status is not Running, as event bands."""
    return dominant.where(F.col("dominant_status") != RUNNING_LABEL).select(
        "well", "day", "block_start", "block_end", F.col("dominant_status").alias("status")
    )


def daily_events(dominant: DataFrame) -> DataFrame:
    """Per well and day with events: their number and most frequent status."""
    per_status = events(dominant).groupBy("well", "day", "status").agg(
        F.count(F.lit(1)).alias("n"), F.min("block_start").alias("first_block")
    )
    pick = Window.partitionBy("well", "day").orderBy(F.col("n").desc(), F.col("first_block").asc())
    return (
        per_status.withColumn("_rank", F.row_number().over(pick))
        .withColumn("n_events", F.sum("n").over(Window.partitionBy("well", "day")))
        .where(F.col("_rank") == 1)
        .select("well", "day", F.col("n_events").cast("long").alias("n_events"), "status")
    )


def status_distribution(dominant: DataFrame) -> DataFrame:
    """Share of each dominant status among a well's blocks and among its non-Running blocks."""
    per_status = dominant.groupBy("well", F.col("dominant_status").alias("status")).agg(
        F.count(F.lit(1)).alias("n_blocks")
    )
    per_well = Window.partitionBy("well")
    total = F.sum("n_blocks").over(per_well)
    faults = F.sum(F.when(F.col("status") != RUNNING_LABEL, F.col("n_blocks"))).over(per_well)
    return per_status.select(
        "well",
        "status",
        "n_blocks",
        (F.lit(100.0) * F.col("n_blocks") / total).alias("pct_all"),
        F.when(F.col("status") != RUNNING_LABEL, F.lit(100.0) * F.col("n_blocks") / faults).alias("pct_non_running"),
    )


ADVISED_STATUSES = ("Low PI", "Shut-in")
SUMMARY_HEADING = "Recommendations:"


def recommendation_summary(dominant: DataFrame, vocabulary: DataFrame, advised=ADVISED_STATUSES) -> DataFrame:
    """One advice text per well with events, its statuses most frequent first.

    Only the ``advised`` statuses carry a line '- <label>: <advice>'; a well
    whose events have none of them gets an empty summary.
    """
    per_status = events(dominant).groupBy("well", "status").agg(
        F.count(F.lit(1)).alias("n"), F.min("block_start").alias("first_block")
    )
    advice = vocabulary.select(F.col("label").alias("status"), "advice")
    lines = per_status.join(advice, "status", "left").select(
        "well",
        F.when(
            F.col("status").isin(*advised),
            F.struct(
                (-F.col("n")).alias("order_n"),
                F.col("first_block").alias("order_first"),
                F.concat(F.lit("- "), F.col("status"), F.lit(": "), F.coalesce(F.col("advice"), F.lit(""))).alias("line"),
            ),
        ).alias("item"),
    )
    grouped = lines.groupBy("well").agg(F.array_sort(F.collect_list("item")).alias("items"))
    text = F.array_join(F.transform("items", lambda x: x["line"]), "\n")
    return grouped.select(
        "well",
        F.when(F.size("items") > 0, F.concat(F.lit(SUMMARY_HEADING + "\n"), text)).otherwise(F.lit("")).alias("summary"),
    )


EN_DASH = "–"


def band_labels(dominant: DataFrame) -> DataFrame:
    """'YYYY-MM-DD HH:MM:SS–HH:MM:SS: status' for each event band."""
    ev = events(dominant)
    label = F.concat(
        format_timestamp(F.col("block_start")),
        F.lit(EN_DASH),
        F.date_format("block_end", "HH:mm:ss"),
        F.lit(": "),
        F.col("status"),
    )
    return ev.select("well", "block_start", label.alias("label"))


def episodes(dominant: DataFrame) -> DataFrame:
    """Runs of back-to-back event blocks with one status, merged per well.

    Blocks of a well are few (eight a day), so ordering them per well is cheap.
    """
    ev = events(dominant)
    order = Window.partitionBy("well").orderBy("block_start")
    starts = (
        (F.lag("block_end").over(order) != F.col("block_start"))
        | (F.lag("status").over(order) != F.col("status"))
        | F.lag("block_end").over(order).isNull()
    )
    numbered = ev.withColumn("_new", starts.cast("int")).withColumn(
        "_episode", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("well", "_episode").agg(
        F.first("status").alias("status"),
        F.min("block_start").alias("episode_start"),
        F.max("block_end").alias("episode_end"),
        F.count(F.lit(1)).alias("n_blocks"),
    ).select("well", "status", "episode_start", "episode_end", "n_blocks")


def top_wells(dominant: DataFrame, k: int = 10) -> DataFrame:
    """The k wells with the most event blocks (ties to the smaller name), ranked."""
    per_well = dominant.groupBy("well").agg(
        F.count(F.when(F.col("dominant_status") != RUNNING_LABEL, 1)).alias("n_event_blocks"),
        F.count(F.lit(1)).alias("n_blocks"),
    )
    leaders = per_well.where(F.col("n_event_blocks") > 0).orderBy(F.col("n_event_blocks").desc(), "well").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_event_blocks").desc(), "well"))
    return leaders.select(rank.cast("int").alias("rank"), "well", "n_event_blocks", "n_blocks")
