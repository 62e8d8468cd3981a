"""Ordered per-well operations: previous reading, forward fill, rolling frames and smoothing.

Each well's readings are ordered by (reading_time, reading_id). A window
partitioned by well alone would send a whole well to one task, and one well
may hold a large share of all readings, so the operations here split wells:

* Look-back by one row and forward fill run in (well, hour) segments. Each
  segment's last row is carried into the next segment through a small
  per-(well, hour) table, so a value can come from any earlier segment.
* Fixed-size frames (rolling statistics, rolling slopes, centred sums) give
  each reading a position in its well (row counts summed over earlier
  segments plus the row number within the segment) and run in chunks of
  ``chunk_rows`` positions. The few rows a frame needs from a neighbouring
  chunk are copied into it as halo rows and dropped after the frame is
  evaluated.

A segment holds at most an hour of one well's readings, so its size is
bounded by the sensor's cadence whatever the share of the well.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql.window import Window

from pumpwatch.functions.time import minutes_between, seconds_between
from pumpwatch.session import staged

ORDER = ("reading_time", "reading_id")
CHUNK_ROWS = 1_000_000
SEGMENT = "1 hour"
MAX_GAP_MINUTES = 1440.0
SORTED_VALUES = 100_000  # distinct values that a median is picked from in one sort
HISTOGRAM_BINS = 1000


def _segment(readings: DataFrame) -> DataFrame:
    """Add the ordering segment ``_seg`` (the hour of the reading)."""
    return readings.withColumn("_seg", F.window("reading_time", SEGMENT).start)


def _segment_window() -> Window:
    return Window.partitionBy("well", "_seg").orderBy(*ORDER)


def _carry_from_earlier_segments(last_rows: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Per (well, segment): ``values`` taken from the latest earlier segment's last row."""
    earlier = Window.partitionBy("well").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    return last_rows.select(
        "well", "_seg", *[F.last(expr, ignorenulls=True).over(earlier).alias(name) for name, expr in values.items()]
    )


def ordered(readings: DataFrame, lag_columns: list[str] | None = None, positions: bool = False) -> DataFrame:
    """One ordered pass over (well, segment) partitions adding previous values and positions.

    With ``lag_columns`` it adds ``prev_reading_time`` and ``prev_<c>``, the
    values of the well's preceding reading (nulls for the first reading); with
    ``positions`` it adds ``pos``, the 0-based index of the reading in its
    well. Both come from one sort of the rows by (well, segment, time, id) plus
    a small per-(well, segment) table of row counts and last rows, carried
    across segments with a window over segments.
    """
    wanted = ["reading_time", *(lag_columns or [])]
    by_segment = _segment(readings)
    w = _segment_window()
    rows = by_segment.withColumn("_rn", F.row_number().over(w)).withColumn("_is_last", F.lead("reading_id").over(w).isNull())
    if lag_columns is not None:
        rows = rows.withColumns({f"_lag_{c}": F.lag(c).over(w) for c in wanted})
    per_segment = rows.where("_is_last").select("well", "_seg", F.col("_rn").alias("_n"), F.struct(*wanted).alias("_row"))
    earlier = Window.partitionBy("well").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    info = per_segment.select(
        "well",
        "_seg",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.last("_row", ignorenulls=True).over(earlier).alias("_carry"),
    )
    joined = rows.join(info, ["well", "_seg"], "left")
    extra = {}
    if lag_columns is not None:
        first_of_segment = F.col("_lag_reading_time").isNull()
        extra.update(
            {f"prev_{c}": F.when(first_of_segment, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")) for c in wanted}
        )
    if positions:
        extra["pos"] = (F.col("_offset") + F.col("_rn") - 1).cast("long")
    drop = ["_seg", "_rn", "_is_last", "_offset", "_carry"] + ([f"_lag_{c}" for c in wanted] if lag_columns is not None else [])
    return joined.withColumns(extra).drop(*drop)


def with_previous(readings: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``prev_reading_time`` and ``prev_<c>``: values of the well's preceding reading."""
    return ordered(readings, columns)


def forward_fill(readings: DataFrame, columns: list[str]) -> DataFrame:
    """Each null in ``columns`` takes the well's latest earlier non-null value, however old.

    Readings are sorted once, filled within their segments and stored. Only those that
    still have a gap then meet the values of earlier segments; the others stay in place.
    """
    w = _segment_window()
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    within = {c: F.last(c, ignorenulls=True).over(upto) for c in columns}
    filled = staged(_segment(readings).withColumns({**within, "_is_last": F.lead("reading_id").over(w).isNull()}), "filled-segments")
    carry = _carry_from_earlier_segments(filled.where("_is_last"), {f"_carry_{c}": F.col(c) for c in columns})
    gap = reduce(or_, [F.col(c).isNull() for c in columns])
    carried = filled.where(gap).join(carry, ["well", "_seg"], "left").withColumns({c: F.coalesce(c, f"_carry_{c}") for c in columns})
    return filled.where(~gap).select(*readings.columns).unionByName(carried.select(*readings.columns))


def with_positions(readings: DataFrame) -> DataFrame:
    """Add ``pos``, the 0-based index of each reading within its well's order."""
    return ordered(readings, None, positions=True)


def positions_by_id(rows: DataFrame) -> DataFrame:
    """Add ``pos``, the 0-based index of each row within its well in the order of ``reading_id``, for rows without times.

    Rows are dealt out by ranges of (well, id), so a large well is spread over several tasks.
    """
    order = ["well", "reading_id"]
    placed = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "placed")
    # The id holds the number of the range above its lower 33 bits and the place in it below.
    placed = placed.withColumns({"_range": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))})
    parts = placed.groupBy("well", "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("well").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("well", "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    return placed.join(offsets, ["well", "_range"]).select(*rows.columns, (F.col("_at") + F.col("_offset")).alias("pos"))


def with_chunks(positioned: DataFrame, before: int | Column, after: int | Column, chunk_rows: int | Column = CHUNK_ROWS) -> DataFrame:
    """Assign ``_chunk`` and copy the rows a frame of (before, after) rows needs as ``_halo`` rows.

    A row at position p is read by frames of chunks floor((p - after) / C)
    to floor((p + before) / C); it is its own chunk's row and a halo row in
    the others.
    """
    size = F.lit(chunk_rows)
    own = F.floor(F.col("pos") / size)
    first = F.greatest(F.floor((F.col("pos") - after) / size), F.lit(0))
    last = F.floor((F.col("pos") + before) / size)
    exploded = positioned.withColumn("_chunk", F.explode(F.sequence(first, last)))
    return exploded.withColumn("_halo", F.col("_chunk") != own)


def _chunk_window() -> Window:
    return Window.partitionBy("well", "_chunk").orderBy("pos")


def rolling_stats(readings: DataFrame, columns: list[str], rows: int = 24, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Mean and sample standard deviation of each column over the last ``rows`` readings.

    Nulls are skipped; the deviation is null with fewer than two values.
    """
    chunks = with_chunks(with_positions(readings), rows - 1, 0, chunk_rows)
    frame = _chunk_window().rowsBetween(-(rows - 1), 0)
    stats = {}
    for c in columns:
        stats[f"{c}_rolling_mean_{rows}"] = F.avg(c).over(frame)
        stats[f"{c}_rolling_std_{rows}"] = F.stddev_samp(c).over(frame)
    return chunks.withColumns(stats).where(~F.col("_halo")).drop("_chunk", "_halo")


def rolling_slope3(readings: DataFrame, column: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Least-squares slope per second of ``column`` over each reading and the two before it.

    0.0 for a well's first two readings; null when one of the three values is
    null or all three times are equal. Times are measured from the current
    reading, which keeps the arithmetic well conditioned.
    """
    chunks = with_chunks(with_positions(readings), 2, 0, chunk_rows)
    w = _chunk_window()
    xs = [seconds_between(F.col("reading_time"), F.lag("reading_time", lag).over(w)) for lag in (2, 1)] + [F.lit(0.0)]
    ys = [F.lag(column, 2).over(w), F.lag(column, 1).over(w), F.col(column)]
    x_mean = (xs[0] + xs[1] + xs[2]) / 3.0
    y_mean = (ys[0] + ys[1] + ys[2]) / 3.0
    sxy = sum(((x - x_mean) * (y - y_mean) for x, y in zip(xs, ys)), F.lit(0.0))
    sxx = sum(((x - x_mean) * (x - x_mean) for x in xs), F.lit(0.0))
    slope = F.when(F.col("pos") < 2, F.lit(0.0)).when(sxx != 0, sxy / sxx)
    return chunks.withColumn("slope_3", slope).where(~F.col("_halo")).drop("_chunk", "_halo")


def rolling_slope(
    readings: DataFrame, column: str, rows: int = 3, chunk_rows: int = CHUNK_ROWS, closed_form: bool = True
) -> DataFrame:
    """Least-squares slope per second of ``column`` over each reading and the ``rows - 1`` before it.

    0.0 for a well's first ``rows - 1`` readings; null when a value in the
    frame is null or all its times are equal. Times are measured from the
    first reading of the chunk. Readings without times are taken in the order of their
    ids, and the slope is per reading. Without the column they are returned as they are.
    """
    if column not in readings.columns:
        return readings
    timed = "reading_time" in readings.columns
    if rows == 3 and closed_form and timed:
        return rolling_slope3(readings, column, chunk_rows)
    chunks = with_chunks(with_positions(readings) if timed else positions_by_id(readings), rows - 1, 0, chunk_rows)
    w = _chunk_window()
    frame = w.rowsBetween(-(rows - 1), 0)
    origin = F.min("reading_time" if timed else "pos").over(Window.partitionBy("well", "_chunk"))
    with_x = chunks.withColumn("_x", seconds_between(origin, F.col("reading_time")) if timed else F.col("pos") - origin)
    slope = (
        F.when(F.col("pos") < rows - 1, F.lit(0.0))
        .when(F.count(column).over(frame) == rows, F.regr_slope(F.col(column), F.col("_x")).over(frame))
    )
    return with_x.withColumn(f"slope_{rows}", slope).where(~F.col("_halo")).drop("_chunk", "_halo", "_x")


def rate_of_change(readings: DataFrame, column: str = "rate", out: str = "roc", positions: bool = False) -> DataFrame:
    """Change of ``column`` per minute since the well's previous reading.

    0.0 for the first reading, across gaps outside (0, 1440] minutes, when
    either value is null or the result is not finite. With ``positions`` the
    reading's position in its well (``pos``) and the gap in minutes
    (``gap_min``) are kept as well.
    """
    prev = ordered(readings, [column], positions=positions)
    gap = minutes_between(F.col("prev_reading_time"), F.col("reading_time"))
    if positions:
        prev = prev.withColumn("gap_min", gap)
    change = F.try_divide(F.col(column) - F.col(f"prev_{column}"), gap)
    usable = (gap > 0) & (gap <= MAX_GAP_MINUTES) & change.isNotNull() & (F.abs(change) < F.lit(float("inf")))
    return prev.withColumn(out, F.when(usable, change).otherwise(F.lit(0.0))).drop(
        "prev_reading_time", f"prev_{column}"
    )


def gaps(readings: DataFrame) -> DataFrame:
    """Consecutive reading pairs of each well: gap_start, gap_end and gap seconds."""
    prev = with_previous(readings, [])
    return prev.where(F.col("prev_reading_time").isNotNull()).select(
        "well",
        F.col("prev_reading_time").alias("gap_start"),
        F.col("reading_time").alias("gap_end"),
        seconds_between(F.col("prev_reading_time"), F.col("reading_time")).alias("gap_s"),
    )


def exact_medians(rows: DataFrame, value: str, key: str = "well") -> DataFrame:
    """(key, median) of the finite values of each key: the middle one, or the mean of the two in the middle.

    Equal values are counted first. While a key has more than ``SORTED_VALUES`` distinct
    values left, they are counted in ``HISTOGRAM_BINS`` ranges, and only the range that
    holds the middle is looked into further. So no key is ever sorted as a whole.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, F.col(value).cast("double").alias("value")).agg(F.count("*").alias("times"))
    counts = staged(counts, "value-counts")
    extent = [F.sum("times").alias("times"), F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("distinct")]
    total = F.col("times")
    middles = F.posexplode(F.array(F.floor((total + 1) / 2), F.floor(total / 2) + 1)).alias("side", "rank")
    # Where each of the two middle values lies, and its rank among the values there.
    places = staged(counts.groupBy(key).agg(*extent).select(key, middles, "low", "high", "distinct"), "medians")

    def inside() -> DataFrame:
        return counts.join(places.drop("distinct"), key).where(F.col("value").between(F.col("low"), F.col("high")))

    while (places.agg(F.max("distinct")).first()[0] or 0) > SORTED_VALUES:
        step = F.floor(F.try_divide(F.col("value") - F.col("low"), (F.col("high") - F.col("low")) / HISTOGRAM_BINS))
        bins = inside().groupBy(key, "side", "rank", F.coalesce(step, F.lit(0)).alias("bin")).agg(*extent)
        before = F.sum("times").over(Window.partitionBy(key, "side").orderBy("bin")) - F.col("times")
        left = bins.withColumn("rank", F.col("rank") - before).where((F.col("rank") > 0) & (F.col("rank") <= F.col("times")))
        places = staged(left.select(key, "side", "rank", "low", "high", "distinct"), "medians")
    seen = F.sum("times").over(Window.partitionBy(key, "side").orderBy("value"))
    reached = inside().withColumn("seen", seen).where(F.col("seen") >= F.col("rank"))
    return reached.groupBy(key, "side").agg(F.min("value").alias("value")).groupBy(key).agg(F.avg("value").alias("median"))


def smoothing_width(gaps_min: DataFrame, minutes: float = 30.0) -> DataFrame:
    """Per well: width n = max(1, floor(minutes / m)), m the exact median of ``gap_min`` (0 read as 1)."""
    m = F.when(F.col("median") == 0, F.lit(1.0)).otherwise(F.col("median"))
    return exact_medians(gaps_min, "gap_min").select("well", F.greatest(F.lit(1), F.floor(F.lit(minutes) / m)).cast("int").alias("n"))


def centred_mean(
    positioned: DataFrame, column: str, widths: DataFrame, out: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Centred moving sum over n positions divided by n, n per well; outside the well counts 0.

    Position i sums i - n//2 to i + (n-1)//2, as the difference of two running
    totals of its chunk, so the cost doesn't depend on the width. Chunks are at least
    as long as the well's width, which bounds the copied rows.
    """
    n = F.coalesce(F.col("_n"), F.lit(1))
    with_n = positioned.join(widths.select("well", F.col("n").alias("_n")), "well", "left").withColumn("_n", n.cast("long"))
    before, after = F.floor(F.col("_n") / 2), F.floor((F.col("_n") - 1) / 2)
    chunks = with_chunks(with_n, before, after, F.greatest(F.lit(chunk_rows), F.col("_n")))
    kept = positioned.columns

    def smooth(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("pos")
        width = chunk["_n"][0].as_py()
        # Extended precision keeps the difference of two long totals exact to a double.
        totals = np.concatenate([[0], np.cumsum(chunk[column].to_numpy().astype(np.longdouble))])
        at = np.arange(len(chunk))
        sums = totals[np.minimum(at + (width - 1) // 2 + 1, len(chunk))] - totals[np.maximum(at - width // 2, 0)]
        smoothed = chunk.select(kept).append_column(out, pa.array((sums / width).astype(np.float64)))
        return smoothed.filter(pa.compute.invert(chunk["_halo"]))

    schema = StructType([*positioned.schema.fields, StructField(out, DoubleType())])
    return chunks.groupBy("well", "_chunk").applyInArrow(smooth, schema)
