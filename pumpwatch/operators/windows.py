"""Tumbling-window aggregates of sensor readings.

All per-window statistics of a width are computed in one grouped aggregate, so
a single shuffle serves means, least-squares slopes and the variation flag alike.
It carries the readings: a window holds few of them, and partial aggregates of all
the statistics would take several times their size. Dense grids add the empty windows from a per-well
spine of window starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.time import floor_time, seconds_between
from pumpwatch.schema import CHANNELS, SLOPES, VARIATION_CHANNELS

HALF_HOUR = "30 minutes"
THREE_HOURS = "3 hours"


def mean_columns(channels=CHANNELS) -> list[str]:
    return [f"mean_{c}" for c in channels]


def slope(y: str, x: str) -> Column:
    """Aggregate: least-squares slope of ``y`` against ``x``, null unless its non-null values span two values of ``x``.

    The guard is exact; merged partial sums of equal ``x`` would leave a tiny spread and a huge slope.
    """
    seen = F.when(F.col(y).isNotNull(), F.col(x))
    return F.when(F.min(seen) < F.max(seen), F.regr_slope(F.col(y), F.col(x)))


def window_aggregates(
    readings: DataFrame,
    width: str = HALF_HOUR,
    key: str = "window_start",
    means: bool = True,
    slopes: bool = True,
    variation: bool = False,
) -> DataFrame:
    """One row per well and non-empty window of ``width``.

    Columns: ``n_readings``; ``mean_<channel>`` over non-null values;
    ``slope_*``, the least-squares slope per second of each channel against
    the offset from the window start (null with fewer than two distinct
    times); ``varies``, true when a pressure, temperature, vibration or rate
    channel takes two distinct values in the window.

    Readings with a column ``day`` are also grouped by it if no window crosses midnight:
    the groups are the same, and a table bucketed by well and day needs no shuffle.
    """
    start = floor_time(F.col("reading_time"), width)
    within = ["day"] if "day" in readings.columns and 86400 % width_seconds(width) == 0 else []
    binned = readings.withColumn(key, start)
    binned = binned if within else binned.repartition("well", key)
    binned = binned.withColumn("_x", seconds_between(F.col(key), F.col("reading_time")))
    aggs = [F.count(F.lit(1)).alias("n_readings")]
    if means:
        aggs += [F.avg(c).alias(f"mean_{c}") for c in CHANNELS]
    if slopes:
        aggs += [slope(c, "_x").alias(name) for name, c in SLOPES.items()]
    if variation:
        flags = [F.coalesce(F.min(c) < F.max(c), F.lit(False)) for c in VARIATION_CHANNELS]
        varies = flags[0]
        for flag in flags[1:]:
            varies = varies | flag
        aggs.append(varies.alias("varies"))
    return binned.groupBy("well", *within, key).agg(*aggs).drop(*within)


def dense_grid(sparse: DataFrame, width: str, key: str) -> DataFrame:
    """Every window of ``width`` from each well's first to last non-empty one.

    The spine is generated per well from two numbers (first and last start),
    so it is small and its size depends on the time span, not the data volume.
    Empty windows get ``n_readings`` 0 and null statistics.
    """
    step = F.expr(f"INTERVAL {width}")
    spine = sparse.groupBy("well").agg(F.min(key).alias("_lo"), F.max(key).alias("_hi")).select(
        "well", F.explode(F.sequence("_lo", "_hi", step)).alias(key)
    )
    dense = spine.join(sparse, ["well", key], "left")
    if "n_readings" in sparse.columns:
        dense = dense.withColumn("n_readings", F.coalesce(F.col("n_readings"), F.lit(0).cast("long")))
    return dense


def window_means(readings: DataFrame, width: str = HALF_HOUR, key: str = "window_start") -> DataFrame:
    """Dense grid of per-channel window means."""
    sparse = window_aggregates(readings, width, key, means=True, slopes=False)
    return dense_grid(sparse, width, key).select("well", key, "n_readings", *mean_columns())


def window_slopes(readings: DataFrame, min_readings: int = 1) -> DataFrame:
    """Per-second slopes of the seven sloped channels per non-empty 30-minute window.

    ``min_readings=2`` leaves out windows holding a single reading.
    """
    agg = window_aggregates(readings, means=False, slopes=True)
    if min_readings > 1:
        agg = agg.where(F.col("n_readings") >= min_readings)
    return agg.select("well", "window_start", "n_readings", *SLOPES)


def window_features(readings: DataFrame) -> DataFrame:
    """Means, slopes, reading count and variation flag of every non-empty 30-minute window."""
    return window_aggregates(readings, means=True, slopes=True, variation=True)


def resample(readings: DataFrame, channel: str, width: str = "1 hour", key: str = "hour_start") -> DataFrame:
    """Dense resampling of one channel: mean, sum, first and last value per bin.

    Over the bin's non-null values: the mean (null if none), the sum (0.0 if
    none), and the values with the earliest and latest time (ties to the
    smaller and larger reading id).
    """
    value = F.col(channel)
    order = F.when(value.isNotNull(), F.struct("reading_time", "reading_id"))
    sparse = readings.withColumn(key, floor_time(F.col("reading_time"), width)).groupBy("well", key).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(value).alias(f"{channel}_mean"),
        F.sum(value).alias(f"{channel}_sum"),
        F.min_by(value, order).alias(f"{channel}_first"),
        F.max_by(value, order).alias(f"{channel}_last"),
    )
    dense = dense_grid(sparse, width, key)
    return dense.withColumn(f"{channel}_sum", F.coalesce(F.col(f"{channel}_sum"), F.lit(0.0))).select(
        "well", key, "n_readings", f"{channel}_mean", f"{channel}_sum", f"{channel}_first", f"{channel}_last"
    )


def daily_trend(readings: DataFrame, channel: str = "rate") -> DataFrame:
    """Least-squares trend per hour of a channel per well and calendar day.

    x is hours since midnight. 0.0 when the day has fewer than two values of
    the channel; null when it has two or more, all at one time.
    """
    day = F.to_date("reading_time")
    x = seconds_between(F.col("day").cast("timestamp_ntz"), F.col("reading_time")) / F.lit(3600.0)
    with_x = readings.withColumn("day", day).withColumn("_x", x)
    agg = with_x.groupBy("well", "day").agg(
        F.count(channel).alias("n_points"),
        slope(channel, "_x").alias("_slope"),
    )
    return agg.select(
        "well",
        "day",
        "n_points",
        F.when(F.col("n_points") < 2, F.lit(0.0)).otherwise(F.col("_slope")).alias("slope_per_hour"),
    )


def daily_mean(readings: DataFrame, channel: str = "rate") -> DataFrame:
    """Mean and count of a channel's non-null values per well and calendar day."""
    return readings.groupBy("well", F.to_date("reading_time").alias("day")).agg(
        F.avg(channel).alias(f"mean_{channel}"),
        F.count(channel).alias(f"n_{channel}"),
    )


RESAMPLE_FUNCTIONS = ("mean", "sum", "first", "last")

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def width_seconds(width: str) -> int:
    """Seconds of a width written as '<n> <unit>' (seconds, minutes, hours or days)."""
    amount, unit = width.split()
    return int(amount) * _UNIT_SECONDS[unit.lower().rstrip("s")]


CALENDAR_UNITS = ("week", "month")


def period_end(ts: str | Column, unit: str) -> Column:
    """Last day of the calendar week (Monday to Sunday) or month holding a time or date."""
    if unit not in CALENDAR_UNITS:
        raise ValueError(f"unsupported calendar unit {unit!r}; use one of {CALENDAR_UNITS}")
    return F.last_day(ts) if unit == "month" else F.date_add(F.trunc(ts, "week"), 6)


def calendar_resample(readings: DataFrame, channel: str, units: tuple[str, ...] = CALENDAR_UNITS) -> DataFrame:
    """Dense resampling of one channel to calendar periods: mean, sum, first and last value.

    One row per well, unit and period from the well's first to its last with a reading,
    labelled by the period's last day (``period_end``). Values are as in :func:`resample`.
    Readings are added up by day first, so one pass serves all units.
    """
    value = F.col(channel)
    place = F.when(value.isNotNull(), F.struct("reading_time", "reading_id", value.alias("value")))
    days = readings.groupBy("well", F.to_date("reading_time").alias("_day")).agg(
        F.count("*").alias("n"), F.count(value).alias("values"), F.sum(value).alias("total"), F.min(place).alias("first"), F.max(place).alias("last")
    )
    units_of = F.explode(F.array(*[F.struct(F.lit(u).alias("unit"), period_end("_day", u).alias("period_end")) for u in units]))
    sparse = days.select("*", units_of.alias("_p")).groupBy("well", "_p.unit", "_p.period_end").agg(
        F.sum("n").alias("n_readings"),
        F.try_divide(F.sum("total"), F.sum("values")).alias(f"{channel}_mean"),
        F.sum("total").alias(f"{channel}_sum"),
        F.min("first")["value"].alias(f"{channel}_first"),
        F.max("last")["value"].alias(f"{channel}_last"),
    )
    ends = sparse.groupBy("well", "unit").agg(F.min("period_end").alias("_lo"), F.max("period_end").alias("_hi"))
    months = F.transform(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("INTERVAL 1 MONTH")), F.last_day)
    weeks = F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))
    spine = ends.select("well", "unit", F.explode(F.when(F.col("unit") == "month", months).otherwise(weeks)).alias("period_end"))
    dense = spine.join(sparse, ["well", "unit", "period_end"], "left")
    return dense.fillna(0, ["n_readings"]).fillna(0.0, [f"{channel}_sum"]).select(*sparse.columns)


def resample_channels(readings: DataFrame, width: str, how: str = "mean", channels=None) -> DataFrame:
    """Dense resampling of every channel with one function: mean, sum, first or last.

    Bins of a width that divides a day start at midnight; other widths (for
    example '7 hours') are counted from the midnight of each well's first
    reading. Empty bins are 0 for ``sum`` and null otherwise; ``first`` and
    ``last`` skip nulls (ties to the smaller and larger reading id). Any other
    function raises.
    """
    if how not in RESAMPLE_FUNCTIONS:
        raise ValueError(f"unsupported resampling function {how!r}; use one of {RESAMPLE_FUNCTIONS}")
    channels = list(channels or CHANNELS)
    step_s = width_seconds(width)
    if 86400 % step_s == 0:
        binned = readings.withColumn("bin_start", floor_time(F.col("reading_time"), width))
    else:
        origin = readings.groupBy("well").agg(F.to_date(F.min("reading_time")).cast("timestamp_ntz").alias("_origin"))
        offset = seconds_between(F.col("_origin"), F.col("reading_time"))
        start = F.col("_origin") + F.make_dt_interval(secs=F.floor(offset / step_s) * step_s)
        binned = readings.join(origin, "well").withColumn("bin_start", start).drop("_origin")
    order = lambda c: F.when(F.col(c).isNotNull(), F.struct("reading_time", "reading_id"))
    pick = {
        "mean": lambda c: F.avg(c),
        "sum": lambda c: F.sum(c),
        "first": lambda c: F.min_by(c, order(c)),
        "last": lambda c: F.max_by(c, order(c)),
    }[how]
    sparse = binned.groupBy("well", "bin_start").agg(F.count(F.lit(1)).alias("n_readings"), *[pick(c).alias(c) for c in channels])
    bounds = sparse.groupBy("well").agg(F.min("bin_start").alias("_lo"), F.max("bin_start").alias("_hi"))
    spine = bounds.select("well", F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step_s} SECONDS"))).alias("bin_start"))
    dense = spine.join(sparse, ["well", "bin_start"], "left").withColumn("n_readings", F.coalesce("n_readings", F.lit(0).cast("long")))
    if how == "sum":
        dense = dense.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in channels})
    return dense
