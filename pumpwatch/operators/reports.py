"""Report views: time-range requests, chart documents and status previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pumpwatch.functions.text import well_key
from pumpwatch.functions.time import format_timestamp, parse_zoom_bound
from pumpwatch.operators import rollup
from pumpwatch.schema import SLOPE_COLUMNS

BAND_HALF_WIDTH = "90 minutes"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Report requests with the well name normalised and both bounds parsed.

    ``ranged`` is true when both bounds were given (non-null, non-empty);
    ``valid`` when, in addition, both parse and start is not after end.
    """
    lo = parse_zoom_bound(F.col("zoom_start"))
    hi = parse_zoom_bound(F.col("zoom_end"))
    given = (
        F.col("zoom_start").isNotNull()
        & F.col("zoom_end").isNotNull()
        & (F.col("zoom_start") != "")
        & (F.col("zoom_end") != "")
    )
    return requests.select(
        "request_id",
        well_key(F.col("well")).alias("well"),
        lo.alias("lo"),
        hi.alias("hi"),
        given.alias("ranged"),
        "requested_at",
    ).withColumn("valid", F.col("ranged") & F.coalesce(F.col("lo") <= F.col("hi"), F.lit(False)))


def _on_days(requests: DataFrame, dated: DataFrame, first: Column, last: Column) -> DataFrame:
    """Pairs of a request and a row of ``dated`` (well, _day) on a day from ``first`` to ``last``.

    Requests meet rows by an equi-join on well and day. The days are cut to those on
    which the well has rows, so a mistyped year costs nothing.
    """
    spans = dated.groupBy("well").agg(F.min("_day").alias("_from"), F.max("_day").alias("_to"))
    inside = requests.join(spans, "well").withColumns({"_from": F.greatest("_from", first), "_to": F.least("_to", last)}).where("_from <= _to")
    return inside.withColumn("_day", F.explode(F.sequence("_from", "_to"))).drop("_from", "_to").join(dated, ["well", "_day"]).drop("_day")


def windows_in_range(requests: DataFrame, windows: DataFrame, whole_well_when_unranged: bool = True) -> DataFrame:
    """Pairs of a request and a window of its well inside the request's range.

    Requests without a range take every window of the well.
    """
    days = windows.withColumn("_day", F.to_date("window_start"))
    inside = _on_days(requests.where(F.col("valid")), days, F.to_date("lo"), F.to_date("hi")).where(
        (F.col("window_start") >= F.col("lo")) & (F.col("window_start") <= F.col("hi"))
    )
    if not whole_well_when_unranged:
        return inside
    whole = requests.where(~F.col("ranged")).join(windows, "well")
    return inside.unionByName(whole)


def bands_in_range(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Pairs of a request and an event band of its well that overlaps the request's range."""
    # A block ending at or after lo starts no earlier than lo less its length.
    first = F.to_date(F.col("lo") - F.expr(f"INTERVAL {rollup.BLOCK_HOURS} HOURS"))
    return _on_days(requests, events.withColumnRenamed("day", "_day"), first, F.to_date("hi")).where(
        (F.col("block_end") >= F.col("lo")) & (F.col("block_start") <= F.col("hi"))
    )


def latest_ranges(requests: DataFrame) -> DataFrame:
    """Each well's last request with a valid range."""
    last = F.max_by(F.struct("request_id", "lo", "hi", "ranged", "valid"), F.struct("requested_at", "request_id"))
    return requests.where("valid").groupBy("well").agg(last.alias("_r")).select("well", "_r.*")


def slope_series_document(slopes: DataFrame, dominant: DataFrame) -> DataFrame:
    """One chart document per well: window times, the seven slope series and event bands.

    A well's document grows with its time span (48 windows a day), not with
    its number of readings.
    """
    points = slopes.groupBy("well").agg(
        F.array_sort(F.collect_list(F.struct("window_start", *SLOPE_COLUMNS))).alias("_pts")
    )
    def field(name: str):
        return lambda p: p[name]

    series = {name.replace("slope_", ""): F.transform("_pts", field(name)) for name in SLOPE_COLUMNS}
    doc = points.select(
        "well",
        F.transform("_pts", lambda p: format_timestamp(p["window_start"])).alias("times"),
        *[expr.alias(short) for short, expr in series.items()],
    )
    bands = (
        dominant.where(F.col("dominant_status") != "Running")
        .groupBy("well")
        .agg(F.array_sort(F.collect_list(F.struct("block_start", "block_end", "dominant_status"))).alias("_b"))
        .select(
            "well",
            F.transform(
                "_b",
                lambda b: F.struct(
                    format_timestamp(b["block_start"]).alias("start"),
                    format_timestamp(b["block_end"]).alias("end"),
                    b["dominant_status"].alias("label"),
                ),
            ).alias("bands"),
        )
    )
    empty = F.array().cast("array<struct<start:string,end:string,label:string>>")
    return doc.join(bands, "well", "left").withColumn("bands", F.coalesce(F.col("bands"), empty))


def first_windows(statuses: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` windows of every well by start time.

    The rank filter plans a per-partition group limit before the shuffle, so
    no more than ``n`` rows of a well travel.
    """
    order = Window.partitionBy("well").orderBy("window_start")
    return statuses.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n).drop("_rank")
