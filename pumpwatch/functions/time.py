"""Time bucketing and calendar expressions over naive (timestamp_ntz) times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZOOM_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ZOOM_MINUTES = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


def floor_time(ts: Column, width: str) -> Column:
    """Start of the tumbling bin of ``width`` (e.g. '30 minutes') holding ts.

    Bins are aligned to the epoch, which equals alignment to midnight for any
    width that divides a day.
    """
    return F.window(ts, width).start


def seconds_between(start: Column, end: Column) -> Column:
    """Exact elapsed seconds from start to end, as double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def minutes_between(start: Column, end: Column) -> Column:
    """Exact elapsed minutes from start to end, as double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def calendar_features(ts: Column) -> dict[str, Column]:
    """Hour of day, day of week (Monday 0 to Sunday 6) and month of a time."""
    return {
        "hour": F.hour(ts).cast("int"),
        "day_of_week": F.weekday(ts).cast("int"),
        "month": F.month(ts).cast("int"),
    }


def format_timestamp(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', fractions of a second dropped."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def parse_zoom_bound(text: Column) -> Column:
    """Report bound typed as 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM'; null otherwise."""
    well_formed = text.rlike(_ZOOM_SECONDS) | text.rlike(_ZOOM_MINUTES)
    return F.when(well_formed, text.try_cast("timestamp_ntz"))


def ntz(value: dt.datetime) -> Column:
    """A naive time as a timestamp_ntz literal, built from its text so no time zone applies."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
