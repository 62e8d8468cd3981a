"""Scalar column expressions, all evaluated JVM-side inside whole-stage codegen."""

from pumpwatch.functions.numeric import format_fixed, is_close, is_zero, nan_to_null
from pumpwatch.functions.status import app_reason, restrict_code, severity, status_label
from pumpwatch.functions.text import (
    clean_column_name,
    parse_day_month_year,
    parse_dirty_number,
    strip_spaces,
)
from pumpwatch.functions.time import (
    calendar_features,
    floor_time,
    format_timestamp,
    minutes_between,
    parse_zoom_bound,
    seconds_between,
)

__all__ = [
    "app_reason",
    "calendar_features",
    "clean_column_name",
    "floor_time",
    "format_fixed",
    "format_timestamp",
    "is_close",
    "is_zero",
    "minutes_between",
    "nan_to_null",
    "parse_day_month_year",
    "parse_dirty_number",
    "parse_zoom_bound",
    "restrict_code",
    "seconds_between",
    "severity",
    "status_label",
    "strip_spaces",
]
