"""Text cleaning for spreadsheet exports: names, dirty numbers and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, non-breaking spaces included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing white space, U+00A0 and other Unicode spaces too."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def well_key(c: Column) -> Column:
    """Typed well name as the sensor data spells it: stripped and upper-cased."""
    return F.upper(strip_spaces(c))


def parse_dirty_number(c: Column) -> Column:
    """Number from a dirty cell: keep digits, '.' and '-' and parse; null if that fails.

    '1,578\\u00a0' gives 1578, while '-', 'S/I' and '' give null.
    """
    return F.regexp_replace(c, r"[^0-9.\-]", "").try_cast("double")


def parse_day_month_year(c: Column) -> Column:
    """Date written as d-MMM-yy (6-Feb-24); null when the text is not such a date."""
    return F.try_to_date(c, "d-MMM-yy")


def clean_column_name(c: Column) -> Column:
    """Header text as a column name: lower case with spaces replaced by '_'."""
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))
