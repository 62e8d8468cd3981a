"""Numeric predicates and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5


def nan_to_null(c: Column) -> Column:
    """NaN becomes SQL null; other values pass unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_zero(c: Column, null_as_zero: bool, tol: float = ZERO_TOLERANCE) -> Column:
    """|c| <= tol. A null is zero when ``null_as_zero``, else it is not; never null."""
    if null_as_zero:
        return F.abs(F.coalesce(c, F.lit(0.0))) <= tol
    return F.coalesce(F.abs(c) <= tol, F.lit(False))


def is_close(a: Column, b: float, atol: float = ZERO_TOLERANCE, rtol: float = RELATIVE_TOLERANCE) -> Column:
    """|a - b| <= atol + rtol * |b|; false when a is null."""
    return F.coalesce(F.abs(a - F.lit(b)) <= F.lit(atol + rtol * abs(b)), F.lit(False))


def format_fixed(c: Column, decimals: int = 4) -> Column:
    """Fixed-point text rounded half-even from the exact binary value, no grouping."""
    return F.translate(F.format_number(c, decimals), ",", "")
