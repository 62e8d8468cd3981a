"""Engineering status rules over 30-minute window features.

The app and the notebooks read missing values differently: the app's rule
counts a null mean or slope as zero, the notebook rules count it as non-zero.
Both forms are offered; ``null_as_zero`` chooses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.numeric import is_close, is_zero
from pumpwatch.functions.status import (
    ELECTRICAL,
    FULL_WATERCUT,
    RUNNING,
    SHUT_IN,
    app_reason,
    restrict_code,
    status_label,
)
from pumpwatch.schema import SHUT_IN_CHANNELS, SLOPES

FIVE_SLOPES = [name for name, channel in SLOPES.items() if channel in SHUT_IN_CHANNELS]
FULL_WATERCUT_PERCENT = 100.0


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols)


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def idle(null_as_zero: bool) -> Column:
    """Pump draws no current and the drive runs at zero frequency."""
    return is_zero(F.col("mean_amps"), null_as_zero) & is_zero(F.col("mean_freq"), null_as_zero)


def dead(null_as_zero: bool) -> Column:
    """Means of discharge pressure, temperatures, vibration and rate are all zero."""
    return _all([is_zero(F.col(f"mean_{c}"), null_as_zero) for c in SHUT_IN_CHANNELS])


def drifting() -> Column:
    """Some slope of the five channels is not zero (null slopes count as zero)."""
    return _any([~is_zero(F.col(s), True) for s in FIVE_SLOPES])


def shut_in_app() -> Column:
    """The app's shut-in rule: idle, and dead or drifting; nulls count as zero."""
    return idle(True) & (dead(True) | drifting())


def shut_in_variation() -> Column:
    """The notebook's shut-in rule: idle, and dead or varying; a null is not zero."""
    return idle(False) & (dead(False) | F.col("varies"))


def electrical_fault() -> Column:
    """Idle, zero rate, constant readings and flat slopes: a downhole electrical problem."""
    flat = _all([is_zero(F.col(s), False) for s in FIVE_SLOPES])
    return idle(False) & is_zero(F.col("mean_rate"), False) & ~F.col("varies") & flat


def full_watercut(watercut: Column) -> Column:
    """The day's water cut is 100 % within numeric tolerance."""
    return is_close(watercut, FULL_WATERCUT_PERCENT)


def with_watercut(features: DataFrame, daily_watercut: DataFrame) -> DataFrame:
    """Attach each window's water cut of its calendar day (null when none is known)."""
    days = daily_watercut.select("well", F.col("prod_date").alias("_day"), "watercut")
    return features.withColumn("_day", F.to_date("window_start")).join(days, ["well", "_day"], "left").drop("_day")


def rule_code(features: DataFrame) -> Column:
    """First matching rule: 100% Watercut, Shut-in, Electrical Downhole Problem; else null.

    Needs the window features with ``varies`` and a ``watercut`` column.
    """
    return (
        F.when(full_watercut(F.col("watercut")), F.lit(FULL_WATERCUT))
        .when(shut_in_variation(), F.lit(SHUT_IN))
        .when(electrical_fault(), F.lit(ELECTRICAL))
        .cast("int")
    )


def rule_status(features_with_watercut: DataFrame) -> DataFrame:
    """Status of each window from the rules alone, Running when none fires."""
    code = F.coalesce(rule_code(features_with_watercut), F.lit(RUNNING)).cast("int")
    return features_with_watercut.select("well", "window_start", code.alias("code")).withColumn(
        "status", status_label(F.col("code"))
    )


def app_status(windows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The app's final status: shut-in rule over the model class, reduced to three statuses.

    ``windows`` holds the window features and ``model_code``; ``vocabulary`` is
    the status code table giving labels and advice.
    """
    code = (
        F.when(shut_in_app(), F.lit(SHUT_IN))
        .otherwise(restrict_code(F.col("model_code"), allowed=(1,)))
        .cast("int")
    )
    coded = windows.select("well", "window_start", "model_code", code.alias("code"))
    return with_advice(coded, vocabulary).select(
        "well",
        "window_start",
        "model_code",
        "code",
        F.col("label").alias("status"),
        F.col("advice").alias("recommendation"),
        app_reason(F.col("code")).alias("reason"),
    )


def with_advice(df: DataFrame, vocabulary: DataFrame, code_col: str = "code") -> DataFrame:
    """Attach label and advice of ``code_col`` from the status code table.

    The vocabulary is a small dimension table; the planner broadcasts it by
    its measured size.
    """
    vocab = vocabulary.select(F.col("code").alias("_code"), "label", "advice")
    return df.join(vocab, df[code_col] == vocab["_code"], "left").drop("_code")


def restricted_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Each status code mapped to the app's reduced vocabulary, with advice and reason."""
    restricted = vocabulary.select(
        F.col("code").cast("int").alias("code"),
        restrict_code(F.col("code")).alias("restricted_code"),
    )
    return with_advice(restricted, vocabulary, "restricted_code").select(
        "code",
        "restricted_code",
        F.col("label").alias("restricted_label"),
        "advice",
        app_reason(F.col("restricted_code")).alias("reason"),
    )
