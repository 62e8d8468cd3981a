"""Status vocabulary: codes, labels, severities and the reasons the app reports."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Window status labels by code: 0 to 9 come from the classifier, 10 to 12 from rules.
STATUS_LABELS = {
    0: "Running",
    1: "Low PI",
    2: "Pump Wear",
    3: "Tubing Leak",
    4: "Higher PI",
    5: "Increase in Frequency",
    6: "Open Choke",
    7: "Increase in Watercut",
    8: "Sand Ingestion",
    9: "Closed Valve",
    10: "Electrical Downhole Problem",
    11: "Shut-in",
    12: "100% Watercut",
}
UNKNOWN_LABEL = "Unidentified"

RUNNING = 0
LOW_PI = 1
ELECTRICAL = 10
SHUT_IN = 11
FULL_WATERCUT = 12

# Tie-break rank of a status when two statuses dominate a block equally.
SEVERITY = {
    "Increase in Watercut": 3,
    "Shut-in": 2,
    "Electrical Downhole Problem": 1,
}

# Reason text the app attaches to a final status.
REASON_SHUT_IN = "Rule: Shut-in (Amps & Frequency ~ 0)"
REASON_LOW_PI = "Model: Low PI"

# Statuses the app keeps; every other class is reported as Running.
APP_STATUSES = (LOW_PI, SHUT_IN)


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def status_label(code: Column) -> Column:
    """Label of a status code; unknown codes read as 'Unidentified'."""
    return F.coalesce(F.try_element_at(_literal_map(STATUS_LABELS), code), F.lit(UNKNOWN_LABEL))


def severity(label: Column) -> Column:
    """Tie-break rank of a status label (0 for most statuses)."""
    return F.coalesce(F.try_element_at(_literal_map(SEVERITY), label), F.lit(0))


def app_reason(code: Column) -> Column:
    """Reason column of the app's final status."""
    return (
        F.when(code == SHUT_IN, F.lit(REASON_SHUT_IN))
        .when(code == LOW_PI, F.lit(REASON_LOW_PI))
        .otherwise(F.lit(""))
    )


def restrict_code(code: Column, allowed=APP_STATUSES) -> Column:
    """Keep the allowed codes and report every other code as Running (0)."""
    return F.when(code.isin(*allowed), code).otherwise(F.lit(RUNNING)).cast("int")
