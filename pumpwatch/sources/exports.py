"""CSV status exports whose advice text keeps line breaks, quotes and edge spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.sources.readings import write_partitioned

# Export columns as the report pages read them.
STATUS_CSV_SCHEMA = (
    "Window_Start_Time timestamp_ntz, Prediction int, Status string, Recommendation string, Reason string, well string"
)

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "true",
    "emptyValue": "",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_status_csv(statuses: DataFrame, path: str) -> None:
    """Write statuses as one CSV folder per well (``well=...``), every field quoted."""
    write_partitioned(statuses, path, "well", csv=_CSV_OPTIONS)


def read_status_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read statuses written by :func:`write_status_csv` with the same schema and options."""
    return spark.read.schema(STATUS_CSV_SCHEMA).options(**_CSV_OPTIONS).csv(path)
