"""Intermediate tables kept as compressed Parquet in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pumpwatch.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: its lineage ends here and its columns are pruned from now on."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
