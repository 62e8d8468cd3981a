"""Table access by name and by file extension."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


_FORMATS = {".csv": "csv", ".parquet": "parquet", ".feather": "feather"}


def format_of(path: str) -> str:
    """Format named by a path's extension, case-insensitively; unknown ones raise."""
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    if ext not in _FORMATS:
        raise ValueError(f"unsupported table format {ext!r} in {path!r}")
    return _FORMATS[ext]


def model_examples(spark: SparkSession, model_table: str, model: str) -> tuple[DataFrame, list[str], int]:
    """Examples, feature order and k of one model from a model table.

    A model table is the folder written by the example builder: ``examples``
    (model, example_id, well, features array, target) and ``models`` (model,
    feature_order, k). Returns the examples with one column per feature, ready
    for :func:`pumpwatch.operators.knn.predict`.
    """
    from pyspark.sql import functions as F

    meta = spark.read.parquet(f"{model_table}/models").where(F.col("model") == model).first()
    if meta is None:
        raise KeyError(f"no model {model!r} in {model_table}")
    order = list(meta["feature_order"])
    examples = spark.read.parquet(f"{model_table}/examples").where(F.col("model") == model)
    return (
        examples.select("example_id", F.col("target"), *[F.col("features")[i].alias(c) for i, c in enumerate(order)]),
        order,
        int(meta["k"]),
    )
