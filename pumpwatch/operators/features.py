"""Model inputs of tables that lack some of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_model_inputs(
    df: DataFrame, features: list[str], stand_ins: dict[str, str] | None = None, levels: dict[str, str] | None = None
) -> DataFrame:
    """``df`` with a column for each feature, those it has left as they are.

    An absent feature is read from the column that ``stand_ins`` names for it, such as an
    estimated pressure for a measured one, else it is 0.0. If ``df`` has none of the
    features, all are read from ``levels`` where given, as the classifier takes channel
    levels where no slopes were computed; without ``levels`` that is an error.
    """
    absent = [f for f in features if f not in df.columns]
    if len(absent) == len(features) and levels is None:
        raise ValueError(f"the table has none of the model's inputs {features}")
    sources = levels if len(absent) == len(features) else stand_ins or {}
    return df.withColumns({f: F.col(sources[f]).cast("double") if sources.get(f) in df.columns else F.lit(0.0) for f in absent})
