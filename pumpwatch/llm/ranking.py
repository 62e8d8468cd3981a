"""Numbers the rows of a table in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pumpwatch.llm.staging import staged


def numbered(rows: DataFrame, order: list[Column], out: str) -> DataFrame:
    """``rows`` with ``out``, their place from 1 on in ``order``.

    Rows are dealt out by ranges of ``order`` and sorted within them, so no task holds
    more than a range; only the sizes of the ranges are added up in one place.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = staged(ranges.withColumn("_at", F.monotonically_increasing_id()), "ranked")
    # The id holds the number of the range above its lower 33 bits and the place in it below.
    span = F.shiftright("_at", 33)
    sizes = placed.groupBy(span.alias("_range")).agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("_range", span).join(offsets, "_range").withColumn(out, place).select(*rows.columns, out)
