"""Per-well statistics: summaries, standard scores, imputation and quantiles.

Per-well statistics are grouped aggregates (with map-side partial
aggregation) joined back on ``well``. Where they fill gaps they are stored
first, so the planner knows how small they are and leaves the rows in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.schema import CHANNEL_DEFAULTS, CHANNELS
from pumpwatch.session import staged

QUANTILE_ACCURACY = 10_000


def column_statistics(df: DataFrame, columns=CHANNELS, key: str | None = "well") -> DataFrame:
    """count, mean, sample standard deviation, min and max of each column, per key or overall."""
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}_count"),
            F.avg(c).alias(f"{c}_mean"),
            F.stddev_samp(c).alias(f"{c}_std"),
            F.min(c).alias(f"{c}_min"),
            F.max(c).alias(f"{c}_max"),
        ]
    if key is None:
        return df.agg(*aggs)
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def zscores(readings: DataFrame, columns: list[str]) -> DataFrame:
    """z_<c> = (c - well mean) / well sample deviation; 0 where all values of the well are equal.

    Null when c is null or the well has fewer than two values of c.
    """
    moments = readings.groupBy("well").agg(
        *[F.avg(c).alias(f"_mu_{c}") for c in columns],
        *[F.stddev_samp(c).alias(f"_sd_{c}") for c in columns],
        *[(F.min(c) == F.max(c)).alias(f"_flat_{c}") for c in columns],
    )
    joined = readings.join(moments, "well", "left")
    scores = {}
    for c in columns:
        sd = F.col(f"_sd_{c}")
        scores[f"z_{c}"] = F.when(sd.isNotNull(), F.when(F.col(f"_flat_{c}"), F.col(c) * 0.0).otherwise((F.col(c) - F.col(f"_mu_{c}")) / sd))
    return joined.withColumns(scores).drop(*[f"_mu_{c}" for c in columns], *[f"_sd_{c}" for c in columns], *[f"_flat_{c}" for c in columns])


def fill_absent(readings: DataFrame, defaults: dict[str, float] = CHANNEL_DEFAULTS) -> DataFrame:
    """A channel a well never reports (null on all its rows) takes its default on all of them."""
    present = staged(readings.groupBy("well").agg(*[(F.count(c) > 0).alias(f"_has_{c}") for c in defaults]), "well-channels")
    joined = readings.join(present, "well", "left")
    return joined.withColumns(
        {c: F.when(F.col(f"_has_{c}"), F.col(c)).otherwise(F.lit(v)) for c, v in defaults.items()}
    ).drop(*[f"_has_{c}" for c in defaults])


def fill_with_well_mean(df: DataFrame, columns: list[str], key: str = "well", default: float | None = None) -> DataFrame:
    """Nulls take the key's mean of the column (and ``default`` where the key has none)."""
    means = staged(df.groupBy(key).agg(*[F.avg(c).alias(f"_mean_{c}") for c in columns]), "well-means")
    joined = df.join(means, key, "left")
    fills = {}
    for c in columns:
        parts = [F.col(c), F.col(f"_mean_{c}")]
        if default is not None:
            parts.append(F.lit(default))
        fills[c] = F.coalesce(*parts)
    return joined.withColumns(fills).drop(*[f"_mean_{c}" for c in columns])


def long_channels(readings: DataFrame, columns=CHANNELS) -> DataFrame:
    """(well, channel, value) rows for the non-null channel values."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("value")) for c in columns]))
    return readings.select("well", pairs.alias("_p")).select("well", "_p.channel", "_p.value").where(
        F.col("value").isNotNull()
    )


def approx_percentiles(readings: DataFrame, quantiles=(0.05, 0.5, 0.95), columns=CHANNELS) -> DataFrame:
    """Approximate quantiles of each channel per well, from mergeable sketches.

    The sketches aggregate partially on every partition, so a very large well
    costs no single task more than its share.
    """
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    agg = long_channels(readings, columns).groupBy("well", "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("well", "channel", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
