"""End-to-end runs: the app's analysis and the notebook chain, for the whole fleet in one job.

Both runs materialise the scored readings (and the app run its window
features) once in the shared working folder, which cuts the lineage before
the several outputs that share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions.numeric import format_fixed, is_zero
from pumpwatch.functions.time import format_timestamp
from pumpwatch.operators import knn, rollup, rules, windows
from pumpwatch.plans.common import CLEAN_READINGS_SQL, readings_once, table
from pumpwatch.plans.models import (
    BACKFILL_DISCHARGE_PRESSURE_SQL,
    KNN_VIRTUAL_RATE_SQL,
    app_status_sql,
    classify,
    knn_sql,
    notebook_status_sql,
    pressure_model,
    rate_model,
    with_label,
)
from pumpwatch.plans.reports import majority_sql
from pumpwatch.plans.status import window_features_sql
from pumpwatch.schema import CHANNELS, RATE_FEATURES, SLOPE_SHORT_CODES, SLOPES
from pumpwatch.session import staged, work_dir
from pumpwatch.sources.exports import write_status_csv
from pumpwatch.sources.production import day_watercut
from pumpwatch.sources.readings import read_declared, write_partitioned


def _idle_reading() -> F.Column:
    return is_zero(F.col("amps"), True, 0.0) & is_zero(F.col("freq"), True, 0.0)


def _stage(df: DataFrame, path: str) -> DataFrame:
    write_partitioned(df, path, "well")
    return read_declared(df.sparkSession, path, df.schema)


def score_readings_app(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """The app's scoring: predicted discharge pressure beside the gauge; rate predicted where a well has none."""
    no_rate = staged(rows.groupBy("well").agg((F.count("rate") == 0).alias("_no_rate")), "rated-wells")
    scored = knn.predict_all(rows.join(no_rate, "well", "left"), [pressure_model(spark, tables_dir), rate_model(spark, tables_dir)])
    filled = F.when(F.col("_no_rate"), F.when(_idle_reading(), F.lit(0.0)).otherwise(F.col("predicted_virtual_rate")))
    return scored.withColumn("rate", F.coalesce(filled, F.col("rate"))).drop("_no_rate")


def full_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app's whole run for every well, writing all its outputs.

    Readings are scored (discharge pressure and, where missing, virtual
    rate), windowed into 30-minute means and slopes, classified, overridden by
    the shut-in rule and reduced to the app's statuses. Outputs under the
    run's folder: ``predictions`` (text, by model and well), ``window_series``,
    ``slope_features`` (with and without times), ``statuses`` (Parquet) and
    ``status_csv``. Returns the status table with the window means and the day's water cut.
    """
    out = work_dir(spark, "full_analysis")
    scored = staged(score_readings_app(spark, tables_dir, readings_once(spark, tables_dir)), "scored-readings")

    predictions = scored.select(
        "well",
        "reading_id",
        format_timestamp(F.col("reading_time")).alias("timestamp"),
        F.explode(
            F.array(
                F.struct(F.lit("discharge_pressure").alias("model"), F.col("predicted_discharge_pressure").alias("v")),
                F.struct(F.lit("virtual_rate").alias("model"), F.col("predicted_virtual_rate").alias("v")),
            )
        ).alias("_p"),
    ).select("_p.model", "well", "reading_id", "timestamp", format_fixed(F.col("_p.v"), 4).alias("prediction"))
    write_partitioned(predictions, f"{out}/predictions", "model", "well", csv={"header": True})

    feats = staged(windows.window_features(scored), "window-features")
    means = windows.dense_grid(feats.select("well", "window_start", "n_readings", *windows.mean_columns()), "30 minutes", "window_start")
    series = means.select(
        "well", "window_start", F.col("mean_discharge_pressure").alias("discharge_pressure"), F.col("mean_rate").alias("virtual_rate")
    )
    write_partitioned(series, f"{out}/window_series", "well")
    matrix = feats.select("well", "window_start", *[F.col(s).alias(SLOPE_SHORT_CODES[s]) for s in SLOPES])
    write_partitioned(matrix, f"{out}/slope_features/with_times", "well")
    write_partitioned(matrix.drop("window_start"), f"{out}/slope_features/features_only", "well")

    statuses = rules.app_status(classify(spark, tables_dir, feats), table(spark, tables_dir, "status_codes"))
    written = _stage(statuses, f"{out}/statuses")
    write_status_csv(
        written.select(
            "well",
            F.col("window_start").alias("Window_Start_Time"),
            F.col("code").alias("Prediction"),
            F.col("status").alias("Status"),
            F.col("recommendation").alias("Recommendation"),
            F.col("reason").alias("Reason"),
        ),
        f"{out}/status_csv",
    )
    window_means = feats.select("well", "window_start", "n_readings", *windows.mean_columns())
    joined = written.join(window_means, ["well", "window_start"], "left")
    return rules.with_watercut(joined, day_watercut(table(spark, tables_dir, "production")))


def notebook_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook chain for every well, ending in the 3-hour majority statuses.

    Discharge pressure is back-filled for wells without a gauge, incomplete
    rows are dropped, virtual rate is always the model's (0 while idle),
    windows with at least two readings are classified, then the water-cut,
    shut-in and electrical rules override the class and blocks take the
    notebook's majority rule. Window statuses and blocks are written under
    the run's folder; returns the blocks.
    """
    out = work_dir(spark, "notebook_analysis")
    rows = readings_once(spark, tables_dir)
    gauged = staged(rows.groupBy("well").agg((F.count("discharge_pressure") == 0).alias("_no_gauge")), "gauged-wells")
    with_dp = knn.predict_all(rows.join(gauged, "well", "left"), [pressure_model(spark, tables_dir, "_dp_estimate")])
    backfilled = with_dp.withColumn(
        "discharge_pressure", F.when(F.col("_no_gauge"), F.col("_dp_estimate")).otherwise(F.col("discharge_pressure"))
    ).drop("_no_gauge", "_dp_estimate")
    complete = backfilled.na.drop(subset=["uwi", *[c for c in CHANNELS if c != "rate"]])
    rated = knn.predict_all(complete, [rate_model(spark, tables_dir, "_rate_estimate")], impute=False)
    rated = rated.withColumn("rate", F.when(_idle_reading(), F.lit(0.0)).otherwise(F.col("_rate_estimate"))).drop("_rate_estimate")
    scored = _stage(rated, f"{out}/scored_readings")

    feats = windows.window_features(scored).where(F.col("n_readings") >= 2)
    feats = rules.with_watercut(feats, day_watercut(table(spark, tables_dir, "production")))
    coded = classify(spark, tables_dir, feats)
    code = F.coalesce(rules.rule_code(coded), F.col("model_code")).cast("int")
    chosen = coded.select("well", "window_start", "model_code", code.alias("code"))
    statuses = _stage(with_label(chosen, table(spark, tables_dir, "status_codes"), "code", "status"), f"{out}/window_status")
    blocks = rollup.majority_status(statuses)
    return _stage(blocks, f"{out}/blocks")


# --- DuckDB statements -----------------------------------------------------------

_RATED_READINGS = f"""
SELECT r.* REPLACE (v.virtual_rate AS rate) FROM ({CLEAN_READINGS_SQL}) r JOIN ({KNN_VIRTUAL_RATE_SQL}) v USING (reading_id)
"""

# Window statuses of the app's whole run.
FULL_ANALYSIS_STATUSES_SQL = app_status_sql(
    f"SELECT *, well || '|' || window_start::VARCHAR AS _wkey FROM ({window_features_sql(_RATED_READINGS)})"
)

# Complete readings of the notebook chain, discharge pressure back-filled.
_COMPLETE_READINGS = f"""
SELECT * FROM (
    SELECT r.* REPLACE (b.discharge_pressure AS discharge_pressure)
    FROM ({CLEAN_READINGS_SQL}) r JOIN ({BACKFILL_DISCHARGE_PRESSURE_SQL}) b USING (reading_id)
)
WHERE uwi IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in CHANNELS if c != 'rate')}
"""

_NOTEBOOK_READINGS = f"""
SELECT r.* REPLACE (CASE WHEN amps = 0 AND freq = 0 THEN 0.0 ELSE p.rate END AS rate)
FROM ({_COMPLETE_READINGS}) r JOIN (
    SELECT _key AS reading_id, avg(_target) AS rate
    FROM ({knn_sql(_COMPLETE_READINGS, 'reading_id', 'rate_examples', RATE_FEATURES, 'rate')}) GROUP BY _key
) p USING (reading_id)
"""

# 3-hour statuses at the end of the notebook chain.
NOTEBOOK_ANALYSIS_SQL = majority_sql(notebook_status_sql(window_features_sql(_NOTEBOOK_READINGS)))
