"""Model jobs: nearest-neighbour estimates of discharge pressure, flow rate and window class."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions.numeric import format_fixed, is_zero
from pumpwatch.functions.time import format_timestamp
from pumpwatch.operators import knn, rules, sequence, stats, windows
from pumpwatch.operators.features import with_model_inputs
from pumpwatch.plans.common import CLEAN_READINGS_SQL, readings, readings_once, table
from pumpwatch.plans.status import WINDOW_FEATURES_VARIES_SQL, _APP_SHUT_IN, _ELECTRICAL, _FULL_WC, _VARIATION_SHUT_IN, IMPUTE_WINDOW_SLOPES_SQL, features_with_watercut, impute_window_slopes
from pumpwatch.plans.common import DAY_WATERCUT_SQL
from pumpwatch.schema import CHANNEL_DEFAULTS, CHANNELS, DP_FEATURES, RATE_FEATURES, SLOPE_COLUMNS, SLOPES
from pumpwatch.session import staged, work_dir
from pumpwatch.sources.readings import read_declared, write_partitioned

K = 5
ID = ["reading_id", "well", "reading_time"]


def pressure_model(spark: SparkSession, tables_dir: str, out: str = "predicted_discharge_pressure") -> knn.Model:
    return knn.Model(table(spark, tables_dir, "dp_examples"), DP_FEATURES, "discharge_pressure", out, K)


def rate_model(spark: SparkSession, tables_dir: str, out: str = "predicted_virtual_rate") -> knn.Model:
    return knn.Model(table(spark, tables_dir, "rate_examples"), RATE_FEATURES, "rate", out, K)


def classify(spark: SparkSession, tables_dir: str, slopes: DataFrame) -> DataFrame:
    """model_code and model_status of each window from its slopes.

    Null slopes are imputed (well mean over its windows, else 0.0) in the
    classifier's working copies only; the window's own slopes stay as they are. Windows
    without slope columns are classified by their channel levels.
    """
    slopes = staged(with_model_inputs(slopes, SLOPE_COLUMNS, levels=SLOPES), "window-slopes")
    coded = knn.predict(
        slopes, table(spark, tables_dir, "failure_examples"), SLOPE_COLUMNS, "label", "model_code", k=K, classify=True
    )
    return with_label(coded, table(spark, tables_dir, "status_codes"), "model_code", "model_status")


def with_label(df: DataFrame, vocabulary: DataFrame, code_col: str, out: str) -> DataFrame:
    """Attach the status code table's label of ``code_col`` as ``out``."""
    labels = vocabulary.select(F.col("code").alias("_label_code"), F.col("label").alias(out))
    return df.join(labels, df[code_col] == labels["_label_code"], "left").drop("_label_code")


def build_model_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled examples for the pressure and rate models from complete readings.

    Writes the example table with its feature order and k, and returns the
    examples read back.
    """
    rows = readings(spark, tables_dir)
    dp = rows.where(F.greatest(*[F.col(c).isNull() for c in DP_FEATURES + ["discharge_pressure"]]) == F.lit(False)).select(
        F.lit("discharge_pressure").alias("model"),
        F.col("reading_id").alias("example_id"),
        "well",
        F.array(*DP_FEATURES).alias("features"),
        F.col("discharge_pressure").alias("target"),
    )
    rate = rows.where(F.greatest(*[F.col(c).isNull() for c in RATE_FEATURES + ["rate"]]) == F.lit(False)).select(
        F.lit("virtual_rate").alias("model"),
        F.col("reading_id").alias("example_id"),
        "well",
        F.array(*RATE_FEATURES).alias("features"),
        F.col("rate").alias("target"),
    )
    target = work_dir(spark, "model_examples")
    dp.unionByName(rate).write.mode("overwrite").partitionBy("model").parquet(f"{target}/examples")
    meta = spark.createDataFrame(
        [("discharge_pressure", DP_FEATURES, K), ("virtual_rate", RATE_FEATURES, K)],
        "model string, feature_order array<string>, k int",
    )
    meta.write.mode("overwrite").parquet(f"{target}/models")
    return spark.read.parquet(f"{target}/examples").select("model", "example_id", "well", "features", "target")


def knn_discharge_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-nearest-neighbour discharge pressure for every reading; the measured value stays."""
    rows = readings_once(spark, tables_dir, *ID, *DP_FEATURES, "discharge_pressure")
    return knn.predict_all(rows, [pressure_model(spark, tables_dir)]).select(
        "reading_id", "well", "reading_time", "discharge_pressure", "predicted_discharge_pressure"
    )


def backfill_discharge_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells without any discharge reading take the model estimate on all rows."""
    rows = readings_once(spark, tables_dir, *ID, *DP_FEATURES, "discharge_pressure")
    gauged = staged(rows.groupBy("well").agg((F.count("discharge_pressure") == 0).alias("backfilled")), "gauged-wells")
    scored = knn.predict_all(rows.join(gauged, "well", "left"), [pressure_model(spark, tables_dir, "_estimate")])
    return scored.select(
        "reading_id",
        "well",
        "reading_time",
        F.when(F.col("backfilled"), F.col("_estimate")).otherwise(F.col("discharge_pressure")).alias("discharge_pressure"),
        "backfilled",
    )


def _idle_reading() -> F.Column:
    return is_zero(F.col("amps"), True, 0.0) & is_zero(F.col("freq"), True, 0.0)


def knn_virtual_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rate per reading, used as the rate of wells that report none (0 while idle)."""
    rows = readings_once(spark, tables_dir, *ID, *RATE_FEATURES, "rate")
    no_rate = staged(rows.groupBy("well").agg((F.count("rate") == 0).alias("_no_rate")), "rated-wells")
    scored = knn.predict_all(rows.join(no_rate, "well", "left"), [rate_model(spark, tables_dir)])
    virtual = F.when(
        F.col("_no_rate"), F.when(_idle_reading(), F.lit(0.0)).otherwise(F.col("predicted_virtual_rate"))
    ).otherwise(F.col("rate"))
    return scored.select("reading_id", "well", "reading_time", "predicted_virtual_rate", virtual.alias("virtual_rate"))


def classify_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every non-empty window from its seven slopes."""
    slopes = windows.window_slopes(readings(spark, tables_dir))
    return classify(spark, tables_dir, slopes).select("well", "window_start", "model_code", "model_status")


def app_statuses(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """The app's final status of each window of ``rows``: the model class unless the shut-in rule applies, in the reduced vocabulary."""
    return rules.app_status(classify(spark, tables_dir, windows.window_features(rows)), table(spark, tables_dir, "status_codes"))


def window_status_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app's final status per window with advice and reason.

    Writes the status table partitioned by well and returns it read back.
    """
    result = app_statuses(spark, tables_dir, readings(spark, tables_dir))
    target = work_dir(spark, "window_status")
    write_partitioned(result, target, "well")
    return read_declared(spark, target, result.schema).select(
        "well", "window_start", "model_code", "code", "status", "recommendation", "reason"
    )


def actual_vs_predicted(spark: SparkSession, tables_dir: str, only_measured: bool = False) -> DataFrame:
    """Measured discharge pressure and rate beside both model estimates, per reading.

    With ``only_measured`` a value is estimated only for readings that have it measured.
    """
    rows = readings_once(spark, tables_dir, *ID, *CHANNELS)
    models = [pressure_model(spark, tables_dir), rate_model(spark, tables_dir)]
    both = knn.predict_all(rows, [replace(m, measured=m.target) for m in models] if only_measured else models)
    return both.select(
        "reading_id", "well", "reading_time", "discharge_pressure", "predicted_discharge_pressure", "rate", "predicted_virtual_rate"
    )


def model_error_by_well(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias, mean absolute and root mean squared error and r2 of both regression models in each well."""
    both = actual_vs_predicted(spark, tables_dir, only_measured=True)
    pair = lambda model, measured, estimate: F.struct(F.lit(model).alias("model"), F.col(measured).alias("measured"), F.col(estimate).alias("estimate"))
    pairs = F.array(pair("discharge_pressure", "discharge_pressure", "predicted_discharge_pressure"), pair("virtual_rate", "rate", "predicted_virtual_rate"))
    measured = both.select("well", F.explode(pairs).alias("p")).select("well", "p.*").where(F.col("measured").isNotNull())
    error = F.col("estimate") - F.col("measured")
    varies = F.min("measured") < F.max("measured")
    return measured.groupBy("model", "well").agg(
        F.count("*").alias("n"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.when(varies, 1 - F.avg(error * error) / F.var_pop("measured")).alias("r2"),
    )


def rate_with_input_fallbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Virtual rate of every reading, also in wells that lack an input of the model.

    Estimated discharge pressure stands in for a gauge that a well doesn't have, and
    0.0 for any other input it never reports; single gaps take the well's mean. Wells
    without any of the four inputs get no estimate.
    """
    channels = list(dict.fromkeys([*DP_FEATURES, *RATE_FEATURES]))
    rows = readings_once(spark, tables_dir, *ID, *channels)
    means = staged(rows.groupBy("well").agg(*[F.avg(c).alias(f"_mean_{c}") for c in channels]), "well-means")
    known = rows.join(means, "well")
    others = {c: F.coalesce(c, f"_mean_{c}", F.lit(0.0)) for c in channels if c != "discharge_pressure"}
    estimated = knn.predict_all(known.withColumns(others), [pressure_model(spark, tables_dir, "_pressure")], impute=False)
    used = estimated.withColumn("discharge_pressure", F.coalesce("discharge_pressure", "_mean_discharge_pressure", "_pressure"))
    rated = knn.predict_all(used, [rate_model(spark, tables_dir)], impute=False)
    has_input = F.coalesce(*[f"_mean_{c}" for c in RATE_FEATURES]).isNotNull()
    return rated.select(
        *ID, F.col("discharge_pressure").alias("discharge_pressure_used"), F.when(has_input, F.col("predicted_virtual_rate")).alias("predicted_virtual_rate")
    )


def knn_blocked_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every window by its nearest labelled windows in the fleet's archive, with the nearest one.

    The archive is parted into cells of similar windows; a window visits only those that can hold a neighbour.
    """
    archive = knn.Model(table(spark, tables_dir, "failure_archive"), SLOPE_COLUMNS, "label", "model_code", K, classify=True)
    found = knn.nearest_in_cells(impute_window_slopes(spark, tables_dir), archive)
    nearest = F.col("neighbours")[0]
    coded = found.select(
        "well",
        "window_start",
        knn.neighbours_estimate("neighbours", archive).alias("model_code"),
        nearest["id"].alias("nearest_id"),
        F.sqrt(nearest["d"]).alias("nearest_distance"),
    )
    labelled = with_label(coded, table(spark, tables_dir, "status_codes"), "model_code", "model_status")
    return labelled.select("well", "window_start", "model_code", "model_status", "nearest_id", "nearest_distance")


def write_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models' estimates as text tables partitioned by model and well, read back.

    Values are written with four decimals; a model with no rows for a well
    writes nothing for it.
    """
    scored = actual_vs_predicted(spark, tables_dir)
    text = scored.select(
        "well",
        "reading_id",
        format_timestamp(F.col("reading_time")).alias("timestamp"),
        F.explode(
            F.array(
                F.struct(F.lit("discharge_pressure").alias("model"), F.col("predicted_discharge_pressure").alias("v")),
                F.struct(F.lit("virtual_rate").alias("model"), F.col("predicted_virtual_rate").alias("v")),
            )
        ).alias("_p"),
    ).where("_p.v IS NOT NULL").select("_p.model", "well", "reading_id", "timestamp", format_fixed(F.col("_p.v"), 4).alias("prediction"))
    target = work_dir(spark, "predictions")
    write_partitioned(text, target, "model", "well", csv={"header": True})
    back = spark.read.schema("reading_id long, timestamp string, prediction string, model string, well string").option(
        "header", True
    ).csv(target)
    return back.select("model", "well", "reading_id", "timestamp", "prediction")


def _single_model_inputs(spark: SparkSession, tables_dir: str, features: list[str]) -> DataFrame:
    """Absent channels take defaults, gaps the last earlier value, the rest of the features the well mean."""
    rows = stats.fill_absent(readings_once(spark, tables_dir, *ID, *features), {c: CHANNEL_DEFAULTS[c] for c in features})
    return stats.fill_with_well_mean(sequence.forward_fill(rows, features), features)


def discharge_pressure_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-model run for discharge pressure over filled readings."""
    rows = _single_model_inputs(spark, tables_dir, DP_FEATURES)
    return knn.predict_all(rows, [pressure_model(spark, tables_dir, "prediction")], impute=False).select(*ID, "prediction")


def virtual_rate_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-model run for virtual rate over filled readings."""
    rows = _single_model_inputs(spark, tables_dir, RATE_FEATURES)
    return knn.predict_all(rows, [rate_model(spark, tables_dir, "prediction")], impute=False).select(*ID, "prediction")


def notebook_window_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook status of windows with at least two readings: rules first, else the model class."""
    feats = features_with_watercut(spark, tables_dir).where(F.col("n_readings") >= 2)
    coded = classify(spark, tables_dir, feats)
    code = F.coalesce(rules.rule_code(coded), F.col("model_code")).cast("int")
    chosen = coded.select("well", "window_start", "model_code", code.alias("code"))
    return with_label(chosen, table(spark, tables_dir, "status_codes"), "code", "status")


# --- DuckDB statements -----------------------------------------------------------


def knn_sql(rows_sql: str, key: str, examples: str, features: list[str], target: str, row_features: list[str] | None = None) -> str:
    """k nearest examples of each row by squared distance summed in feature order, ties to the smaller id."""
    row_features = row_features or features
    dist = " + ".join(f"(r.{rf} - e.{f}) * (r.{rf} - e.{f})" for rf, f in zip(row_features, features))
    return f"""
    SELECT r.{key} AS _key, e.example_id, e.{target} AS _target, {dist} AS _d
    FROM ({rows_sql}) r CROSS JOIN {examples} e
    QUALIFY row_number() OVER (PARTITION BY r.{key} ORDER BY _d, e.example_id) <= {K}
    """


def _imputed_sql(features: list[str]) -> str:
    cols = ", ".join(f"coalesce({c}, avg({c}) OVER (PARTITION BY well), 0.0) AS _in_{c}" for c in features)
    return f"SELECT *, {cols} FROM ({CLEAN_READINGS_SQL})"


_DP_NN = knn_sql(_imputed_sql(DP_FEATURES), "reading_id", "dp_examples", DP_FEATURES, "discharge_pressure", [f"_in_{c}" for c in DP_FEATURES])
_RATE_NN = knn_sql(_imputed_sql(RATE_FEATURES), "reading_id", "rate_examples", RATE_FEATURES, "rate", [f"_in_{c}" for c in RATE_FEATURES])

KNN_DISCHARGE_PRESSURE_SQL = f"""
WITH p AS (SELECT _key AS reading_id, avg(_target) AS predicted_discharge_pressure FROM ({_DP_NN}) GROUP BY _key)
SELECT r.reading_id, r.well, r.reading_time, r.discharge_pressure, p.predicted_discharge_pressure
FROM ({CLEAN_READINGS_SQL}) r JOIN p USING (reading_id)
"""

BACKFILL_DISCHARGE_PRESSURE_SQL = f"""
WITH p AS (SELECT _key AS reading_id, avg(_target) AS est FROM ({_DP_NN}) GROUP BY _key),
r AS (SELECT *, count(discharge_pressure) OVER (PARTITION BY well) = 0 AS backfilled FROM ({CLEAN_READINGS_SQL}))
SELECT r.reading_id, r.well, r.reading_time,
    CASE WHEN backfilled THEN p.est ELSE r.discharge_pressure END AS discharge_pressure, backfilled
FROM r JOIN p USING (reading_id)
"""

KNN_VIRTUAL_RATE_SQL = f"""
WITH p AS (SELECT _key AS reading_id, avg(_target) AS predicted_virtual_rate FROM ({_RATE_NN}) GROUP BY _key),
r AS (SELECT *, count(rate) OVER (PARTITION BY well) = 0 AS no_rate FROM ({CLEAN_READINGS_SQL}))
SELECT r.reading_id, r.well, r.reading_time, p.predicted_virtual_rate,
    CASE WHEN no_rate THEN
        CASE WHEN coalesce(amps, 0.0) = 0 AND coalesce(freq, 0.0) = 0 THEN 0.0 ELSE p.predicted_virtual_rate END
    ELSE r.rate END AS virtual_rate
FROM r JOIN p USING (reading_id)
"""

ACTUAL_VS_PREDICTED_SQL = f"""
WITH a AS (SELECT _key AS reading_id, avg(_target) AS predicted_discharge_pressure FROM ({_DP_NN}) GROUP BY _key),
b AS (SELECT _key AS reading_id, avg(_target) AS predicted_virtual_rate FROM ({_RATE_NN}) GROUP BY _key)
SELECT r.reading_id, r.well, r.reading_time, r.discharge_pressure, a.predicted_discharge_pressure,
    r.rate, b.predicted_virtual_rate
FROM ({CLEAN_READINGS_SQL}) r JOIN a USING (reading_id) JOIN b USING (reading_id)
"""

WRITE_PREDICTIONS_SQL = f"""
SELECT m.model, m.well, m.reading_id, strftime(m.reading_time, '%Y-%m-%d %H:%M:%S') AS timestamp,
    printf('%.4f', m.v) AS prediction
FROM (
    SELECT 'discharge_pressure' AS model, well, reading_id, reading_time, predicted_discharge_pressure AS v FROM ({ACTUAL_VS_PREDICTED_SQL})
    UNION ALL
    SELECT 'virtual_rate' AS model, well, reading_id, reading_time, predicted_virtual_rate AS v FROM ({ACTUAL_VS_PREDICTED_SQL})
) m
"""

_SLOPE_IMPUTED = ", ".join(f"coalesce({s}, avg({s}) OVER (PARTITION BY well), 0.0) AS _in_{s}" for s in SLOPE_COLUMNS)


def _classified_sql(windows_sql: str) -> str:
    nn = knn_sql(
        f"SELECT *, {_SLOPE_IMPUTED} FROM ({windows_sql})",
        "_wkey",
        "failure_examples",
        SLOPE_COLUMNS,
        "label",
        [f"_in_{s}" for s in SLOPE_COLUMNS],
    )
    return f"""
    WITH nn AS ({nn}), votes AS (
        SELECT _key, _target AS label, count(*) AS n FROM nn GROUP BY ALL
    )
    SELECT _key AS _wkey, label AS model_code FROM votes
    QUALIFY row_number() OVER (PARTITION BY _key ORDER BY n DESC, label) = 1
    """


_KEYED_WINDOWS = f"SELECT *, well || '|' || window_start::VARCHAR AS _wkey FROM ({WINDOW_FEATURES_VARIES_SQL})"

CLASSIFY_WINDOWS_SQL = f"""
SELECT w.well, w.window_start, c.model_code::INTEGER AS model_code, s.label AS model_status
FROM ({_KEYED_WINDOWS}) w JOIN ({_classified_sql(_KEYED_WINDOWS)}) c USING (_wkey)
LEFT JOIN status_codes s ON s.code = c.model_code
"""


def app_status_sql(keyed_windows: str) -> str:
    """The app's final status of windows given with their features and a key."""
    return f"""
SELECT x.well, x.window_start, x.model_code::INTEGER AS model_code, x.code::INTEGER AS code, s.label AS status,
    s.advice AS recommendation,
    CASE x.code WHEN 11 THEN 'Rule: Shut-in (Amps & Frequency ~ 0)' WHEN 1 THEN 'Model: Low PI' ELSE '' END AS reason
FROM (
    SELECT w.well, w.window_start, c.model_code,
        CASE WHEN {_APP_SHUT_IN} THEN 11 WHEN c.model_code = 1 THEN 1 ELSE 0 END AS code
    FROM ({keyed_windows}) w JOIN ({_classified_sql(keyed_windows)}) c USING (_wkey)
) x
LEFT JOIN status_codes s ON s.code = x.code
"""


WINDOW_STATUS_APP_SQL = app_status_sql(_KEYED_WINDOWS)


def notebook_status_sql(features_sql: str) -> str:
    """The notebook's status of every window of ``features_sql`` with at least two readings."""
    windows = f"""
SELECT f.*, d.watercut, f.well || '|' || f.window_start::VARCHAR AS _wkey
FROM ({features_sql}) f
LEFT JOIN ({DAY_WATERCUT_SQL}) d ON d.well = f.well AND d.prod_date = f.window_start::DATE
WHERE f.n_readings >= 2
"""
    return f"""
SELECT x.well, x.window_start, x.model_code::INTEGER AS model_code, x.code::INTEGER AS code, s.label AS status
FROM (
    SELECT w.well, w.window_start, c.model_code,
        CASE WHEN {_FULL_WC} THEN 12 WHEN {_VARIATION_SHUT_IN} THEN 11 WHEN {_ELECTRICAL} THEN 10 ELSE c.model_code END AS code
    FROM ({windows}) w JOIN ({_classified_sql(windows)}) c USING (_wkey)
) x
LEFT JOIN status_codes s ON s.code = x.code
"""


NOTEBOOK_WINDOW_STATUS_SQL = notebook_status_sql(WINDOW_FEATURES_VARIES_SQL)

MODEL_ERROR_BY_WELL_SQL = f"""
WITH p AS (
    SELECT 'discharge_pressure' AS model, well, discharge_pressure AS y, predicted_discharge_pressure AS e FROM ({ACTUAL_VS_PREDICTED_SQL})
    UNION ALL
    SELECT 'virtual_rate', well, rate, predicted_virtual_rate FROM ({ACTUAL_VS_PREDICTED_SQL})
), m AS (SELECT *, avg(y) OVER (PARTITION BY model, well) AS mean_y FROM p WHERE y IS NOT NULL)
SELECT model, well, count(*) AS n, avg(e - y) AS bias, avg(abs(e - y)) AS mae, sqrt(avg((e - y) * (e - y))) AS rmse,
    CASE WHEN min(y) < max(y) THEN 1 - sum((e - y) * (e - y)) / sum((y - mean_y) * (y - mean_y)) END AS r2
FROM m GROUP BY model, well
"""

_FALLBACK_INPUTS = f"""
SELECT r.reading_id, r.well, r.reading_time,
    coalesce(amps, avg(amps) OVER w, 0.0) AS amps, coalesce(freq, avg(freq) OVER w, 0.0) AS freq,
    coalesce(intake_pressure, avg(intake_pressure) OVER w, 0.0) AS intake_pressure,
    CASE WHEN count(r.discharge_pressure) OVER w = 0 THEN p.predicted_discharge_pressure
         ELSE coalesce(r.discharge_pressure, avg(r.discharge_pressure) OVER w) END AS discharge_pressure,
    count(amps) OVER w + count(freq) OVER w + count(intake_pressure) OVER w + count(r.discharge_pressure) OVER w AS n_known
FROM ({CLEAN_READINGS_SQL}) r JOIN ({KNN_DISCHARGE_PRESSURE_SQL}) p USING (reading_id)
WINDOW w AS (PARTITION BY r.well)
"""

RATE_WITH_INPUT_FALLBACKS_SQL = f"""
WITH i AS ({_FALLBACK_INPUTS}),
p AS (SELECT _key AS reading_id, avg(_target) AS predicted FROM ({knn_sql("SELECT * FROM i", "reading_id", "rate_examples", RATE_FEATURES, "rate")}) GROUP BY _key)
SELECT i.reading_id, i.well, i.reading_time, i.discharge_pressure AS discharge_pressure_used,
    CASE WHEN n_known > 0 THEN p.predicted END AS predicted_virtual_rate
FROM i JOIN p USING (reading_id)
"""

KNN_BLOCKED_SCORING_SQL = f"""
WITH w AS (SELECT *, well || '|' || window_start::VARCHAR AS _wkey FROM ({IMPUTE_WINDOW_SLOPES_SQL})),
nn AS ({knn_sql("SELECT * FROM w", "_wkey", "failure_archive", SLOPE_COLUMNS, "label")}),
votes AS (SELECT _key, _target, count(*) AS n FROM nn GROUP BY ALL),
best AS (SELECT _key, _target AS label FROM votes QUALIFY row_number() OVER (PARTITION BY _key ORDER BY n DESC, _target) = 1),
closest AS (SELECT * FROM nn QUALIFY row_number() OVER (PARTITION BY _key ORDER BY _d, example_id) = 1)
SELECT w.well, w.window_start, b.label::INTEGER AS model_code, s.label AS model_status, c.example_id AS nearest_id, sqrt(c._d) AS nearest_distance
FROM w JOIN best b ON b._key = w._wkey JOIN closest c ON c._key = w._wkey LEFT JOIN status_codes s ON s.code = b.label
"""
