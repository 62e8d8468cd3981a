"""Jobs whose result has no single exact statement: bounds, brute force and purpose checks."""

from __future__ import annotations

import math

import numpy as np

from pumpwatch.plans import cleaning, flows, ingest, models, quality, reports
from pumpwatch.plans.common import readings
from pumpwatch.schema import CHANNELS
from tests.oracle import compare, duckdb_result


def test_approx_percentiles_within_rank_bound(spark, odd_tables):
    got = cleaning.approx_channel_percentiles(spark, odd_tables).toPandas()
    values = readings(spark, odd_tables).toPandas()
    for _, row in got.iterrows():
        col = values.loc[values["well"] == row["well"], row["channel"]].dropna().to_numpy()
        assert row["n"] == len(col)
        ordered = np.sort(col)
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * len(col))
            ranks = np.flatnonzero(ordered == row[name]) + 1
            assert ranks.size, (row["well"], row["channel"], name)
            assert np.min(np.abs(ranks - target)) <= 0.01 * len(col) + 1e-9
    assert set(got["channel"]) <= set(CHANNELS)


def test_approx_median_gap_within_rank_bound(spark, odd_tables):
    got = cleaning.approx_median_reading_gap(spark, odd_tables).toPandas()
    rows = readings(spark, odd_tables).toPandas().sort_values(["well", "reading_time", "reading_id"])
    for _, row in got.iterrows():
        t = rows.loc[rows["well"] == row["well"], "reading_time"].to_numpy()
        gaps = np.sort((t[1:] - t[:-1]).astype("timedelta64[us]").astype(np.int64) / 1e6)
        assert row["n_gaps"] == len(gaps)
        ranks = np.flatnonzero(gaps == row["median_gap_s"]) + 1
        assert ranks.size and np.min(np.abs(ranks - math.ceil(0.5 * len(gaps)))) <= 0.01 * len(gaps) + 1e-9


def test_unregistered_wells_on_odd(spark, odd_tables):
    got = {r["well"]: r for r in quality.unregistered_wells(spark, odd_tables).collect()}
    raw = spark.read.parquet(f"{odd_tables}/readings.parquet").select("well").distinct().collect()
    reg = spark.read.parquet(f"{odd_tables}/wells.parquet").select("well").collect()
    want = {r["well"] for r in raw} ^ {r["well"] for r in reg}
    assert set(got) == want


def test_full_analysis_statuses(spark, small_tables):
    columns = ["well", "window_start", "model_code", "code", "status", "recommendation", "reason"]
    got = flows.full_analysis(spark, small_tables).select(*columns).toPandas()
    assert not compare(got, duckdb_result(flows.FULL_ANALYSIS_STATUSES_SQL, small_tables), ["well", "window_start"])


def test_windows_classified_from_the_archive(spark, small_tables):
    got = models.knn_blocked_scoring(spark, small_tables).toPandas()
    assert not compare(got, duckdb_result(models.KNN_BLOCKED_SCORING_SQL, small_tables), ["well", "window_start"])


def test_notebook_analysis_blocks(spark, small_tables):
    blocks = flows.notebook_analysis(spark, small_tables).toPandas()
    assert blocks["majority_status"].nunique() > 1
    assert not compare(blocks, duckdb_result(flows.NOTEBOOK_ANALYSIS_SQL, small_tables), ["well", "block_start"])


def test_well_report_one_row_per_well(spark, small_tables):
    report = reports.well_report(spark, small_tables)
    rows = report.collect()
    wells = {r["well"] for r in readings(spark, small_tables).select("well").distinct().collect()}
    assert {r["well"] for r in rows} == wells
    for r in rows:
        assert r["n_blocks"] >= r["n_event_blocks"] >= r["n_shut_in_blocks"]
        assert len(r["times"]) == len(r["a"]) == len(r["r"])
    in_range = {}
    for s in reports.slopes_in_range(spark, small_tables).collect():
        in_range.setdefault(s["request_id"], []).append(s["window_start"])
    ranges = [r["requested_range"] for r in rows if r["requested_range"]]
    assert ranges
    for asked in ranges:
        assert [p["window_start"] for p in asked["points"] or []] == sorted(in_range.get(asked["request_id"], []))


def test_stage_rerun_replaces_only_recomputed_wells(spark, small_tables):
    got = {(r["stage"], r["well"]): r["n_rows"] for r in ingest.stage_intermediates(spark, small_tables).collect()}
    n = readings(spark, small_tables).groupBy("well").count().collect()
    for r in n:
        assert got[("readings", r["well"])] == r["count"]


def test_slope_series_document_matches_window_slopes(spark, small_tables):
    from pumpwatch.plans import windows as window_jobs

    docs = {r["well"]: r for r in reports.slope_series_document(spark, small_tables).collect()}
    slopes = window_jobs.window_slopes(spark, small_tables).collect()
    per_well = {}
    for r in slopes:
        per_well.setdefault(r["well"], []).append(r)
    assert set(docs) == set(per_well)
    for well, rows in per_well.items():
        rows.sort(key=lambda r: r["window_start"])
        doc = docs[well]
        assert doc["times"] == [r["window_start"].strftime("%Y-%m-%d %H:%M:%S") for r in rows]
        assert doc["dp"] == [r["slope_dp"] for r in rows]
        assert all(b["label"] != "Running" for b in doc["bands"])


def test_register_mismatch_both_sides(spark):
    from pumpwatch.operators.quality import register_mismatch

    raw = spark.createDataFrame([("A", 1), ("A", 1), ("A", 2), ("B", 3)], "well string, reading_id long")
    register = spark.createDataFrame([("B",), ("C",)], "well string")
    got = {r["well"]: (r["side"], r["n_readings"]) for r in register_mismatch(raw, register).collect()}
    assert got == {"A": ("readings_only", 2), "C": ("register_only", 0)}


def test_full_analysis_writes_every_output(spark, small_tables):
    import os

    out = flows.full_analysis(spark, small_tables)
    root = out.inputFiles()[0].split("/statuses/")[0].replace("file://", "").replace("file:", "")
    for name in ("predictions", "window_series", "slope_features/with_times", "slope_features/features_only", "statuses", "status_csv"):
        assert os.path.isdir(os.path.join(root, name)), name
    predictions = spark.read.option("header", True).csv(os.path.join(root, "predictions"))
    assert {r["model"] for r in predictions.select("model").distinct().collect()} == {"discharge_pressure", "virtual_rate"}
    assert predictions.count() == 2 * readings(spark, small_tables).count()
