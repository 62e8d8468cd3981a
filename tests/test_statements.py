"""Every job with a DuckDB statement gives the statement's rows on the odd tables.

The odd tables hold nulls, NaN, repeated rows and repeated keys; each job's
result is matched to the statement's on its key, values within 1e-6 relative.
"""

from __future__ import annotations

import pytest

from pumpwatch.plans import cleaning, exports, fitted, fleet, ingest, models, quality, reports, status, summary, validation, windows
from tests.oracle import compare, duckdb_result

KEYS = {
    "ingest_readings": "reading_id",
    "readings_incremental_load": "reading_id",
    "ingest_production": "entry_id",
    "production_upsert": "well,prod_date",
    "ingest_rate_tests": "test_id",
    "well_identities": "well_identity",
    "clean_column_names": "raw_name",
    "table_format_conversion": "format",
    "stage_intermediates": "stage,well",
    "window_means": "well,window_start",
    "window_slopes": "well,window_start",
    "window_slopes_min_rows": "well,window_start",
    "window_variation": "well,window_start",
    "window_features": "well,window_start",
    "sensor_overview_3h": "well,block_start",
    "resample_hourly": "well,hour_start",
    "daily_trend_slope": "well,day",
    "column_statistics": "well",
    "daily_mean_rate": "well,day",
    "fill_absent_channels": "reading_id",
    "drop_incomplete_readings": "reading_id",
    "forward_fill_readings": "reading_id",
    "rolling_stats_24": "reading_id",
    "calendar_features": "reading_id",
    "rolling_slope_3": "reading_id",
    "rate_of_change": "reading_id",
    "smoothed_rate_of_change": "reading_id",
    "channel_zscores": "reading_id",
    "zero_rate_when_idle": "reading_id",
    "reading_gap_report": "well,gap_start",
    "impute_window_slopes": "well,window_start",
    "shutin_rule": "well,window_start",
    "shutin_variation_rule": "well,window_start",
    "electrical_fault_rule": "well,window_start",
    "watercut_lookup": "well,window_start",
    "watercut_rule": "well,window_start",
    "restrict_status": "code",
    "rule_window_status": "well,window_start",
    "shut_in_blocks": "well,block_start",
    "shut_in_hours_by_day": "well,day",
    "field_daily_shut_in": "field,day",
    "knn_discharge_pressure": "reading_id",
    "backfill_discharge_pressure": "reading_id",
    "knn_virtual_rate": "reading_id",
    "classify_windows": "well,window_start",
    "window_status_app": "well,window_start",
    "actual_vs_predicted": "reading_id",
    "write_predictions": "model,reading_id",
    "notebook_window_status": "well,window_start",
    "dominant_status_3h": "well,block_start",
    "modal_status_3h": "well,block_start",
    "majority_status_3h": "well,block_start",
    "detected_events": "well,block_start",
    "daily_events": "well,day",
    "status_distribution": "well,status",
    "recommendation_summary": "well",
    "event_band_labels": "well,block_start",
    "status_preview": "well,window_start",
    "statuses_on_day": "well,window_start",
    "slopes_in_range": "request_id,window_start",
    "bands_in_range": "request_id,block_start",
    "status_episodes": "well,episode_start",
    "top_wells_by_events": "rank",
    "status_table_export": "well,window_start",
    "write_window_series": "well,window_start",
    "write_slope_features": "well,window_start",
    "rate_validation": "test_id",
    "rate_overlay_series": "series,source_id",
    "readings_quality_report": "well",
    "production_quality_report": "source_file",
    "data_coverage_by_day": "well,day",
    "unregistered_wells": "well",
    "well_daily_summary": "well,day",
    "pump_run_episodes": "well,run_start",
    "model_error_by_well": "model,well",
    "rate_with_input_fallbacks": "reading_id",
    "late_reading_revisions": "well,day",
    "fleet_status_board": "well",
    "deferred_production": "well,day",
    "vibration_rise_watch": "well,day",
    "joint_pressure_rate_model": "reading_id",
    "calibrated_virtual_rate": "reading_id",
    "failure_warning_value": "model_code",
    "calendar_period_rates": "well,unit,period_end",
    "bucketed_window_features": "well,window_start",
}

MODULES = [ingest, windows, cleaning, status, models, reports, exports, validation, quality, summary, fleet, fitted]


def job_and_statement(name):
    for module in MODULES:
        if hasattr(module, name) and hasattr(module, name.upper() + "_SQL"):
            return getattr(module, name), getattr(module, name.upper() + "_SQL")
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(KEYS))
def test_job_matches_statement(spark, odd_tables, name):
    job, sql = job_and_statement(name)
    got = job(spark, odd_tables).toPandas()
    want = duckdb_result(sql, odd_tables)
    problems = compare(got, want, KEYS[name].split(","))
    assert not problems, "\n".join(problems)
