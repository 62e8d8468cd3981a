"""Properties: straight lines, partition independence, well independence and plan shape."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pumpwatch.operators import windows
from pumpwatch.plans import cleaning, common, fleet, models, reports, status
from pumpwatch.plans import windows as window_jobs
from pumpwatch.plans.common import CleanedTables
from pumpwatch.session import work_dir
from pumpwatch.sources.readings import analysis_readings, clean_readings, store_bucketed
from tests.helpers import at, readings_df


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    slope=st.floats(min_value=-5, max_value=5, allow_nan=False),
    intercept=st.floats(min_value=-100, max_value=100, allow_nan=False),
    offsets=st.lists(st.integers(min_value=0, max_value=1799), min_size=2, max_size=12, unique=True),
)
def test_straight_line_gives_its_slope(spark, slope, intercept, offsets):
    rows = [{"reading_time": at(s), "amps": intercept + slope * s} for s in offsets]
    got = windows.window_slopes(analysis_readings(readings_df(spark, rows))).first()["slope_a"]
    assert math.isclose(got, slope, rel_tol=1e-6, abs_tol=1e-9)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    base = analysis_readings(spark.read.parquet(f"{small_tables}/readings.parquet"))
    shuffled = base.repartition(7, "reading_time")
    left, right = _rows(windows.window_features(base)), _rows(windows.window_features(shuffled))
    assert len(left) == len(right)
    # Sums run in another order, so values agree up to rounding.
    for a, b in zip(left, right):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)


def test_adding_a_well_changes_no_other_well(spark, small_tables):
    raw = spark.read.parquet(f"{small_tables}/readings.parquet")
    wells = sorted(r["well"] for r in raw.select("well").distinct().collect())
    one = windows.window_features(analysis_readings(raw.where(raw.well == wells[0])))
    all_ = windows.window_features(analysis_readings(raw)).where(f"well = '{wells[0]}'")
    assert _rows(one) == _rows(all_)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_aggregate_for_all_slopes(spark, small_tables):
    plan = _plan(window_jobs.window_features(spark, small_tables))
    assert plan.count("regr_slope(amps") == 2
    assert plan.count("HashAggregate(keys=[well") == 2


def test_no_row_at_a_time_python_and_no_unpartitioned_window(spark, small_tables):
    jobs = [
        window_jobs.window_means,
        cleaning.rolling_stats_24,
        cleaning.rate_of_change,
        status.rule_window_status,
        reports.dominant_status_3h,
        models.knn_discharge_pressure,
    ]
    for job in jobs:
        plan = _plan(job(spark, small_tables))
        assert "BatchEvalPython" not in plan, job.__name__
        for line in plan.splitlines():
            if "Window [" in line and "windowspecdefinition(" in line:
                spec = line.split("windowspecdefinition(", 1)[1]
                assert not spec.startswith(("specifiedwindowframe", "reading_time", "window_start")), (job.__name__, line)


def test_day_report_pushes_its_bounds_to_the_scan(spark, small_tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(reports.statuses_on_day(spark, small_tables))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "readings.parquet" in line]
    assert scans and all("GreaterThanOrEqual(reading_time" in line and "LessThan(reading_time" in line for line in scans)


def test_jobs_over_stored_clean_readings_give_the_same_without_a_shuffle(spark, small_tables):
    raw = spark.read.parquet(f"{small_tables}/readings.parquet")
    store_bucketed(clean_readings(raw), "clean_readings", work_dir(spark, "clean"), 8)
    tables = CleanedTables(small_tables, "clean_readings")
    features = window_jobs.window_features(spark, tables)
    assert "Exchange" not in _plan(features)
    for job in (window_jobs.window_features, status.rule_window_status, cleaning.rate_of_change, reports.dominant_status_3h, window_jobs.daily_trend_slope):
        stored = job(spark, tables)
        assert "reading_id" not in "".join(line for line in _plan(stored).splitlines() if "Exchange hashpartitioning" in line), job.__name__
        for a, b in zip(_rows(stored), _rows(job(spark, small_tables)), strict=True):
            assert all(_same(x, y) for x, y in zip(a, b, strict=True)), (job.__name__, a, b)


def test_fleet_board_drops_repeat_deliveries_once(spark, small_tables, monkeypatch):
    passes, once = [], common.analysis_readings
    monkeypatch.setattr(common, "analysis_readings", lambda raw: passes.append(raw) or once(raw))
    assert fleet.fleet_status_board(spark, small_tables).count()
    assert len(passes) == 1


def test_predictions_are_formatted_once(spark, small_tables, monkeypatch):
    plans, write = [], models.write_partitioned
    monkeypatch.setattr(models, "write_partitioned", lambda df, *args, **kwargs: plans.append(_plan(df)) or write(df, *args, **kwargs))
    models.write_predictions(spark, small_tables)
    assert plans[0].count("format_number(") == 1
