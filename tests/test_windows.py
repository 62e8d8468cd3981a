import datetime as dt
import math

from pumpwatch.operators import stats, windows
from pumpwatch.sources.readings import analysis_readings
from tests.helpers import at, readings_df


def test_slope_per_second(spark):
    df = readings_df(spark, [{"reading_time": at(0), "amps": 1.0}, {"reading_time": at(60), "amps": 3.0}, {"reading_time": at(120), "amps": 5.0}])
    row = windows.window_slopes(analysis_readings(df)).first()
    assert math.isclose(row["slope_a"], 1 / 30)
    assert row["n_readings"] == 3


def test_single_reading_and_equal_times_give_null(spark):
    df = readings_df(
        spark,
        [
            {"reading_time": at(10), "amps": 1.0},
            {"reading_time": at(3600), "amps": 1.0},
            {"reading_time": at(3600), "amps": 4.0},
        ],
    )
    slopes = {r["window_start"]: r for r in windows.window_slopes(analysis_readings(df)).collect()}
    assert slopes[dt.datetime(2024, 1, 1, 0, 0)]["slope_a"] is None
    assert slopes[dt.datetime(2024, 1, 1, 1, 0)]["slope_a"] is None
    assert slopes[dt.datetime(2024, 1, 1, 1, 0)]["n_readings"] == 2
    only_pairs = windows.window_slopes(analysis_readings(df), min_readings=2).collect()
    assert [r["window_start"] for r in only_pairs] == [dt.datetime(2024, 1, 1, 1, 0)]


def test_window_edges(spark):
    df = readings_df(spark, [{"reading_time": at(29 * 60 + 59), "amps": 1.0}, {"reading_time": at(30 * 60), "amps": 2.0}])
    starts = sorted(r["window_start"] for r in windows.window_slopes(analysis_readings(df)).collect())
    assert starts == [dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 30)]


def test_duplicates_and_nan(spark):
    df = readings_df(
        spark,
        [
            {"reading_id": 1, "reading_time": at(0), "amps": 1.0, "vibration": float("nan")},
            {"reading_id": 1, "reading_time": at(0), "amps": 1.0, "vibration": float("nan"), "source_file": "resend.csv"},
            {"reading_id": 2, "reading_time": at(60), "amps": 3.0, "vibration": 0.5},
            {"reading_id": 3, "reading_time": None, "amps": 100.0},
        ],
    )
    row = windows.window_features(analysis_readings(df)).first()
    assert row["n_readings"] == 2
    assert row["mean_amps"] == 2.0
    assert row["mean_vibration"] == 0.5


def test_resample_dense_hours(spark):
    df = readings_df(spark, [{"reading_time": at(600), "rate": 1.0}, {"reading_time": at(2 * 3600 + 600), "rate": 2.0}])
    rows = sorted(windows.resample(analysis_readings(df), "rate").collect(), key=lambda r: r["hour_start"])
    assert [r["rate_mean"] for r in rows] == [1.0, None, 2.0]
    assert [r["rate_sum"] for r in rows] == [1.0, 0.0, 2.0]
    assert [r["n_readings"] for r in rows] == [1, 0, 1]


def test_first_and_last_skip_nulls_and_break_ties_by_id(spark):
    df = readings_df(
        spark,
        [
            {"reading_id": 5, "reading_time": at(0), "rate": None},
            {"reading_id": 7, "reading_time": at(60), "rate": 2.0},
            {"reading_id": 6, "reading_time": at(60), "rate": 3.0},
            {"reading_id": 9, "reading_time": at(120), "rate": 4.0},
            {"reading_id": 8, "reading_time": at(120), "rate": 5.0},
        ],
    )
    row = windows.resample(analysis_readings(df), "rate").first()
    assert (row["rate_first"], row["rate_last"]) == (3.0, 4.0)


def test_dense_means_fill_gaps(spark):
    df = readings_df(spark, [{"reading_time": at(0), "amps": 1.0}, {"reading_time": at(5400), "amps": 3.0}])
    rows = sorted(windows.window_means(analysis_readings(df)).collect(), key=lambda r: r["window_start"])
    assert [r["n_readings"] for r in rows] == [1, 0, 0, 1]
    assert [r["mean_amps"] for r in rows] == [1.0, None, None, 3.0]


def test_daily_trend(spark):
    df = readings_df(
        spark,
        [
            {"reading_time": at(0), "rate": 1.0},
            {"reading_time": at(3600), "rate": 3.0},
            {"reading_time": dt.datetime(2024, 1, 2, 5), "rate": 1.0},
            {"reading_time": dt.datetime(2024, 1, 3, 5), "rate": 1.0},
            {"reading_time": dt.datetime(2024, 1, 3, 5), "rate": 2.0},
        ],
    )
    out = {r["day"]: r for r in windows.daily_trend(analysis_readings(df)).collect()}
    assert out[dt.date(2024, 1, 1)]["slope_per_hour"] == 2.0
    assert out[dt.date(2024, 1, 2)]["slope_per_hour"] == 0.0
    assert out[dt.date(2024, 1, 3)]["slope_per_hour"] is None


def test_resample_functions_and_origin(spark):
    import pytest as _pytest

    df = readings_df(
        spark,
        [{"reading_time": at(3600), "amps": 1.0}, {"reading_time": at(8 * 3600), "amps": 2.0}, {"reading_time": at(8 * 3600 + 60), "amps": None}],
    )
    clean = analysis_readings(df)
    sums = sorted(windows.resample_channels(clean, "7 hours", "sum", ["amps"]).collect(), key=lambda r: r["bin_start"])
    assert [(r["bin_start"].hour, r["amps"]) for r in sums] == [(0, 1.0), (7, 2.0)]
    last = sorted(windows.resample_channels(clean, "30 minutes", "last", ["amps"]).collect(), key=lambda r: r["bin_start"])
    assert last[0]["amps"] == 1.0 and last[-1]["amps"] == 2.0 and last[1]["amps"] is None
    with _pytest.raises(ValueError):
        windows.resample_channels(clean, "1 hour", "median")


def test_equal_inputs_over_several_partitions(spark):
    rows = [{"reading_id": i, "reading_time": at(61.7), "amps": 0.1 * i} for i in range(50)]
    slopes = windows.window_slopes(readings_df(spark, rows).repartition(5)).first()
    assert slopes["slope_a"] is None
    flat = [{"reading_id": i, "reading_time": at(i), "amps": 49.4} for i in range(196)]
    scores = stats.zscores(readings_df(spark, flat).repartition(4), ["amps"]).select("z_amps").distinct().collect()
    assert [r[0] for r in scores] == [0.0]


def test_calendar_periods_over_a_leap_february(spark):
    def on(text, **values):
        return {"reading_time": dt.datetime.fromisoformat(text), **values}

    rows = [
        on("2024-02-25T23:59:59", rate=1.0),  # a Sunday
        on("2024-02-29T23:59:00", rate=5.0),
        on("2024-02-29T23:59:00", rate=7.0),
        on("2024-02-26T00:00:00", rate=None),
        on("2024-04-01T00:00:00", rate=None),  # a Monday
    ]
    got = {(r["unit"], str(r["period_end"])): tuple(r)[3:] for r in windows.calendar_resample(readings_df(spark, rows), "rate").collect()}
    empty = (0, None, 0.0, None, None)
    assert got == {
        ("month", "2024-02-29"): (4, 13 / 3, 13.0, 1.0, 7.0),
        ("month", "2024-03-31"): empty,
        ("month", "2024-04-30"): (1, *empty[1:]),
        ("week", "2024-02-25"): (1, 1.0, 1.0, 1.0, 1.0),
        ("week", "2024-03-03"): (3, 6.0, 12.0, 5.0, 7.0),
        ("week", "2024-03-10"): empty,
        ("week", "2024-03-17"): empty,
        ("week", "2024-03-24"): empty,
        ("week", "2024-03-31"): empty,
        ("week", "2024-04-07"): (1, *empty[1:]),
    }


def test_readings_are_shuffled_rather_than_partial_aggregates(spark):
    df = readings_df(spark, [{"reading_time": at(0), "amps": 1.0}])
    plan = windows.window_features(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex("Aggregate(")
