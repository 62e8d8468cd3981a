import datetime as dt
import math
import random
import statistics

import pytest

from pumpwatch.operators import sequence, stats
from pumpwatch.schema import CHANNELS, DP_FEATURES
from pumpwatch.sources.readings import analysis_readings
from tests.helpers import at, by_key, readings_df


def test_forward_fill_then_well_mean(spark):
    df = readings_df(
        spark,
        [
            {"reading_time": at(0), "amps": None},
            {"reading_time": at(60), "amps": 2.0},
            {"reading_time": at(120), "amps": None},
            {"reading_time": at(180), "amps": 8.0},
        ],
    )
    filled = stats.fill_with_well_mean(sequence.forward_fill(analysis_readings(df), CHANNELS), DP_FEATURES)
    got = [r["amps"] for r in sorted(filled.collect(), key=lambda r: r["reading_time"])]
    assert got == [4.0, 2.0, 2.0, 8.0]


def test_forward_fill_carries_across_days(spark):
    df = readings_df(
        spark,
        [
            {"reading_time": dt.datetime(2024, 1, 1, 10), "rate": 5.0},
            {"reading_time": dt.datetime(2024, 1, 2, 10), "rate": None},
            {"reading_time": dt.datetime(2024, 1, 4, 10), "rate": None},
            {"reading_time": dt.datetime(2024, 1, 4, 11), "rate": 6.0, "well": "W-2"},
        ],
    )
    got = by_key(sequence.forward_fill(analysis_readings(df), ["rate"]))
    assert [got[i]["rate"] for i in range(4)] == [5.0, 5.0, 5.0, 6.0]


def test_forward_fill_sorts_readings_once(spark):
    rows = [{"reading_time": at(1800 * i), "rate": None if i % 3 else float(i), "amps": 1.0 if i == 1 else None} for i in range(12)]
    filled = sequence.forward_fill(analysis_readings(readings_df(spark, rows)), ["rate", "amps"])
    assert "reading_time ASC" not in filled._jdf.queryExecution().executedPlan().toString()
    got = by_key(filled)
    assert [(got[i]["rate"], got[i]["amps"]) for i in range(12)] == [(float(i - i % 3), 1.0 if i else None) for i in range(12)]


def test_rolling_slope_three(spark):
    df = readings_df(
        spark,
        [
            {"reading_time": at(1), "intake_pressure": 1.0},
            {"reading_time": at(2), "intake_pressure": 3.0},
            {"reading_time": at(4), "intake_pressure": 4.0},
            {"reading_time": at(5), "intake_pressure": None},
        ],
    )
    got = by_key(sequence.rolling_slope3(analysis_readings(df), "intake_pressure"))
    assert got[0]["slope_3"] == 0.0 and got[1]["slope_3"] == 0.0
    assert math.isclose(got[2]["slope_3"], 13 / 14)
    assert got[3]["slope_3"] is None


def test_rate_of_change_gap_limit(spark):
    df = readings_df(
        spark,
        [
            {"reading_time": at(0), "rate": 0.0},
            {"reading_time": at(1440 * 60), "rate": 1440.0},
            {"reading_time": at(1440 * 60 + 1441 * 60), "rate": 2881.0},
            {"reading_time": at(1440 * 60 + 1441 * 60), "rate": 9.0},
        ],
    )
    got = by_key(sequence.rate_of_change(analysis_readings(df)))
    assert [got[i]["roc"] for i in range(4)] == [0.0, 1.0, 0.0, 0.0]


def test_centred_mean_width_four(spark):
    rocs = [0, 0, 0, 1, 0, 0, 0, 0]
    df = spark.createDataFrame([("W", i, float(v)) for i, v in enumerate(rocs)], "well string, pos long, roc double")
    widths = spark.createDataFrame([("W", 4)], "well string, n int")
    got = sorted(sequence.centred_mean(df, "roc", widths, "s").collect(), key=lambda r: r["pos"])
    assert [r["s"] for r in got] == [0, 0, 0.25, 0.25, 0.25, 0.25, 0, 0]


def _random_readings(spark, n=400, wells=3, seed=7):
    rng = random.Random(seed)
    rows = []
    t = {w: 0 for w in range(wells)}
    for i in range(n):
        w = rng.randrange(wells)
        t[w] += rng.choice([0, 10, 30, 3600 * 20])
        rows.append(
            {
                "reading_id": i,
                "well": f"W-{w}",
                "reading_time": at(t[w]),
                "rate": None if rng.random() < 0.1 else float(rng.randint(0, 50)),
                "amps": None if rng.random() < 0.2 else float(rng.randint(0, 5)),
                "intake_pressure": None if rng.random() < 0.1 else float(rng.randint(0, 9)),
                "intake_temp": float(rng.randint(0, 9)),
                "motor_temp": float(rng.randint(0, 9)),
                "vibration": float(rng.randint(0, 9)),
            }
        )
    return analysis_readings(readings_df(spark, rows))


@pytest.mark.parametrize("chunk_rows", [3, 7])
def test_chunked_frames_equal_whole_well_frames(spark, chunk_rows):
    rows = _random_readings(spark)
    whole_stats = by_key(sequence.rolling_stats(rows, DP_FEATURES, 24))
    small_stats = by_key(sequence.rolling_stats(rows, DP_FEATURES, 5, chunk_rows=chunk_rows))
    whole5 = by_key(sequence.rolling_stats(rows, DP_FEATURES, 5))
    assert len(whole_stats) == len(small_stats) == len(whole5)
    for k, r in whole5.items():
        for c in DP_FEATURES:
            a, b = r[f"{c}_rolling_mean_5"], small_stats[k][f"{c}_rolling_mean_5"]
            assert (a is None and b is None) or math.isclose(a, b, abs_tol=1e-12)
    slope_whole = by_key(sequence.rolling_slope3(rows, "intake_pressure"))
    slope_small = by_key(sequence.rolling_slope3(rows, "intake_pressure", chunk_rows=chunk_rows))
    assert slope_whole == slope_small
    positioned = sequence.rate_of_change(rows, positions=True)
    widths = spark.createDataFrame([("W-0", 3), ("W-1", 4), ("W-2", 1)], "well string, n int")
    c_whole = by_key(sequence.centred_mean(positioned, "roc", widths, "s"))
    c_small = by_key(sequence.centred_mean(positioned, "roc", widths, "s", chunk_rows=chunk_rows))
    for k in c_whole:
        assert math.isclose(c_whole[k]["s"], c_small[k]["s"], abs_tol=1e-12)


def test_positions_follow_time_then_id(spark):
    rows = _random_readings(spark, n=200)
    got = sequence.with_positions(rows).collect()
    per_well = {}
    for r in got:
        per_well.setdefault(r["well"], []).append(r)
    for w, rs in per_well.items():
        ordered = sorted(rs, key=lambda r: (r["reading_time"], r["reading_id"]))
        assert [r["pos"] for r in ordered] == list(range(len(ordered)))


def test_previous_reading_across_days_matches_brute_force(spark):
    rows = _random_readings(spark, n=200)
    got = sequence.with_previous(rows, ["rate"]).collect()
    per_well = {}
    for r in got:
        per_well.setdefault(r["well"], []).append(r)
    for rs in per_well.values():
        ordered = sorted(rs, key=lambda r: (r["reading_time"], r["reading_id"]))
        for prev, cur in zip([None] + ordered[:-1], ordered):
            assert cur["prev_reading_time"] == (prev["reading_time"] if prev else None)
            assert cur["prev_rate"] == (prev["rate"] if prev else None)


def test_smoothing_width_uses_exact_median(spark):
    df = spark.createDataFrame([("W", 0.5), ("W", 0.5), ("W", 2.0), ("W", 3.0), ("V", 0.0)], "well string, gap_min double")
    got = {r["well"]: r["n"] for r in sequence.smoothing_width(df).collect()}
    assert got == {"W": 24, "V": 30}


def test_general_rolling_slope_matches_closed_form(spark):
    rows = _random_readings(spark, n=150)
    three = by_key(sequence.rolling_slope3(rows, "intake_pressure"))
    general = by_key(sequence.rolling_slope(rows, "intake_pressure", 3, chunk_rows=4, closed_form=False))
    for k, r in three.items():
        a, b = r["slope_3"], general[k]["slope_3"]
        assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("sorted_values", [100_000, 5])
def test_medians_are_exact_however_many_values(spark, monkeypatch, sorted_values):
    monkeypatch.setattr(sequence, "SORTED_VALUES", sorted_values)
    rng = random.Random(12)
    values = {
        "many": [rng.lognormvariate(0, 5) for _ in range(3000)],
        "even": [1.0, 2.0, 2.0, 1e12],
        "same": [7.5] * 900,
        "tied": [float(rng.randint(0, 40)) for _ in range(801)],
        "one": [-3.0],
    }
    rows = [(well, v) for well, some in values.items() for v in some] + [("none", None), ("one", None)]
    found = sequence.exact_medians(spark.createDataFrame(rows, "well string, gap double").repartition(5), "gap")
    assert {r["well"]: r["median"] for r in found.collect()} == {well: statistics.median(some) for well, some in values.items()}


def test_rolling_slope_without_times_or_column(spark):
    rng = random.Random(2)
    values = {(w, i * 10**15): float(rng.randint(0, 9)) for w in ("A", "B") for i in range(150)}
    rows = spark.createDataFrame([(i, w, v) for (w, i), v in values.items()], "reading_id long, well string, amps double").repartition(7)
    got = {(r["well"], r["reading_id"]): r["slope_4"] for r in sequence.rolling_slope(rows, "amps", 4, chunk_rows=20).collect()}
    assert len(got) == 300
    for well in ("A", "B"):
        y = [values[well, i * 10**15] for i in range(150)]
        want = [0.0] * 3 + [(3 * (y[i] - y[i - 3]) + y[i - 1] - y[i - 2]) / 10 for i in range(3, 150)]
        assert all(math.isclose(got[well, i * 10**15], w, abs_tol=1e-9) for i, w in enumerate(want))
    assert sequence.rolling_slope(rows, "freq", 4) is rows
