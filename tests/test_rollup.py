import datetime as dt

from pumpwatch.operators import rollup

DAY = dt.datetime(2024, 1, 1)


def statuses(spark, labels, start=DAY):
    rows = [("W", start + dt.timedelta(minutes=30 * i), s) for i, s in enumerate(labels)]
    return spark.createDataFrame(rows, "well string, window_start timestamp_ntz, status string")


def test_tie_goes_to_severity_when_block_is_the_whole_day(spark):
    df = statuses(spark, ["Running"] * 3 + ["Shut-in"] * 3)
    assert rollup.dominant_status(df).first()["dominant_status"] == "Shut-in"
    assert rollup.majority_status(df).first()["majority_status"] == "Running"
    assert rollup.modal_status(df).first()["modal_status"] == "Running"


def test_day_counts_break_ties_first(spark):
    df = statuses(spark, ["Running"] * 3 + ["Shut-in"] * 3 + ["Running"] * 6)
    first = sorted(rollup.dominant_status(df).collect(), key=lambda r: r["block_start"])[0]
    assert first["dominant_status"] == "Running"
    assert first["non_running_count"] == 3


def test_faults_filling_half_the_rest(spark):
    df = statuses(spark, ["Running", "Running", "Running", "Low PI", "Low PI", "Pump Wear"])
    assert rollup.dominant_status(df).first()["dominant_status"] == "Running"
    assert rollup.majority_status(df).first()["majority_status"] == "Low PI"


def test_events_episodes_and_summary(spark):
    labels = ["Shut-in"] * 6 + ["Shut-in"] * 6 + ["Running"] * 6 + ["Low PI"] * 6
    dom = rollup.dominant_status(statuses(spark, labels))
    eps = sorted(rollup.episodes(dom).collect(), key=lambda r: r["episode_start"])
    assert [(e["status"], e["n_blocks"]) for e in eps] == [("Shut-in", 2), ("Low PI", 1)]
    # Advice texts made up for the test.
    vocab = spark.createDataFrame([("Shut-in", "Check the schedule."), ("Low PI", "Check inflow.")], "label string, advice string")
    summary = rollup.recommendation_summary(dom, vocab).first()["summary"]
    assert summary == "Recommendations:\n- Shut-in: Check the schedule.\n- Low PI: Check inflow."
    labels_ = sorted(r["label"] for r in rollup.band_labels(dom).collect())
    assert labels_[0] == "2024-01-01 00:00:00–03:00:00: Shut-in"
    daily = rollup.daily_events(dom).first()
    assert (daily["n_events"], daily["status"]) == (3, "Shut-in")


def test_band_ending_at_midnight(spark):
    dom = rollup.dominant_status(statuses(spark, ["Shut-in"], start=dt.datetime(2024, 1, 1, 22, 0)))
    assert rollup.band_labels(dom).first()["label"] == "2024-01-01 21:00:00–00:00:00: Shut-in"
