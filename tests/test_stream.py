"""The readings stream on small made-up arrivals of several files."""

import tempfile

from pumpwatch.streaming.readings import ReadingsStreamJob, readings_stream
from tests.helpers import at, readings_df

HOUR = 3600


def run(spark, arrivals):
    base = tempfile.mkdtemp(prefix="stream-")
    job = ReadingsStreamJob(f"{base}/out")
    for i, rows in enumerate(arrivals):
        readings_df(spark, rows).repartition(3).write.parquet(f"{base}/in/arrival-{i}")
        job.start(readings_stream(spark, f"{base}/in/*/*.parquet"), f"{base}/checkpoint").awaitTermination()
    job.finish(spark)
    return job


def reading(i, seconds, loaded, **more):
    return {"reading_id": i, "reading_time": at(seconds), "loaded_at": at(loaded), "amps": float(i), **more}


def test_readings_loaded_at_the_limit_count_across_arrivals(spark):
    limit = HOUR // 2 + 6 * HOUR  # of the window from 0:00 to 0:30
    first = [reading(1, 10, limit), reading(2, 2 * HOUR, 3 * HOUR)]
    second = [reading(3, 20, limit), reading(4, 30, limit + 1), reading(5, 9 * HOUR, 9 * HOUR)]
    job = run(spark, [first, second])
    counted = {r["window_start"]: (r["n_readings"], r["mean_amps"]) for r in job.table(spark, "windows").collect()}
    assert counted == {at(0): (2, 2.0), at(2 * HOUR): (1, 2.0), at(9 * HOUR): (1, 5.0)}
    assert job.table(spark, "clean").count() == 5


def test_copies_in_later_arrivals_are_dropped(spark):
    day = 24 * HOUR
    untimed = {"reading_id": 9, "reading_time": None, "loaded_at": at(0)}
    job = run(spark, [[untimed], [reading(1, 0, HOUR)], [reading(1, 0, 13 * day, amps=7.0), reading(2, 13 * day, 13 * day)]])
    assert {r["reading_id"]: r["amps"] for r in job.table(spark, "clean").collect()} == {1: 1.0, 2: 2.0}
    assert job.table(spark, "quarantine").count() == 1
