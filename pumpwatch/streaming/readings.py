"""A restartable stream job over arriving sensor readings.

Readings arrive as files in load order: a micro-batch takes every file that is
there, so an arrival of several files has to be complete before the stream is
triggered for it. Each micro-batch is handled by
``foreachBatch`` with outputs written under the micro-batch id, replacing
only that batch's partition, so a batch replayed after a restart rewrites
the same rows and nothing is lost or counted twice. Spark's checkpoint
records which files each batch took.

Per micro-batch the job

* quarantines rows without a reading time;
* keeps the first-loaded copy of each new reading and drops copies of
  readings already stored from the last ``redelivery_days`` of loads
  (appending the rest to the clean table, which is partitioned by micro-batch
  and day of reading, so that later steps read only the batches and days they need);
* advances the stream clock, the latest load time seen so far;
* closes the 30-minute windows whose lateness limit has passed by the new
  clock, computing their means and slopes from the readings loaded no later
  than ``lateness`` after the window's end, and raises shut-in alerts for them;
* optionally closes whole days in the same way and rolls their window
  statuses up to 3-hour dominant statuses.

:meth:`ReadingsStreamJob.finish` closes what is still open once the stream
is drained.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from pumpwatch.functions.time import ntz
from pumpwatch.operators import rollup, rules, windows
from pumpwatch.schema import READINGS_SCHEMA
from pumpwatch.sources.production import day_watercut
from pumpwatch.sources.readings import READING_COLUMNS, clean_readings, quarantined, write_partitioned

WINDOW = dt.timedelta(minutes=30)
DAY = dt.timedelta(days=1)
FAR_FUTURE = dt.datetime(9999, 1, 1)
CLEAN_SCHEMA = StructType([*READINGS_SCHEMA.fields, StructField("batch", LongType()), StructField("reading_day", DateType())])


def readings_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream of raw readings from the Parquet files arriving under ``source`` (a path or glob)."""
    return spark.readStream.schema(READINGS_SCHEMA).parquet(source)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def _read_batches(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    df = spark.read.parquet(path)
    return df if below is None else df.where(F.col("batch") < below)


@dataclass
class ReadingsStreamJob:
    """Outputs under ``root``: clean, quarantine, _clock, windows, alerts and blocks."""

    root: str
    lateness: dt.timedelta = dt.timedelta(hours=6)
    redelivery_days: int = 14
    windows: bool = True
    alerts: bool = True
    production: DataFrame | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- per micro-batch ---------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        raw = batch.persist()
        try:
            quarantined(raw).write.mode("overwrite").parquet(self.path(f"quarantine/batch={batch_id}"))
            fresh = clean_readings(raw)
            loads = raw.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
            if loads["lo"] is not None:
                seen = self._loaded_since(spark, loads["lo"] - dt.timedelta(days=self.redelivery_days), batch_id)
                if seen is not None:
                    fresh = fresh.join(seen, "reading_id", "left_anti")
            by_day = fresh.withColumn("reading_day", F.to_date("reading_time"))
            write_partitioned(by_day, self.path(f"clean/batch={batch_id}"), "reading_day")

            previous = self._clock(spark, batch_id)
            clock = max([t for t in (previous, loads["hi"]) if t is not None], default=None)
            spark.createDataFrame([(batch_id, clock)], "batch long, clock timestamp_ntz").write.mode("overwrite").parquet(
                self.path(f"_clock/batch={batch_id}")
            )
            if clock is not None and (self.windows or self.production is not None):
                self._close(spark, previous, clock, str(batch_id))
        finally:
            raw.unpersist()

    def _clean(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(CLEAN_SCHEMA).parquet(self.path("clean"))

    def _loaded_since(self, spark: SparkSession, horizon: dt.datetime, batch_id: int) -> DataFrame | None:
        """Ids stored before this micro-batch from loads since ``horizon``, or None without any.

        The clock never goes back, so the micro-batches before the first whose clock has
        reached ``horizon`` hold only older loads and are not read.
        """
        clocks = _read_batches(spark, self.path("_clock"), batch_id)
        if clocks is None:
            return None
        first = clocks.where(F.col("clock") >= ntz(horizon)).agg(F.min("batch")).first()[0]
        if first is None:
            return None
        recent = F.col("batch").between(first, batch_id - 1) & (F.col("loaded_at") >= ntz(horizon))
        return self._clean(spark).where(recent).select("reading_id")

    def _clock(self, spark: SparkSession, batch_id: int | None) -> dt.datetime | None:
        clocks = _read_batches(spark, self.path("_clock"), batch_id)
        if clocks is None:
            return None
        return clocks.agg(F.max("clock")).first()[0]

    # -- closing windows and days ----------------------------------------------------

    def _close(self, spark: SparkSession, after: dt.datetime | None, upto: dt.datetime, tag: str) -> None:
        """Close the windows (and days) whose lateness limit falls in [after, upto)."""
        limit = self.lateness + WINDOW
        start = F.window("reading_time", "30 minutes").start
        closes = start + F.lit(limit)
        due = closes < ntz(upto)  # readings loaded at the clock's own time may still follow
        if after is not None:
            due = due & (closes >= ntz(after))
        last = upto - self.lateness
        in_reach = (F.col("reading_time") <= ntz(last)) & (F.col("reading_day") <= F.lit(last.date()))
        if after is not None:
            first = after - limit - WINDOW
            in_reach = in_reach & (F.col("reading_time") >= ntz(first)) & (F.col("reading_day") >= F.lit(first.date()))
        rows = self._clean(spark).where(in_reach).select(*READING_COLUMNS)
        counted = rows.where(due & (F.col("loaded_at") <= closes))
        if self.windows or self.production is not None:
            stats = windows.window_aggregates(counted, variation=True).persist()
            try:
                stats.write.mode("overwrite").parquet(self.path(f"windows/batch={tag}"))
                if self.alerts:
                    stats.where(rules.shut_in_app()).select("well", "window_start", "n_readings").write.mode(
                        "overwrite"
                    ).parquet(self.path(f"alerts/batch={tag}"))
            finally:
                stats.unpersist()
        if self.production is not None:
            self._close_days(spark, after, upto, tag)

    def _close_days(self, spark: SparkSession, after: dt.datetime | None, upto: dt.datetime, tag: str) -> None:
        """Dominant statuses of the blocks of every day whose last window closed in [after, upto)."""
        closed = spark.read.parquet(self.path("windows")).drop("batch")
        if after is not None:
            closed = closed.where(F.col("window_start") >= ntz(after - DAY - self.lateness - DAY))
        day_closes = F.to_date("window_start").cast("timestamp_ntz") + F.lit(DAY + self.lateness)
        due = day_closes < ntz(upto)
        if after is not None:
            due = due & (day_closes >= ntz(after))
        statuses = rules.rule_status(rules.with_watercut(closed.where(due), day_watercut(self.production)))
        rollup.dominant_status(statuses).write.mode("overwrite").parquet(self.path(f"blocks/batch={tag}"))

    # -- running ---------------------------------------------------------------------

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def finish(self, spark: SparkSession) -> None:
        """Close every window and day still open, once the stream is drained."""
        last = self._clock(spark, None)
        if last is not None:
            self._close(spark, last, FAR_FUTURE, "final")

    # -- results ---------------------------------------------------------------------

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        rows = self._clean(spark) if name == "clean" else spark.read.parquet(self.path(name))
        return rows.drop("batch", "reading_day")
