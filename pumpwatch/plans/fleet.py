"""Fleet operations jobs: the control room's board, corrections to reports, deferred production and pump wear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pumpwatch.functions.time import floor_time, ntz, seconds_between
from pumpwatch.operators import rules, windows
from pumpwatch.plans.common import CLEAN_READINGS_SQL, raw_readings, readings, readings_once, table
from pumpwatch.plans.ingest import INGEST_READINGS_SQL, PRODUCTION_UPSERT_SQL
from pumpwatch.plans.models import CLASSIFY_WINDOWS_SQL, WINDOW_STATUS_APP_SQL, app_statuses, classify
from pumpwatch.plans.status import SHUT_IN_HOURS_BY_DAY_SQL, SHUTIN_RULE_SQL, rule_status_sql, shut_in_hours_by_day, window_features_sql, with_watercut_sql
from pumpwatch.schema import CHANNELS
from pumpwatch.session import staged
from pumpwatch.sources.production import day_watercut, merge_daily
from pumpwatch.sources.readings import clean_readings

REPORT_HOURS = 30  # from the start of a day to the issue of its report, at 06:00 the next day
RISE_PERCENT = 20.0  # of vibration since installation, from which a shut-in test is due


def late_reading_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well and day, what readings loaded after the day's report changed in it.

    Columns: n_late (late readings), n_windows (30-minute windows that hold one),
    n_revised (those whose rule status changed or that had no reading before), and
    the day's mean rate as reported and as it is now. Days without a late reading
    have no row. Statuses are only worked out for windows with late readings.
    """
    issued = F.date_trunc("day", "reading_time").cast("timestamp_ntz") + F.expr(f"INTERVAL {REPORT_HOURS} HOURS")
    dated = clean_readings(raw_readings(spark, tables_dir)).withColumns(
        {"day": F.to_date("reading_time"), "late": F.col("loaded_at") > issued, "window_start": floor_time(F.col("reading_time"), windows.HALF_HOUR)}
    )
    rows = staged(dated.drop("uwi", "source_file", "loaded_at"), "dated-readings")
    days = rows.groupBy("well", "day").agg(
        F.count_if("late").alias("n_late"),
        F.avg(F.when(~F.col("late"), F.col("rate"))).alias("reported_mean_rate"),
        F.avg("rate").alias("final_mean_rate"),
    )
    touched = rows.where("late").select("well", "window_start").distinct()
    affected = staged(rows.join(touched, ["well", "window_start"], "left_semi").drop("window_start"), "affected-readings")
    watercut = day_watercut(table(spark, tables_dir, "production"))

    def codes(some: DataFrame, name: str) -> DataFrame:
        return rules.rule_status(rules.with_watercut(windows.window_features(some), watercut)).select("well", "window_start", F.col("code").alias(name))

    both = codes(affected, "final").join(codes(affected.where(~F.col("late")), "reported"), ["well", "window_start"], "left")
    revised = both.groupBy("well", F.to_date("window_start").alias("day")).agg(
        F.count("*").alias("n_windows"), F.count_if(~F.col("final").eqNullSafe(F.col("reported"))).alias("n_revised")
    )
    joined = days.where("n_late > 0").join(revised, ["well", "day"])
    return joined.select("well", "day", "n_late", "n_windows", "n_revised", "reported_mean_rate", "final_mean_rate")


def fleet_status_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest status of every well, since when it holds, its advice and how long the well has been silent.

    Wells of the readings and of the register all have a row; one without a timed
    reading has only its name and field. Windows without readings don't end a status.
    """
    rows = readings_once(spark, tables_dir, "reading_id", "well", "reading_time", *CHANNELS)
    statuses = staged(app_statuses(spark, tables_dir, rows).select("well", "window_start", "status", "recommendation"), "statuses")
    latest = statuses.groupBy("well").agg(F.max_by(F.struct("status", "recommendation"), "window_start").alias("now"))
    same = F.col("status").eqNullSafe(F.col("now.status"))
    broken = statuses.join(latest, "well").groupBy("well", "now").agg(F.max(F.when(~same, F.col("window_start"))).alias("other"))
    current = statuses.join(broken, "well").where(F.col("other").isNull() | (F.col("window_start") > F.col("other")))
    held = current.groupBy("well", "now").agg(F.min("window_start").alias("status_since"))

    raw = raw_readings(spark, tables_dir)
    last = rows.groupBy("well").agg(F.max("reading_time").alias("last_reading_time"))
    last = staged(last, "last-readings")
    fleet_last = last.agg(F.max("last_reading_time")).first()[0]
    silent = seconds_between(F.col("last_reading_time"), ntz(fleet_last)) / 3600.0 if fleet_last else F.lit(None).cast("double")
    register = table(spark, tables_dir, "wells").select("well", "field")
    wells = raw.select("well").distinct().join(register, "well", "full_outer")
    return wells.join(last, "well", "left").join(held, "well", "left").select(
        "well",
        "field",
        "last_reading_time",
        F.col("now.status").alias("status"),
        F.col("now.recommendation").alias("recommendation"),
        "status_since",
        silent.alias("silent_hours"),
    )


def deferred_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barrels of fluid and oil that each registered well failed to produce per day while shut in.

    The water cut is the latest one known on that day, since shut-in days often have
    none. Its look-up orders a well's days, one row each, not its readings.
    """
    shut = shut_in_hours_by_day(spark, tables_dir).where("shut_in_hours > 0").select("well", "day", "shut_in_hours", F.lit(None).cast("double").alias("cut"))
    cuts = merge_daily(None, table(spark, tables_dir, "production")).where(F.col("watercut").isNotNull())
    days = shut.unionByName(cuts.select("well", F.col("prod_date").alias("day"), F.lit(None).cast("double").alias("shut_in_hours"), F.col("watercut").alias("cut")))
    upto = Window.partitionBy("well").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.withColumn("watercut", F.last("cut", ignorenulls=True).over(upto)).where(F.col("shut_in_hours").isNotNull())
    fluid = F.col("rated_rate") * F.col("shut_in_hours") / 24.0
    return known.join(table(spark, tables_dir, "wells").select("well", "field", "rated_rate"), "well").select(
        "well",
        "field",
        "day",
        "shut_in_hours",
        "watercut",
        fluid.alias("deferred_fluid"),
        (fluid * (1 - F.col("watercut") / 100.0)).alias("deferred_oil"),
    )


def vibration_rise_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean vibration of running pumps against the first day since installation, with whether a test is due."""
    installed = table(spark, tables_dir, "wells").select("well", "pump_installed")
    running = readings(spark, tables_dir).where(F.col("vibration").isNotNull() & ((F.col("amps") > 0) | (F.col("freq") > 0)))
    daily = running.groupBy("well", F.to_date("reading_time").alias("day")).agg(F.avg("vibration").alias("mean_vibration"))
    since = F.col("pump_installed").isNull() | (F.col("day") >= F.col("pump_installed"))
    days = daily.join(installed, "well", "left").where(since)
    first = F.first("mean_vibration").over(Window.partitionBy("well").orderBy("day"))  # one row a day
    rise = F.when(F.col("baseline") != 0, 100.0 * (F.col("mean_vibration") / F.col("baseline") - 1))
    return days.withColumn("baseline", first).select(
        "well", "day", "mean_vibration", "baseline", rise.alias("rise_pct"), F.coalesce(rise >= RISE_PERCENT, F.lit(False)).alias("test_due")
    )


WARNING_HOURS = 24  # in which a stop must follow a warning


def failure_warning_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a stop follows windows of each model class within a day, and how long after.

    A stop is a shut-in window whose well wasn't shut in at its window before. ``lift``
    compares a class's share of followed windows with that of all windows not shut in.
    """
    coded = classify(spark, tables_dir, windows.window_features(readings(spark, tables_dir)))
    marked = coded.select("well", "window_start", "model_code", "model_status", rules.shut_in_app().alias("shut_in"))
    order = Window.partitionBy("well").orderBy("window_start")
    stop = F.when(F.col("shut_in") & ~F.lag("shut_in").over(order), F.col("window_start"))
    ahead = marked.withColumn("stop", stop).withColumn("next_stop", F.min("stop").over(order.rowsBetween(1, Window.unboundedFollowing)))
    hours = seconds_between(F.col("window_start"), F.col("next_stop")) / 3600
    warnings = ahead.where("NOT shut_in").withColumn("lead", F.when(hours <= WARNING_HOURS, hours))
    classes = warnings.groupBy("model_code", "model_status").agg(F.count("*").alias("n_windows"), F.count("lead").alias("n_followed"), F.avg("lead").alias("mean_lead_hours"))
    every = Window.partitionBy(F.lit(1))  # one row per class
    overall = 100 * F.sum("n_followed").over(every) / F.sum("n_windows").over(every)
    rated = classes.withColumn("followed_pct", 100 * F.col("n_followed") / F.col("n_windows")).withColumn("lift", F.try_divide(F.col("followed_pct"), overall))
    return rated.select("model_code", "model_status", "n_windows", "n_followed", "followed_pct", "lift", "mean_lead_hours")


# --- DuckDB statements -----------------------------------------------------------

_DATED = f"""
SELECT *, reading_time::DATE AS day, loaded_at > date_trunc('day', reading_time) + INTERVAL {REPORT_HOURS} HOUR AS late,
    time_bucket(INTERVAL '30 minutes', reading_time, TIMESTAMP '1970-01-01') AS ws
FROM ({INGEST_READINGS_SQL})
"""


def _codes_sql(readings_sql: str) -> str:
    return rule_status_sql(with_watercut_sql(window_features_sql(readings_sql)))


LATE_READING_REVISIONS_SQL = f"""
WITH d AS ({_DATED}),
t AS (SELECT DISTINCT well, ws FROM d WHERE late),
f AS ({_codes_sql(f"SELECT * EXCLUDE (day, late, ws) FROM ({_DATED})")}),
r AS ({_codes_sql(f"SELECT * EXCLUDE (day, late, ws) FROM ({_DATED}) WHERE NOT late")}),
w AS (
    SELECT t.well, t.ws::DATE AS day, count(*) AS n_windows, count(*) FILTER (WHERE f.code IS DISTINCT FROM r.code) AS n_revised
    FROM t JOIN f ON f.well = t.well AND f.window_start = t.ws LEFT JOIN r ON r.well = t.well AND r.window_start = t.ws
    GROUP BY ALL
), a AS (
    SELECT well, day, count(*) FILTER (WHERE late) AS n_late, avg(rate) FILTER (WHERE NOT late) AS reported_mean_rate, avg(rate) AS final_mean_rate
    FROM d GROUP BY ALL
)
SELECT a.*, w.n_windows, w.n_revised FROM a JOIN w USING (well, day) WHERE n_late > 0
"""

FLEET_STATUS_BOARD_SQL = f"""
WITH s AS ({WINDOW_STATUS_APP_SQL}),
l AS (SELECT well, status, recommendation FROM s QUALIFY row_number() OVER (PARTITION BY well ORDER BY window_start DESC) = 1),
o AS (SELECT s.well, max(s.window_start) AS other FROM s JOIN l USING (well) WHERE s.status <> l.status GROUP BY s.well),
h AS (
    SELECT s.well, min(s.window_start) AS status_since FROM s LEFT JOIN o USING (well)
    WHERE o.other IS NULL OR s.window_start > o.other GROUP BY s.well
), t AS (SELECT well, max(reading_time) AS last_reading_time FROM ({CLEAN_READINGS_SQL}) GROUP BY well)
SELECT n.well, w.field, t.last_reading_time, l.status, l.recommendation, h.status_since,
    (epoch_us((SELECT max(last_reading_time) FROM t)) - epoch_us(t.last_reading_time)) / 3600000000.0 AS silent_hours
FROM (SELECT well FROM readings UNION SELECT well FROM wells) n
LEFT JOIN wells w USING (well) LEFT JOIN t USING (well) LEFT JOIN l USING (well) LEFT JOIN h USING (well)
"""

DEFERRED_PRODUCTION_SQL = f"""
WITH s AS (SELECT * FROM ({SHUT_IN_HOURS_BY_DAY_SQL}) WHERE shut_in_hours > 0),
p AS (SELECT well, prod_date, watercut FROM ({PRODUCTION_UPSERT_SQL}) WHERE watercut IS NOT NULL),
c AS (SELECT s.*, (SELECT arg_max(p.watercut, p.prod_date) FROM p WHERE p.well = s.well AND p.prod_date <= s.day) AS watercut FROM s)
SELECT c.well, w.field, c.day, c.shut_in_hours, c.watercut, w.rated_rate * c.shut_in_hours / 24 AS deferred_fluid,
    w.rated_rate * c.shut_in_hours / 24 * (1 - c.watercut / 100) AS deferred_oil
FROM c JOIN wells w USING (well)
"""

VIBRATION_RISE_WATCH_SQL = f"""
WITH d AS (
    SELECT r.well, reading_time::DATE AS day, avg(vibration) AS mean_vibration
    FROM ({CLEAN_READINGS_SQL}) r LEFT JOIN wells w ON w.well = r.well
    WHERE vibration IS NOT NULL AND (amps > 0 OR freq > 0) AND (pump_installed IS NULL OR reading_time::DATE >= pump_installed)
    GROUP BY ALL
), b AS (SELECT *, first_value(mean_vibration) OVER (PARTITION BY well ORDER BY day) AS baseline FROM d)
SELECT *, CASE WHEN baseline <> 0 THEN 100 * (mean_vibration / baseline - 1) END AS rise_pct,
    coalesce(CASE WHEN baseline <> 0 THEN 100 * (mean_vibration / baseline - 1) >= {RISE_PERCENT} END, false) AS test_due
FROM b
"""

FAILURE_WARNING_VALUE_SQL = f"""
WITH m AS (SELECT * FROM ({CLASSIFY_WINDOWS_SQL}) JOIN ({SHUTIN_RULE_SQL}) USING (well, window_start)),
p AS (SELECT *, lag(shut_in) OVER (PARTITION BY well ORDER BY window_start) AS before FROM m),
stops AS (SELECT well, window_start AS stop FROM p WHERE shut_in AND NOT before),
w AS (
    SELECT m.*, (SELECT min(epoch(stop - m.window_start)) / 3600 FROM stops s
        WHERE s.well = m.well AND stop > m.window_start AND stop <= m.window_start + INTERVAL {WARNING_HOURS} HOURS) AS lead
    FROM m WHERE NOT shut_in
)
SELECT model_code, model_status, count(*) AS n_windows, count(lead) AS n_followed, 100.0 * count(lead) / count(*) AS followed_pct,
    100.0 * count(lead) / count(*) / nullif((SELECT 100.0 * count(lead) / count(*) FROM w), 0) AS lift, avg(lead) AS mean_lead_hours
FROM w GROUP BY model_code, model_status
"""
