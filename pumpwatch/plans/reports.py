"""Report jobs over window statuses: block roll-ups, events, distributions and chart data.

The window statuses come from the engineering rules (:func:`rule_statuses`),
which need only readings and production.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions.time import ntz
from pumpwatch.operators import reports, rollup, rules, windows
from pumpwatch.plans.common import raw_readings, readings, table
from pumpwatch.session import staged
from pumpwatch.sources.readings import analysis_readings
from pumpwatch.plans.status import (
    RULE_WINDOW_STATUS_SQL,
    WINDOW_FEATURES_VARIES_SQL,
    dominant_sql,
    rule_statuses,
)
from pumpwatch.schema import SLOPE_COLUMNS, SLOPES
from pumpwatch.sources.production import day_watercut

REPORT_DAY = dt.date(2024, 2, 15)
PREVIEW_ROWS = 500


def dominant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.dominant_status(rule_statuses(spark, tables_dir))


def dominant_status_3h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant status per well and 3-hour block with the app's tie rules."""
    return dominant(spark, tables_dir)


def modal_status_3h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain most frequent status per well and 3-hour block."""
    return rollup.modal_status(rule_statuses(spark, tables_dir))


def majority_status_3h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook's majority status per well and 3-hour block."""
    return rollup.majority_status(rule_statuses(spark, tables_dir))


def detected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks whose dominant status is not Running, as event bands."""
    return rollup.events(dominant(spark, tables_dir)).select("well", "block_start", "block_end", "status")


def daily_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event blocks per well and day with the day's most frequent event status."""
    return rollup.daily_events(dominant(spark, tables_dir))


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each dominant status among a well's blocks."""
    return rollup.status_distribution(dominant(spark, tables_dir))


def recommendation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice text per well for its non-Running statuses, most frequent first."""
    return rollup.recommendation_summary(dominant(spark, tables_dir), table(spark, tables_dir, "status_codes"))


def event_band_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable label of each event band."""
    return rollup.band_labels(dominant(spark, tables_dir))


def status_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-to-back event blocks of one status merged into episodes."""
    return rollup.episodes(dominant(spark, tables_dir))


def top_wells_by_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten wells with the most event blocks."""
    return rollup.top_wells(dominant(spark, tables_dir), 10)


def status_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 500 window statuses of each well with their advice."""
    first = reports.first_windows(rule_statuses(spark, tables_dir), PREVIEW_ROWS)
    with_advice = rules.with_advice(first.select("well", "window_start", "code"), table(spark, tables_dir, "status_codes"))
    return with_advice.select("well", "window_start", "code", F.col("label").alias("status"), F.col("advice").alias("recommendation"))


def statuses_on_day(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Window statuses of every well on one calendar day.

    The day bounds are applied to the raw deliveries, before de-duplication,
    so they reach the Parquet scan and everything else is skipped (windows
    never straddle midnight, and copies of a reading share its time).
    """
    lo = dt.datetime.combine(day, dt.time())
    hi = lo + dt.timedelta(days=1)
    in_day = (F.col("reading_time") >= ntz(lo)) & (F.col("reading_time") < ntz(hi))
    rows = analysis_readings(raw_readings(spark, tables_dir).where(in_day))
    feats = rules.with_watercut(windows.window_features(rows), day_watercut(table(spark, tables_dir, "production")))
    return rules.rule_status(feats)


def slopes_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each report request, the window slopes of its well within its time range."""
    requests = reports.parse_requests(table(spark, tables_dir, "zoom_requests"))
    slopes = staged(windows.window_slopes(readings(spark, tables_dir)).drop("n_readings"), "window-slopes")
    return reports.windows_in_range(requests, slopes).select("request_id", "well", "window_start", *SLOPE_COLUMNS)


def bands_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each request with a readable range: overlapping event bands, midpoints and the highest slope."""
    requests = reports.parse_requests(table(spark, tables_dir, "zoom_requests")).where(
        F.col("lo").isNotNull() & F.col("hi").isNotNull()
    )
    feats, dominant = _features_and_blocks(spark, tables_dir)
    bands = reports.bands_in_range(requests, rollup.events(dominant))
    slopes = feats.select("well", "window_start", F.greatest(*SLOPE_COLUMNS).alias("_top"))
    top = (
        reports.windows_in_range(requests.withColumn("valid", F.col("lo") <= F.col("hi")), slopes, whole_well_when_unranged=False)
        .groupBy("request_id")
        .agg(F.max("_top").alias("y_max"))
    )
    return bands.join(top, "request_id", "left").select(
        "request_id",
        "well",
        "block_start",
        "block_end",
        "status",
        (F.col("block_start") + F.expr(f"INTERVAL {reports.BAND_HALF_WIDTH}")).alias("midpoint"),
        "y_max",
    )


def _features_and_blocks(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Window features and dominant rule statuses of the 3-hour blocks, each worked out once."""
    feats = staged(windows.window_features(readings(spark, tables_dir)), "window-features")
    statuses = rules.rule_status(rules.with_watercut(feats, day_watercut(table(spark, tables_dir, "production"))))
    return feats, staged(rollup.dominant_status(statuses), "blocks")


def slope_series_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chart document per well: window times, slope series and event bands."""
    feats, dominant = _features_and_blocks(spark, tables_dir)
    return reports.slope_series_document(feats.select("well", "window_start", *SLOPE_COLUMNS), dominant)


def well_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole report of each well in one row.

    Block and event counts, the status distribution, the recommendation text,
    the chart document, daily event counts, the status preview and, where a time
    range was requested for the well, the slopes and event bands of the last one.
    All parts come from window features and blocks that are worked out once.
    """
    feats, dom = _features_and_blocks(spark, tables_dir)
    vocabulary = table(spark, tables_dir, "status_codes")
    statuses = rules.rule_status(rules.with_watercut(feats, day_watercut(table(spark, tables_dir, "production"))))
    blocks = dom.groupBy("well").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.count(F.when(F.col("dominant_status") != rollup.RUNNING_LABEL, 1)).alias("n_event_blocks"),
        F.count(F.when(F.col("dominant_status") == rollup.SHUT_IN_LABEL, 1)).alias("n_shut_in_blocks"),
    )
    distribution = rollup.status_distribution(dom).groupBy("well").agg(
        F.array_sort(F.collect_list(F.struct("status", "n_blocks", "pct_all", "pct_non_running"))).alias("distribution")
    )
    daily = rollup.daily_events(dom).groupBy("well").agg(
        F.array_sort(F.collect_list(F.struct("day", "n_events", "status"))).alias("daily_events")
    )
    labels = rollup.band_labels(dom).groupBy("well").agg(F.array_sort(F.collect_list(F.struct("block_start", "label"))).alias("_labels"))
    preview = (
        rules.with_advice(reports.first_windows(statuses, PREVIEW_ROWS), vocabulary)
        .groupBy("well")
        .agg(F.array_sort(F.collect_list(F.struct("window_start", "code", "status", F.col("advice").alias("recommendation")))).alias("preview"))
    )
    summary = rollup.recommendation_summary(dom, vocabulary)
    slopes = feats.select("well", "window_start", *SLOPE_COLUMNS)
    chart = reports.slope_series_document(slopes, dom)
    asked = reports.latest_ranges(reports.parse_requests(table(spark, tables_dir, "zoom_requests")))
    points = F.array_sort(F.collect_list(F.struct("window_start", *SLOPE_COLUMNS)))
    bands = F.array_sort(F.collect_list(F.struct("block_start", "block_end", "status")))
    zoom = (
        asked.join(reports.windows_in_range(asked, slopes).groupBy("well").agg(points.alias("points")), "well", "left")
        .join(reports.bands_in_range(asked, rollup.events(dom)).groupBy("well").agg(bands.alias("bands")), "well", "left")
        .select("well", F.struct("request_id", "lo", "hi", "points", "bands").alias("requested_range"))
    )
    return (
        blocks.join(distribution, "well", "left")
        .join(summary, "well", "left")
        .join(labels.select("well", F.transform("_labels", lambda x: x["label"]).alias("events")), "well", "left")
        .join(daily, "well", "left")
        .join(chart, "well", "left")
        .join(preview, "well", "left")
        .join(zoom, "well", "left")
        .withColumn("summary", F.coalesce(F.col("summary"), F.lit("")))
    )


# --- DuckDB statements -----------------------------------------------------------

_DOMINANT = dominant_sql(RULE_WINDOW_STATUS_SQL)

DOMINANT_STATUS_3H_SQL = _DOMINANT

MODAL_STATUS_3H_SQL = f"""
WITH c AS (
    SELECT well, time_bucket(INTERVAL '3 hours', window_start, TIMESTAMP '1970-01-01') AS block_start,
        status, count(*) AS n, min(window_start) AS first_window
    FROM ({RULE_WINDOW_STATUS_SQL}) GROUP BY ALL
)
SELECT well, block_start, block_start + INTERVAL 3 HOUR AS block_end, status AS modal_status,
    sum(n) OVER (PARTITION BY well, block_start) AS n_windows
FROM c
QUALIFY row_number() OVER (PARTITION BY well, block_start ORDER BY n DESC, first_window) = 1
"""


def majority_sql(statuses_sql: str) -> str:
    """The notebook's status of 3-hour blocks over the window statuses of ``statuses_sql``."""
    return f"""
WITH c AS (
    SELECT well, time_bucket(INTERVAL '3 hours', window_start, TIMESTAMP '1970-01-01') AS block_start,
        status, count(*) AS n, min(window_start) AS first_window
    FROM ({statuses_sql}) GROUP BY ALL
), d AS (
    SELECT *, sum(n) OVER (PARTITION BY well, block_start::DATE, status) AS day_n FROM c
), b AS (
    SELECT well, block_start, sum(n) AS total,
        sum(n) FILTER (WHERE status = 'Shut-in') AS shut,
        sum(n) FILTER (WHERE status NOT IN ('Running', 'Shut-in')) AS faults
    FROM c GROUP BY ALL
), lead AS (
    SELECT well, block_start, status FROM d WHERE status NOT IN ('Running', 'Shut-in')
    QUALIFY row_number() OVER (PARTITION BY well, block_start ORDER BY n DESC, day_n DESC, first_window) = 1
)
SELECT b.well, b.block_start, b.block_start + INTERVAL 3 HOUR AS block_end,
    CASE WHEN coalesce(shut, 0) * 2 > total THEN 'Shut-in'
         WHEN coalesce(faults, 0) > 0 AND coalesce(faults, 0) * 2 >= total - coalesce(shut, 0) THEN lead.status
         ELSE 'Running' END AS majority_status,
    total AS n_windows
FROM b LEFT JOIN lead USING (well, block_start)
"""


MAJORITY_STATUS_3H_SQL = majority_sql(RULE_WINDOW_STATUS_SQL)

DETECTED_EVENTS_SQL = f"""
SELECT well, block_start, block_end, dominant_status AS status FROM ({_DOMINANT}) WHERE dominant_status <> 'Running'
"""

DAILY_EVENTS_SQL = f"""
WITH e AS ({DETECTED_EVENTS_SQL}), c AS (
    SELECT well, block_start::DATE AS day, status, count(*) AS n, min(block_start) AS first_block FROM e GROUP BY ALL
)
SELECT well, day, sum(n) OVER (PARTITION BY well, day) AS n_events, status FROM c
QUALIFY row_number() OVER (PARTITION BY well, day ORDER BY n DESC, first_block) = 1
"""

STATUS_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT well, dominant_status AS status, count(*) AS n_blocks FROM ({_DOMINANT}) GROUP BY ALL)
SELECT well, status, n_blocks,
    100.0 * n_blocks / sum(n_blocks) OVER (PARTITION BY well) AS pct_all,
    CASE WHEN status <> 'Running' THEN
        100.0 * n_blocks / sum(CASE WHEN status <> 'Running' THEN n_blocks END) OVER (PARTITION BY well) END AS pct_non_running
FROM c
"""

RECOMMENDATION_SUMMARY_SQL = f"""
WITH e AS ({DETECTED_EVENTS_SQL}), c AS (
    SELECT well, status, count(*) AS n, min(block_start) AS first_block FROM e GROUP BY ALL
)
SELECT well,
    CASE WHEN count(*) FILTER (WHERE status IN ('Low PI', 'Shut-in')) > 0 THEN
        'Recommendations:' || chr(10) || string_agg('- ' || c.status || ': ' || coalesce(s.advice, ''), chr(10)
            ORDER BY n DESC, first_block) FILTER (WHERE c.status IN ('Low PI', 'Shut-in'))
    ELSE '' END AS summary
FROM c LEFT JOIN status_codes s ON s.label = c.status
GROUP BY well
"""

EVENT_BAND_LABELS_SQL = f"""
SELECT well, block_start,
    strftime(block_start, '%Y-%m-%d %H:%M:%S') || '–' || strftime(block_end, '%H:%M:%S') || ': ' || status AS label
FROM ({DETECTED_EVENTS_SQL})
"""

STATUS_EPISODES_SQL = f"""
WITH e AS ({DETECTED_EVENTS_SQL}), f AS (
    SELECT *, CASE WHEN lag(block_end) OVER w = block_start AND lag(status) OVER w = status THEN 0 ELSE 1 END AS new
    FROM e WINDOW w AS (PARTITION BY well ORDER BY block_start)
), g AS (SELECT *, sum(new) OVER (PARTITION BY well ORDER BY block_start) AS ep FROM f)
SELECT well, first(status) AS status, min(block_start) AS episode_start, max(block_end) AS episode_end,
    count(*) AS n_blocks
FROM g GROUP BY well, ep
"""

TOP_WELLS_BY_EVENTS_SQL = f"""
WITH c AS (
    SELECT well, count(*) FILTER (WHERE dominant_status <> 'Running') AS n_event_blocks, count(*) AS n_blocks
    FROM ({_DOMINANT}) GROUP BY well
)
SELECT (row_number() OVER (ORDER BY n_event_blocks DESC, well))::INTEGER AS rank, well, n_event_blocks, n_blocks
FROM c WHERE n_event_blocks > 0
QUALIFY rank <= 10
"""

STATUS_PREVIEW_SQL = f"""
SELECT r.well, r.window_start, r.code, s.label AS status, s.advice AS recommendation
FROM ({RULE_WINDOW_STATUS_SQL}) r LEFT JOIN status_codes s ON s.code = r.code
QUALIFY row_number() OVER (PARTITION BY r.well ORDER BY r.window_start) <= 500
"""

STATUSES_ON_DAY_SQL = f"""
SELECT well, window_start, code, status FROM ({RULE_WINDOW_STATUS_SQL})
WHERE window_start >= TIMESTAMP '2024-02-15 00:00:00' AND window_start < TIMESTAMP '2024-02-16 00:00:00'
"""

_REQUESTS = r"""
SELECT request_id, upper(regexp_replace(well, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS well,
    zoom_start IS NOT NULL AND zoom_end IS NOT NULL AND zoom_start <> '' AND zoom_end <> '' AS ranged,
    CASE WHEN regexp_full_match(zoom_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(zoom_start, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(zoom_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
         THEN try_strptime(zoom_start, '%Y-%m-%dT%H:%M') END AS lo,
    CASE WHEN regexp_full_match(zoom_end, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(zoom_end, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(zoom_end, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
         THEN try_strptime(zoom_end, '%Y-%m-%dT%H:%M') END AS hi
FROM zoom_requests
"""

_SLOPE_NAMES = ", ".join(SLOPES)
SLOPES_IN_RANGE_SQL = f"""
SELECT q.request_id, q.well, f.window_start, {', '.join('f.' + s for s in SLOPES)}
FROM ({_REQUESTS}) q JOIN ({WINDOW_FEATURES_VARIES_SQL}) f ON f.well = q.well
WHERE NOT q.ranged OR (f.window_start >= q.lo AND f.window_start <= q.hi)
"""

BANDS_IN_RANGE_SQL = f"""
WITH q AS (SELECT * FROM ({_REQUESTS}) WHERE lo IS NOT NULL AND hi IS NOT NULL),
top AS (
    SELECT q.request_id, max(greatest({', '.join('f.' + s for s in SLOPES)})) AS y_max
    FROM q JOIN ({WINDOW_FEATURES_VARIES_SQL}) f ON f.well = q.well AND f.window_start >= q.lo AND f.window_start <= q.hi
    GROUP BY q.request_id
)
SELECT q.request_id, q.well, e.block_start, e.block_end, e.status,
    e.block_start + INTERVAL 90 MINUTE AS midpoint, top.y_max
FROM q JOIN ({DETECTED_EVENTS_SQL}) e ON e.well = q.well AND e.block_end >= q.lo AND e.block_start <= q.hi
LEFT JOIN top USING (request_id)
"""
