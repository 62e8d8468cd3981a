import datetime as dt
import os
import tempfile

import pytest

from pumpwatch.schema import READINGS_SCHEMA
from pumpwatch.sources import formats
from pumpwatch.sources.exports import read_status_csv, write_status_csv
from pumpwatch.sources.production import merge_daily, parse_production
from pumpwatch.sources.readings import clean_readings, load_in_batches, read_clean, read_readings
from tests.helpers import BASE, at, readings_df

NB = " "
PRODUCTION_COLUMNS = (
    "entry_id long, source_file string, line_no int, well string, prod_date string, fwhp string, choke string, "
    "hours_on string, oil string, water string, gross string, gas string, wc string, gor string, cum_oil string, "
    "cum_oil_k string, remarks string"
)


def sheet_line(entry_id, well, date, wc, oil="1,578", choke="96"):
    vals = [f"172{NB}", f"{choke}{NB}", f"24{NB}", f"{oil}{NB}", f"-{NB}", f"1,481{NB}", f"-{NB}", f"{wc}{NB}", f"-{NB}", f"1,530,161{NB}", f"1,530{NB}"]
    return (entry_id, "uploads/x.csv", entry_id + 2, well, date, *vals, None)


def production(spark, lines):
    return spark.createDataFrame(lines, PRODUCTION_COLUMNS)


def test_production_parsing_drops_headers_totals_and_blanks(spark):
    header = (0, "uploads/x.csv", 1, "brx-1 ", "Date", "FWHP", "CHOKE", "TIME PROD", "OIL", "WATER", "GROSS", "GAS", "WC", "GOR", "CUMM OIL", "CUMM OIL", None)
    blank = (9, "uploads/x.csv", 11, "brx-1 ", "", "", "", "", "", "", "", "", "", "", "", "", None)
    lines = [header, sheet_line(1, " brx-1" + NB, "6-Feb-24", "35.50"), sheet_line(2, "brx-1", "7-feb-24", "-", choke="S/I"), blank]
    lines.append((3, "uploads/x.csv", 5, "brx-1", "TOTAL", "", "", "", "9,999", "", "", "", "", "", "", "", None))
    rows = {r["entry_id"]: r for r in parse_production(production(spark, lines)).collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["well"] == "BRX-1" and rows[1]["prod_date"] == dt.date(2024, 2, 6)
    assert rows[1]["oil"] == 1578.0 and rows[1]["watercut"] == 35.5 and rows[1]["water"] is None
    assert rows[2]["watercut"] is None and rows[2]["choke"] == "S/I"


def test_daily_merge_is_idempotent_and_order_free(spark):
    lines = [sheet_line(1, "A", "1-Jan-24", "-"), sheet_line(2, "A", "1-Jan-24", "40.00"), sheet_line(3, "A", "2-Jan-24", "50.00")]
    first, second = production(spark, lines[:2]), production(spark, lines[2:])
    a = merge_daily(merge_daily(None, first), second)
    b = merge_daily(merge_daily(merge_daily(None, second), first), first)
    norm = lambda df: sorted((r["prod_date"], r["entry_id"], r["watercut"], r["n_lines"]) for r in df.collect())
    assert norm(a) == norm(b) == [(dt.date(2024, 1, 1), 1, None, 2), (dt.date(2024, 1, 2), 3, 50.0, 1)]


def test_first_delivery_kept(spark):
    df = readings_df(
        spark,
        [
            {"reading_id": 1, "reading_time": BASE, "amps": 1.0, "source_file": "b.csv", "loaded_at": BASE + dt.timedelta(hours=1)},
            {"reading_id": 1, "reading_time": BASE, "amps": 1.0, "source_file": "a_resend.csv", "loaded_at": BASE + dt.timedelta(hours=1)},
            {"reading_id": 1, "reading_time": BASE, "amps": 1.0, "source_file": "c.csv", "loaded_at": BASE + dt.timedelta(hours=5)},
            {"reading_id": 2, "reading_time": None, "amps": 1.0},
        ],
    )
    rows = clean_readings(df).collect()
    assert len(rows) == 1 and rows[0]["source_file"] == "a_resend.csv"


def test_declared_schema_rejects_mismatch(spark):
    path = tempfile.mkdtemp(prefix="schema-") + "/bad.parquet"
    spark.createDataFrame([(1, "W")], "reading_id string, well string").write.parquet(path)
    with pytest.raises(ValueError):
        read_readings(spark, path)


def test_incremental_load_restarts_without_loss_or_double_count(spark, small_tables):
    raw = read_readings(spark, os.path.join(small_tables, "readings.parquet"))
    expected = sorted(tuple(r) for r in clean_readings(raw).collect())
    target = tempfile.mkdtemp(prefix="incremental-")
    first = load_in_batches(raw, target, batch_days=7, stop_after=2)
    assert len(first) == 2
    rest = load_in_batches(raw, target, batch_days=7)
    assert rest and not set(rest) & set(first)
    again = load_in_batches(raw, target, batch_days=7)
    assert again == []
    got = sorted(tuple(r) for r in read_clean(spark, f"{target}/clean").collect())
    assert got == expected


def test_format_round_trips(spark, small_tables):
    raw = read_readings(spark, os.path.join(small_tables, "readings.parquet"))
    base = tempfile.mkdtemp(prefix="formats-")
    key = lambda r: tuple("nan" if isinstance(v, float) and v != v else v for v in r)
    want = sorted((key(r) for r in raw.collect()), key=str)
    for ext in ("csv", "PARQUET", "feather"):
        path = f"{base}/copy.{ext}"
        formats.write_table(raw, path)
        back = formats.read_table(spark, path, READINGS_SCHEMA)
        got = sorted((key(r) for r in back.collect()), key=str)
        assert got == want, ext
    with pytest.raises(ValueError):
        formats.write_table(raw, f"{base}/copy.xlsx")
    with pytest.raises(FileNotFoundError):
        formats.read_table(spark, f"{base}/missing.parquet", READINGS_SCHEMA)


def test_status_csv_keeps_text_exactly(spark):
    # Advice texts made up for the test: line breaks, quotes, commas and edge spaces.
    advice = ['Line one\nline two, with "quotes"', "  padded  ", " ", ""]
    rows = [(f"W-{i}", dt.datetime(2024, 1, 1, i, 30), i, "Running", a, "") for i, a in enumerate(advice)]
    df = spark.createDataFrame(rows, "well string, Window_Start_Time timestamp_ntz, Prediction int, Status string, Recommendation string, Reason string")
    path = tempfile.mkdtemp(prefix="status-csv-") + "/out"
    write_status_csv(df, path)
    back = {r["well"]: r for r in read_status_csv(spark, path).collect()}
    for well, ts, code, status, text, reason in rows:
        assert back[well]["Recommendation"] == text
        assert back[well]["Window_Start_Time"] == ts and back[well]["Prediction"] == code and back[well]["Reason"] == reason


def test_jobs_read_the_readings_not_a_stale_clean_copy_beside_them(spark, small_tables):
    import shutil

    from pumpwatch.plans import windows as window_jobs
    from pumpwatch.sources.readings import ingest_readings

    folder = tempfile.mkdtemp(prefix="stale-")
    shutil.copy(os.path.join(small_tables, "readings.parquet"), folder)
    raw = read_readings(spark, os.path.join(folder, "readings.parquet"))
    before = sorted(tuple(r)[:3] for r in window_jobs.window_slopes(spark, folder).collect())
    ingest_readings(raw.where("reading_id % 2 = 0"), os.path.join(folder, "clean_readings"), os.path.join(folder, "quarantine"))
    assert before and before == sorted(tuple(r)[:3] for r in window_jobs.window_slopes(spark, folder).collect())


def test_readings_that_arrive_later_in_a_loaded_batch_are_loaded(spark):
    target = tempfile.mkdtemp(prefix="late-")
    rows = [{"reading_id": i, "reading_time": at(i), "loaded_at": at(86400 * i)} for i in range(6)]
    resent = {"reading_id": 5, "reading_time": at(5), "loaded_at": at(86400 * 9), "source_file": "again.csv"}
    ids = lambda: sorted(r["reading_id"] for r in spark.read.parquet(f"{target}/clean").collect())
    load_in_batches(readings_df(spark, [*rows[:2], resent]), target, batch_days=3)
    assert ids() == [0, 1, 5]
    redone = load_in_batches(readings_df(spark, [*rows, resent]), target, batch_days=3)
    assert len(redone) == 3 and ids() == [0, 1, 2, 3, 4, 5]
    assert load_in_batches(readings_df(spark, [*rows, resent]), target, batch_days=3) == []


def test_table_options_pass_through(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    rows = spark.createDataFrame([(1, "a,b"), (2, None)], "n long, s string")
    formats.write_table(rows, f"{folder}/t.CSV", sep="|", nullValue="none")
    assert {tuple(r) for r in formats.read_table(spark, f"{folder}/t.CSV", sep="|", nullValue="none", inferSchema=True).collect()} == {(1, "a,b"), (2, None)}
    assert "1|a,b" in {r[0] for r in spark.read.text(f"{folder}/t.CSV").collect()}
    formats.write_table(rows, f"{folder}/t.parquet", compression="gzip")
    assert all(name.endswith(".gz.parquet") for name in os.listdir(f"{folder}/t.parquet") if name.endswith("parquet"))
    with pytest.raises(ValueError, match="no options"):
        formats.write_table(rows, f"{folder}/t.feather", compression="lz4")
