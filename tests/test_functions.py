import datetime as dt

from pyspark.sql import functions as F

from pumpwatch.functions.numeric import format_fixed, is_close
from pumpwatch.functions.status import restrict_code, severity, status_label
from pumpwatch.functions.text import clean_column_name, parse_day_month_year, parse_dirty_number, well_key
from pumpwatch.functions.time import calendar_features, parse_zoom_bound


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_dirty_numbers(spark):
    assert one(spark, parse_dirty_number, "1,578 ") == 1578.0
    assert one(spark, parse_dirty_number, "- ") is None
    assert one(spark, parse_dirty_number, "S/I") is None
    assert one(spark, parse_dirty_number, "35%") == 35.0
    assert one(spark, parse_dirty_number, "") is None
    assert one(spark, parse_dirty_number, None) is None


def test_day_month_year(spark):
    assert one(spark, parse_day_month_year, "6-Feb-24") == dt.date(2024, 2, 6)
    assert one(spark, parse_day_month_year, "16-feb-24") == dt.date(2024, 2, 16)
    assert one(spark, parse_day_month_year, "Date") is None
    assert one(spark, parse_day_month_year, "TOTAL") is None
    assert one(spark, parse_day_month_year, "") is None


def test_names(spark):
    assert one(spark, well_key, " brx-0007 ") == "BRX-0007"
    assert one(spark, clean_column_name, "TIME PROD") == "time_prod"
    assert one(spark, clean_column_name, "Vibration (gravit) (Raw)") == "vibration_(gravit)_(raw)"


def test_full_watercut_tolerance(spark):
    assert one(spark, lambda c: is_close(c, 100.0), 99.999, "double") is True
    assert one(spark, lambda c: is_close(c, 100.0), 99.9989, "double") is False
    assert one(spark, lambda c: is_close(c, 100.0), None, "double") is False


def test_zoom_bounds(spark):
    assert one(spark, parse_zoom_bound, "2024-03-09 10:00:00") == dt.datetime(2024, 3, 9, 10)
    assert one(spark, parse_zoom_bound, "2024-03-09T10:30") == dt.datetime(2024, 3, 9, 10, 30)
    assert one(spark, parse_zoom_bound, "2024-03-09") is None
    assert one(spark, parse_zoom_bound, "not a time") is None
    assert one(spark, parse_zoom_bound, "2024-13-09 10:00:00") is None


def test_fixed_point_text(spark):
    assert one(spark, format_fixed, 0.03125, "double") == "0.0312"
    assert one(spark, format_fixed, 1234.5, "double") == "1234.5000"
    assert one(spark, format_fixed, 1234567.25, "double") == "1234567.2500"
    assert one(spark, format_fixed, -2.0, "double") == "-2.0000"


def test_status_vocabulary(spark):
    assert one(spark, status_label, 11, "int") == "Shut-in"
    assert one(spark, status_label, 42, "int") == "Unidentified"
    assert one(spark, severity, "Increase in Watercut") == 3
    assert one(spark, severity, "Low PI") == 0
    assert one(spark, restrict_code, 2, "int") == 0
    assert one(spark, restrict_code, 1, "int") == 1


def test_calendar(spark):
    row = (
        spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 5),)], "t timestamp_ntz")
        .select(*[c.alias(n) for n, c in calendar_features(F.col("t")).items()])
        .first()
    )
    assert (row["hour"], row["day_of_week"], row["month"]) == (23, 6, 1)
