"""Jobs that write copies and stages of the readings, on a few rows of their own."""

from pumpwatch.plans import ingest
from tests.helpers import at, readings_df


def _tables(spark, folder) -> str:
    rows = [{"well": f"W-{i % 3}", "reading_time": at(600 * i), "amps": float(i % 4), "rate": float("nan") if i % 5 else None} for i in range(30)]
    readings_df(spark, rows + rows[:3]).write.parquet(f"{folder}/readings.parquet")
    return str(folder)


def test_copies_are_compared_without_shuffling_rows(spark, tmp_path):
    found = ingest.table_format_conversion(spark, _tables(spark, tmp_path))
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {(name, 33, True) for name in ("csv", "parquet", "feather")}


def test_changed_copies_are_not_equal(spark, tmp_path, monkeypatch):
    read = ingest.formats.read_table

    def changed(spark, path, schema):
        back = read(spark, path, schema)
        if path.endswith("csv"):  # two values change places
            return back.replace({1.0: 2.0, 2.0: 1.0}, subset=["amps"])
        return back.where("reading_id != 7").union(back.where("reading_id = 8")) if path.endswith("parquet") else back

    monkeypatch.setattr(ingest.formats, "read_table", changed)
    found = ingest.table_format_conversion(spark, _tables(spark, tmp_path))
    assert {r["format"]: r["equal"] for r in found.collect()} == {"csv": False, "parquet": False, "feather": True}


def test_stages_drop_repeat_deliveries_once(spark, tmp_path, monkeypatch):
    write, plans = ingest.write_partitioned, []
    monkeypatch.setattr(ingest, "write_partitioned", lambda df, *args, **options: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, *args, **options))
    found = ingest.stage_intermediates(spark, _tables(spark, tmp_path))
    assert sum(r["n_rows"] for r in found.where("stage = 'readings'").collect()) == 33
    assert len(plans) == 6 and not any("Window" in plan for plan in plans)
