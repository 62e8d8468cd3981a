"""Builders of small reading tables for hand-computed cases."""

from __future__ import annotations

import datetime as dt

from pumpwatch.schema import READINGS_SCHEMA

BASE = dt.datetime(2024, 1, 1)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def readings_df(spark, rows: list[dict]):
    """Readings from dicts; missing columns are null, ids follow the list order unless given."""
    full = []
    for i, r in enumerate(rows):
        rec = {f.name: None for f in READINGS_SCHEMA.fields}
        rec.update({"reading_id": i, "well": "W-1", "source_file": "f.csv", "loaded_at": BASE})
        rec.update(r)
        full.append(tuple(rec[f.name] for f in READINGS_SCHEMA.fields))
    return spark.createDataFrame(full, READINGS_SCHEMA)


def by_key(df, key: str = "reading_id") -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
