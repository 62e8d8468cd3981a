"""Shards against the smallest capacity found by trying every contiguous partition."""

import random

import pytest
from pyspark.sql import functions as F

from pumpwatch.llm import sharding


def _least_capacity(sizes, shards):
    def needed(capacity):
        used, room = 0, 0
        for size in sizes:
            if size > capacity:
                return shards + 1
            if size > room:
                used, room = used + 1, capacity
            room -= size
        return used

    return next(c for c in range(1, sum(sizes) + 1) if needed(c) <= shards)


@pytest.mark.parametrize(("n", "shards", "hot"), [(300, 7, False), (300, 7, True), (5, 8, False), (1, 3, False), (900, 40, True)])
def test_largest_shard_is_as_small_as_possible(spark, monkeypatch, n, shards, hot):
    monkeypatch.setattr(sharding, "FIRST_BITS", 3)
    monkeypatch.setattr(sharding, "MORE_BITS", 2)
    pick = random.Random(n + hot)
    rows = [(i, f"g{pick.randrange(n)}" if i % 9 else None, pick.randint(1, 40), 5) for i in range(n)]
    rows += [(n + i, "hot", 20, 5) for i in range(n // 3 if hot else 0)]
    table = spark.createDataFrame(rows, "id long, grp string, bytes long, shard int")
    found = sharding.shard(table, F.col("grp"), F.col("bytes"), F.col("id"), shards).withColumn("place", sharding.place_of(F.col("grp"))).collect()
    assert sorted(r["id"] for r in found) == sorted(r[0] for r in rows)
    groups, filled = {}, {}
    for r in found:
        groups.setdefault(r["place"], [set(), 0])
        groups[r["place"]][0].add(r["shard"])
        groups[r["place"]][1] += r["bytes"]
        filled.setdefault(r["shard"], []).append(r)
    assert all(len(used) == 1 for used, _ in groups.values())
    in_order = [min(groups[p][0]) for p in sorted(groups)]
    assert in_order == sorted(in_order) and set(in_order) <= set(range(shards))
    assert max(sum(r["bytes"] for r in s) for s in filled.values()) == _least_capacity([groups[p][1] for p in sorted(groups)], shards)
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in filled.values())


def test_empty_table(spark):
    table = spark.createDataFrame([], "id long, grp string, bytes long")
    assert sharding.shard(table, F.col("grp"), F.col("bytes"), F.col("id"), 4).count() == 0


def test_columns_named_like_those_used_inside_stay(spark):
    names = ["place", "size", "key", "part", "parts", "within", "row"]
    table = spark.createDataFrame([(i, *names) for i in range(20)], "id long, " + ", ".join(f"{n} string" for n in names))
    rows = sharding.shard(table, F.col("id"), F.lit(1), F.col("id"), 3).collect()
    assert len(rows) == 20 and all([r[n] for n in names] == names for r in rows)
