"""Cuts a corpus into shards of nearly equal size that never part a group of rows.

Groups stand in the order of a 64-bit hash of their value, and each shard takes a
contiguous run of them. The largest shard is as small as that order allows: a
binary search finds the smallest capacity for which filling shards greedily needs
no more than the wanted number. Within it, the cuts are then placed as evenly as
they can be, so that one large group doesn't leave other shards empty.

The driver never sees all groups. It starts from the sizes of a few thousand equal
ranges of the hash and searches twice: once as if a range could be cut anywhere,
once as if it could not be cut at all. The true capacity lies between the two
answers, so only ranges in which a cut can fall are divided further, until both
answers agree. Everything that touches rows is a DataFrame expression.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pumpwatch.session import checkpointed

FIRST_BITS = 12  # ranges of the first histogram, as a power of 2
MORE_BITS = 6  # into which an open range is divided, again and again
NUMBERED_TOGETHER = 1_000  # rows of a shard that are numbered in one window


class Ranges:
    """Consecutive ranges of the hash: (first value, bits left inside, size, number of groups)."""

    def __init__(self, parts: list[tuple[int, int, int, int]]) -> None:
        self.parts = sorted(parts)
        self.ends = [0, *accumulate(size for _, _, size, _ in self.parts)]

    def fill(self, capacity: int, divisible: bool) -> list[int]:
        """Where greedy shards of ``capacity`` end, in size from the start, until all is placed or one can't be filled."""
        cuts, at = [], 0
        while at < self.ends[-1]:
            last = bisect_right(self.ends, at + capacity) - 1
            reached = self.ends[last]
            if divisible and last < len(self.parts) and self.parts[last][3] > 1:
                reached = at + capacity
            if reached <= at:
                return [*cuts, -1]
            at = reached
            cuts.append(at)
        return cuts

    def smallest_capacity(self, shards: int, divisible: bool) -> int:
        low, high = -(-self.ends[-1] // shards) if self.parts else 0, self.ends[-1]
        while low < high:
            middle = (low + high) // 2
            cuts = self.fill(middle, divisible)
            if len(cuts) <= shards and cuts[-1] >= 0:
                high = middle
            else:
                low = middle + 1
        return low

    def even_cuts(self, capacity: int, shards: int) -> list[int]:
        """Ends of the shards but the last, as even as ``capacity`` allows: it binds only around large groups."""
        total, needed = self.ends[-1], [self.ends[-1]]
        for _ in range(shards - 1):  # the earliest end from which the shards after it hold the rest
            needed.append(self.ends[bisect_left(self.ends, needed[-1] - capacity)])
        cuts, at = [], 0
        for after in range(shards - 1, 0, -1):
            even = at + (total - at) / (after + 1)
            near = bisect_left(self.ends, even)
            near = min((k for k in (near - 1, near) if 0 <= k < len(self.ends)), key=lambda k: abs(self.ends[k] - even))
            latest = self.ends[bisect_right(self.ends, at + capacity) - 1]
            at = min(max(self.ends[near], needed[after], at), latest)
            cuts.append(at)
        return cuts

    def open_ranges(self, low: int, high: int) -> set[int]:
        """Ranges of several groups that a cut can fall into for some capacity from ``low`` to ``high``."""
        found: set[int] = set()
        early, late = self.fill(low, False), self.fill(high, True)
        for i, end in enumerate(late):
            start = early[i] if i < len(early) and early[i] >= 0 else 0
            first, last = bisect_right(self.ends, start) - 1, bisect_right(self.ends, end) - 1
            found.update(k for k in range(max(first, 0), min(last + 1, len(self.parts))) if self.parts[k][3] > 1)
        return found


def _histogram(groups: DataFrame, open_bits: dict[int, int] | None) -> list[tuple[int, int, int, int]]:
    """Sizes of the first ranges, or of the parts of the open ones, given as {first value: bits left inside}."""
    if open_bits is None:
        bits = 63 - FIRST_BITS
        cut = groups.select(F.shiftleft(F.shiftright("place", bits), bits).alias("start"), F.lit(bits).alias("bits"), "size")
    else:
        schema = "range_start long, inside int"
        ranges = F.broadcast(groups.sparkSession.createDataFrame(list(open_bits.items()), schema))
        cut = None
        for inside in sorted(set(open_bits.values())):
            bits = max(inside - MORE_BITS, 0)
            of_range = F.shiftleft(F.shiftright("place", inside), inside)
            part = groups.join(ranges.where(F.col("inside") == inside), of_range == F.col("range_start"))
            part = part.select(F.shiftleft(F.shiftright("place", bits), bits).alias("start"), F.lit(bits).alias("bits"), "size")
            cut = part if cut is None else cut.unionByName(part)
    rows = cut.groupBy("start", "bits").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    return [(r["start"], r["bits"], r["size"], r["n"]) for r in rows]


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """First ``place`` of each shard but the first, for groups given as (place from 0 to 2^63 - 1, size above 0)."""
    parts = _histogram(groups, None)
    while True:
        ranges = Ranges(parts)
        low, high = ranges.smallest_capacity(shards, True), ranges.smallest_capacity(shards, False)
        to_divide = ranges.open_ranges(low, high) if low < high else set()
        if not to_divide:
            break
        opened = {ranges.parts[k][0]: ranges.parts[k][1] for k in to_divide}
        parts = [p for k, p in enumerate(ranges.parts) if k not in to_divide] + _histogram(groups, opened)
    cuts = ranges.even_cuts(high, shards) if parts else []
    return [ranges.parts[bisect_left(ranges.ends, cut)][0] for cut in cuts if cut < ranges.ends[-1]]


def place_of(group: Column) -> Column:
    """Position of a group in the order, from 0 to 2^63 - 1; null has one of its own."""
    return F.shiftrightunsigned(F.xxhash64(group), 1)


def shard(rows: DataFrame, group: Column, size: Column, key: Column, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, numbered without gaps inside a shard.

    Rows equal in ``group`` share a shard. ``size`` is above 0; ``key`` spreads the
    numbering of a large shard over tasks. With fewer groups than shards, some stay empty.
    """
    kept = F.struct(*[c for c in rows.columns if c not in ("shard", "slot")])  # apart from the columns used here
    placed = checkpointed(rows.select(kept.alias("row"), place_of(group).alias("place"), size.alias("size"), key.alias("key")))
    groups = checkpointed(placed.groupBy("place").agg(F.sum("size").alias("size")))
    starts = shard_starts(groups, shards)
    number = sum(((F.col("place") >= F.lit(start)).cast("int") for start in starts), F.lit(0))
    dealt = placed.withColumn("shard", number)
    counts = dealt.groupBy("shard").agg(F.ceil(F.count("*") / NUMBERED_TOGETHER).alias("parts"))
    dealt = dealt.join(F.broadcast(counts), "shard").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    filled = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
    offsets = filled.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place", "key"))
    numbered = dealt.withColumn("within", within).join(offsets, ["shard", "part"])
    return numbered.select("row.*", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))
