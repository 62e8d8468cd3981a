"""Near-duplicate texts by SimHash fingerprints, with candidates from pigeonring filtering.

A fingerprint has 64 bits: bit i is set when it is set in over half of the hashes
of the text's word shingles. Two texts are linked when their fingerprints differ
in at most ``MAX_BITS`` = 2 bits.

Finding those pairs. Put the 64 bits on a ring of 16 segments of 4. With at most 2
differing bits there is a segment from which every chain of k consecutive segments
holds at most k * 2 / 16 of them: none in the first 7 segments, at most one in the
first 15. So for some start the first 7 segments agree, and so does at least one
half of the next 8. These 44 bits, for each of 16 starts and 2 halves, are the keys
under which fingerprints meet; one that meets no other is pruned. A key leaves 20
bits free and is only aggregated to its smallest and largest fingerprint, so a
group of copies of any size costs one row per distinct fingerprint.

Checking the distance. Two fingerprints are within 2 bits exactly when flipping at
most one bit of each gives the same value. Each surviving fingerprint is listed
under its 65 such values, at most 65 fingerprints share one, and all that share one
are linked to the smallest among them. No list of all pairs of a group is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pumpwatch.llm.components import connected_components
from pumpwatch.llm.text import text_bytes
from pumpwatch.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 2  # the ring below is laid out for this distance
SEED = 42
SEGMENTS = 16
SEGMENT_BITS = 4
HASHES_AT_ONCE = 1 << 20


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint, as a signed integer, of a UTF-8 text in lower case (A to Z only); 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        octets = hashes[start : start + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of ``text_fingerprint``; a null text counts as empty."""

    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.fromiter((text_fingerprint(t, shingle_words) for t in batch), np.int64, len(batch)))

    return of_batch(text_bytes(text))


def _ring_keys(fp: Column) -> Column:
    """The 32 meeting keys of a fingerprint, each with its start and half in the top bits."""
    keys = []
    for start in range(SEGMENTS):
        turn = start * SEGMENT_BITS
        ring = F.shiftrightunsigned(fp, turn).bitwiseOR(F.shiftleft(fp, 64 - turn)) if turn else fp
        for half in range(2):
            agreeing = (1 << 28) - 1 | 0xFFFF << (28 + 16 * half)
            folded = ring.bitwiseAND(F.lit(agreeing))
            if half:  # bits 44 to 59 move down to 28 to 43
                folded = F.shiftrightunsigned(folded, 16).bitwiseAND(F.lit(0xFFFF << 28)).bitwiseOR(ring.bitwiseAND(F.lit((1 << 28) - 1)))
            keys.append(folded.bitwiseOR(F.lit((2 * start + half) << 44)))
    return F.array(*keys)


def close_links(fingerprints: DataFrame, fp: str = "fp") -> DataFrame:
    """Links (fp, hub) that connect every two distinct fingerprints within 2 bits, directly or through a hub."""
    keyed = fingerprints.select(F.col(fp).alias("fp"), F.explode(_ring_keys(F.col(fp))).alias("ring_key"))
    met = keyed.groupBy("ring_key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    candidates = keyed.join(met.select("ring_key"), "ring_key", "left_semi").select("fp").distinct()
    flips = F.array(F.lit(0), *(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)))
    near = candidates.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("meeting"))
    shared = near.groupBy("meeting").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    links = shared.select(F.array_min("fps").alias("hub"), F.explode("fps").alias("fp"))
    return links.where((F.col("fp") != F.col("hub")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("hub"))) <= MAX_BITS)).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fp, component_id) per row of ``docs``: its fingerprint and the smallest key reachable over links.

    Texts without words have fingerprint 0 and are linked like any others. Rows
    with a null key get a component but never name one, unless no other row is in it.
    """
    prints = checkpointed(docs.select(F.col(key).alias("key"), fingerprint(text, shingle_words).alias("fp")))
    distinct = checkpointed(prints.groupBy("fp").agg(F.min("key").alias("first")))
    components = connected_components(close_links(distinct), "fp", "hub")
    reach = distinct.join(components.withColumnRenamed("node", "fp"), "fp")
    smallest = reach.groupBy("component").agg(F.min("first").alias("reached"))
    joined = reach.join(smallest, "component").select("fp", "reached")
    named = distinct.join(joined, "fp", "left").select("fp", F.coalesce("reached", "first").alias("component_id"))
    return prints.join(checkpointed(named), "fp").select(F.col("key").alias(key), "fp", "component_id")


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row, that of the smallest key, of each group of near-duplicates.

    Rows may share a key: one of them stays for each group that the key is the smallest
    of. Rows with a null key can't be told apart and all stay.
    """
    row = F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("key"), F.xxhash64(text_bytes(text)).alias("content")))
    rows = docs.withColumn("_row", row)
    groups = near_duplicates(rows, "_row", text, shingle_words)
    later = groups.where(F.col("_row") != F.col("component_id")).select(F.col("_row").alias("_later"))
    first = rows.join(later, rows["_row"] == later["_later"], "left_anti")
    copies = Window.partitionBy("_row").orderBy("_row")
    return first.withColumn("_copy", F.row_number().over(copies)).where("_row is null or _copy = 1").drop("_row", "_copy")
