"""Selects texts that resemble a target set, by importance resampling over hashed n-grams.

Words and word pairs are hashed into ``BUCKETS`` buckets. Bucket frequencies in the
target texts and in all texts are two generative models. The sum of the log-ratios of a
text's n-grams is the logarithm of its importance weight, how much likelier the target
model makes the text. Adding Gumbel noise to it and keeping the k highest values draws k
texts without replacement with probabilities in proportion to their weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.staging import staged
from pumpwatch.llm.text import text_bytes

BUCKETS = 1 << 16
WORDS_KEPT = 500_000
TARGET_ROWS = 50_000  # texts that the target model is counted from, at most


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = code = zlib.crc32(word)
        return code


def _buckets(text: bytes, hashes: _WordHashes) -> np.ndarray:
    """Buckets of the words, A to Z in lower case, and of the pairs of neighbours."""
    if len(hashes) > WORDS_KEPT:
        hashes.clear()
    words = text.lower().split()
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]
    return (np.concatenate([codes * np.uint64(0xC2B2AE3D27D4EB4F), pairs]) >> np.uint64(48)).astype(np.int64) % BUCKETS


def log_ratios(texts: DataFrame, target: str, text: str) -> np.ndarray:
    """log(P(bucket | target) / P(bucket | all)) of every bucket, over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, counts = _WordHashes(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for content, wanted in zip(batch["text"], batch["target"], strict=True):
                found = np.bincount(_buckets(content, hashes), minlength=BUCKETS)
                counts[0] += found
                if wanted:
                    counts[1] += found
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "every": counts[0], "wanted": counts[1]})

    narrow = texts.select(text_bytes(text).alias("text"), F.coalesce(F.col(target), F.lit(False)).alias("target"))
    counted = narrow.mapInPandas(count, "bucket long, every long, wanted long").where("every > 0")
    rows = counted.groupBy("bucket").agg(F.sum("every"), F.sum("wanted")).collect()
    counts = np.zeros((2, BUCKETS))
    for bucket, every, wanted in rows:
        counts[:, bucket] = every, wanted
    common = (counts[0] + 1) / (counts[0].sum() + BUCKETS)
    # The target model starts from the common one, so buckets it says little about weigh little.
    return np.log((counts[1] / common + BUCKETS) / (counts[1].sum() + BUCKETS))


def _kth_highest(keys: DataFrame, k: int, enough: int = 10_000) -> tuple[float, int] | None:
    """The k-th row by value, then id, found by narrowing down a range of values until few rows are left."""
    low, high = keys.agg(F.min("value"), F.max("value")).first()
    above = 0
    inside = keys
    while low is not None and low < high:
        width = (high - low) / 1000
        step = F.least(F.floor((F.col("value") - low) / width), F.lit(999))
        rows = sorted(((r["step"], r["n"], r["low"], r["high"]) for r in inside.groupBy(step.alias("step")).agg(
            F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()), reverse=True)
        for _, n, low, high in rows:
            if above + n >= k:
                break
            above += n
        inside = keys.where(F.col("value").between(low, high))
        if n <= enough:
            break
    ranked = inside.orderBy(F.desc("value"), "id").limit(max(k - above, 1)).collect() if low is not None else []
    return (ranked[-1]["value"], ranked[-1]["id"]) if ranked else None


def resample(docs: DataFrame, target: DataFrame, share: float, key: str = "doc_id", text: str = "text", seed: int = 7) -> DataFrame:
    """(key, log_ratio, value) of the ``share`` of ``docs`` drawn by importance; ``target`` lists the keys to resemble.

    The target model is counted from all of them, or ``TARGET_ROWS`` picked by a hash of
    their key; the other model from every text.
    The draw depends on the keys and ``seed`` alone, so a repeated run gives the same
    rows. Null and empty texts have a log-ratio of 0. Rows with a null key aren't drawn. Rows
    that share a key have the same noise; the last place may go to all rows of a key that
    have the same text.
    """
    listed = target.select(F.col(key).alias("id")).where("id is not null").distinct()
    wanted = F.broadcast(listed.orderBy(F.xxhash64("id"), "id").limit(TARGET_ROWS).withColumn("target", F.lit(True)))
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(texts.join(wanted, "id", "left"), "target", "text"))

    @F.pandas_udf("double")
    def log_weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _WordHashes()
        for batch in batches:
            found = (_buckets(content, hashes) for content in batch)
            yield pd.Series([float(ratios.value[b].sum()) if len(b) else 0.0 for b in found], dtype=float)

    uniform: Column = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + F.lit(0.5)) / float(1 << 53)
    scored = texts.where("id is not null").select("id", log_weight(text_bytes("text")).alias("log_ratio"))
    drawn = staged(scored.withColumn("value", F.col("log_ratio") - F.log(-F.log(uniform))), "importance")
    wanted_rows = round(share * drawn.count())
    last = _kth_highest(drawn, wanted_rows) if wanted_rows > 0 else None
    if last is None:
        return drawn.limit(0).withColumnRenamed("id", key)
    value, doc = last
    kept = (F.col("value") > value) | ((F.col("value") == value) & (F.col("id") <= F.lit(doc)))
    return drawn.where(kept).withColumnRenamed("id", key)
