"""Draws the texts that resemble a target distribution most, by hashed n-gram gains and Gumbel noise.

Separators of a text are collapsed to single spaces. An overlapped regular expression
between word boundaries then emits every run of words, and the CRC-32 of a run picks its
bucket. A bucket's gain says how much likelier it is in the target texts than in the
corpus; a text's weight is the mean gain of its runs. The texts with the highest sums
of weight and Gumbel noise are a sample without replacement.

Each text is scanned once. Its buckets are kept in the shared working folder, for the
gains are known only when all texts are counted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.ranking import numbered
from pumpwatch.llm.staging import staged
from pumpwatch.llm.text import text_bytes

# Words are ASCII letters and digits and all characters beyond ASCII; A to Z become lower case.
SPACED = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c >= 128 else 32 for c in range(256))
RUNS_KEPT = 500_000  # distinct runs whose bucket a task remembers


@dataclass(frozen=True)
class Draw:
    """What is counted and how much is drawn."""

    shortest: int = 1  # words in a run
    longest: int = 1
    buckets: int = 10_000
    percent: int = 10  # of the texts that are long enough
    least_words: int = 20
    seed: str = "2024"


class _Buckets(dict):
    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, run: bytes) -> int:
        self[run] = bucket = zlib.crc32(run) % self.buckets
        return bucket


def run_patterns(shortest: int, longest: int) -> list[regex.Pattern]:
    """One expression per length, matching that many words from one word boundary to another."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % (n - 1)) for n in range(shortest, longest + 1)]


def runs(text: Column, draw: Draw) -> Column:
    """Struct of ``n_words`` and ``buckets``, those of all runs of a text given as bytes, four bytes each."""

    @F.pandas_udf("n_words long, buckets binary")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        patterns, buckets = run_patterns(draw.shortest, draw.longest), _Buckets(draw.buckets)
        matched = itemgetter(0)
        for batch in batches:
            n_words, found = [], []
            for content in batch:
                if len(buckets) > RUNS_KEPT:
                    buckets.clear()
                words = content.translate(SPACED).split()
                line = b" ".join(words)
                codes = [np.fromiter(map(buckets.__getitem__, map(matched, p.finditer(line, overlapped=True))), np.uint32) for p in patterns]
                n_words.append(len(words))
                found.append(np.concatenate(codes).tobytes())
            yield pd.DataFrame({"n_words": n_words, "buckets": found})

    return scan(text)


def bucket_counts(rows: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for codes in batch["buckets"]:
                counts += np.bincount(np.frombuffer(codes, np.uint32), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})

    total = rows.select("runs.buckets").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[total["bucket"].to_numpy(np.int64)] = total["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target to that in the corpus, one added to each count."""
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())])


def gumbel_noise(key: Column, seed: str) -> Column:
    """Thousandths of Gumbel noise that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))


def resample(docs: DataFrame, target: DataFrame, draw: Draw = Draw(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_features, weight, score, rank) of every row; ``target`` holds the texts to resemble, in a column of the same name.

    ``rank`` numbers the rows drawn, highest score first and ties by key; it is null for all
    others. Null and empty texts have no runs and weight 0, and are never drawn unless
    ``least_words`` is 0. Rows that share a key have the same noise and are drawn one by
    one; which of two equal rows comes first isn't defined. Null keys come last among ties.
    """
    rows = staged(docs.select(F.col(key).alias("key"), runs(text_bytes(text), draw).alias("runs")), "runs")
    wanted = target.select(runs(text_bytes(text), draw).alias("runs"))
    gain = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(rows, draw.buckets), bucket_counts(wanted, draw.buckets)))

    @F.pandas_udf("long")
    def mean_gain(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = (np.frombuffer(codes, np.uint32) for codes in batch)
            yield pd.Series([int(gain.value[b].sum()) // len(b) if len(b) else 0 for b in found], dtype=np.int64)

    scored = rows.select(
        "key",
        (F.octet_length("runs.buckets") / 4).cast("long").alias("n_features"),
        mean_gain("runs.buckets").alias("weight"),
        (F.col("runs.n_words") >= draw.least_words).alias("long_enough"),
    ).withColumn("score", F.col("weight") + gumbel_noise(F.col("key"), draw.seed))
    scored = staged(scored, "weights")
    drawn = scored.where("long_enough").count() * draw.percent // 100
    ranked = numbered(scored, [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("key")], "place")
    rank = F.when(F.col("long_enough") & (F.col("place") <= drawn), F.col("place"))
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", rank.alias("rank"))
