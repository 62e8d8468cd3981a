"""Importance resampling against a plain Python version, on made-up texts with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from pumpwatch.llm.target_resampling import Draw, resample


def _runs(text, draw):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in range(draw.shortest, draw.longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % draw.buckets for r in runs]


def _plain(docs, target, draw):
    rows = [(key, *_runs(text, draw)) for key, text in docs]
    s, t = Counter(b for r in rows for b in r[2]), Counter(b for text in target for b in _runs(text, draw)[1])
    n_s, n_t = sum(s.values()) + draw.buckets, sum(t.values()) + draw.buckets
    out = {}
    for key, n_words, buckets in rows:
        gains = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{draw.seed}:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words >= draw.least_words]
    long_enough = sorted((k for k, r in out.items() if r[3]), key=lambda k: (-out[k][2], k))
    ranks = {k: i + 1 for i, k in enumerate(long_enough[: len(long_enough) * draw.percent // 100])}
    return {k: (*r[:3], ranks.get(k)) for k, r in out.items()}


@pytest.mark.parametrize("draw", [Draw(), Draw(longest=3, buckets=50, percent=40, least_words=2, seed="x")])
def test_equals_plain_version(spark, draw):
    pick = random.Random(3)
    words = ["Rio", "río", "WELL-7", "x's", "a_b", "STRAẞE", "12", "İd", "mm", "pump"]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(300)] + [None, "", " ,;", "pump " * 20_000, "pump " * 25, "pump " * 25]
    target = ["pump pump río", None, "", "WELL mm"]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, weight int")
    got = resample(docs.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), draw)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _plain(list(enumerate(texts)), target, draw)


def test_empty_tables_and_rows_without_key(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (None, "a b " * 20), (5, "a b " * 20)], "doc_id long, text string")
    nothing = docs.limit(0)
    assert resample(nothing, docs).count() == 0
    drawn = resample(docs, nothing, Draw(percent=100)).collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2, 3]
