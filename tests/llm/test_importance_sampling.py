"""Importance resampling of made-up texts: size of the draw, what it prefers, and that it repeats."""

import math
import random
import zlib
from collections import Counter

from pumpwatch.llm import importance_sampling as sampling

GOOD, JUNK = [f"good{i}" for i in range(60)], [f"junk{i}" for i in range(60)]


def _tables(spark, n=600):
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choices(JUNK if i % 4 == 0 else GOOD, k=pick.randint(10, 80))), 0.5) for i in range(n)]
    rows += [(10_000, None, 0.5), (10_001, "", 0.5), (10_002, "GOOD1 good2 " * 30, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value double")
    return docs, spark.createDataFrame([(i, ) for i in range(0, n, 3) if i % 4] + [(None,)], "doc_id long")


def test_prefers_texts_like_the_target(spark):
    docs, target = _tables(spark)
    drawn = [r["doc_id"] for r in sampling.resample(docs, target, 0.7).collect()]
    assert len(drawn) == len(set(drawn)) == round(0.7 * 603)
    assert sum(i < 600 and i % 4 == 0 for i in drawn) <= 4
    assert sorted(drawn) == sorted(r["doc_id"] for r in sampling.resample(docs.repartition(7), target, 0.7).collect())


def test_kth_highest_with_ties(spark):
    pick = random.Random(5)
    rows = [(i, pick.choice([0.1, 0.5, 0.5, pick.random(), -3e5])) for i in range(500)]
    keys = spark.createDataFrame(rows, "id long, value double")
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    for k in (1, 100, 250, 500):
        assert sampling._kth_highest(keys, k, enough=5) == (ranked[k - 1][1], ranked[k - 1][0])


def test_nothing_to_draw(spark):
    docs, target = _tables(spark, 20)
    assert sampling.resample(docs, target, 0.0).count() == 0
    assert sampling.resample(docs.limit(0), target, 0.5).count() == 0
    assert sampling.resample(docs, target.limit(0), 1.0).count() == 23
    assert sampling.resample(docs, target, 0.01).count() == 0


def test_weights_and_draw_equal_a_plain_version(spark):
    docs, target = _tables(spark, 200)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    wanted = {r["doc_id"] for r in target.collect()}

    def grams(text):
        words = [zlib.crc32(w.encode()) for w in (text or "").lower().split()]
        singles = [(w * 0xC2B2AE3D27D4EB4F) % 2**64 >> 48 for w in words]
        return singles + [(a * 0x9E3779B97F4A7C15 + b) % 2**64 >> 48 for a, b in zip(words, words[1:])]

    every, good = (Counter(g for i, t in texts.items() if i in some for g in grams(t)) for some in (texts, wanted))
    met = sum(every.values()) + sampling.BUCKETS, sum(good.values()) + sampling.BUCKETS
    common = {g: (n + 1) / met[0] for g, n in every.items()}
    weight = {i: sum(math.log((good[g] + sampling.BUCKETS * common[g]) / met[1] / common[g]) for g in grams(t)) for i, t in texts.items()}
    drawn = {r["doc_id"]: (r["log_ratio"], r["value"]) for r in sampling.resample(docs, target, 1.0).collect()}
    assert all(math.isclose(drawn[i][0], w, abs_tol=1e-6) for i, w in weight.items())
    best = sorted(drawn, key=lambda i: (-drawn[i][1], i))[:50]
    assert {r["doc_id"] for r in sampling.resample(docs, target, 50 / len(texts)).collect()} == set(best)
