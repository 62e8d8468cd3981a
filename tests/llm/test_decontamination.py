"""Benchmark passages found against a search written out in plain Python."""

import random
import re

from pyspark.sql import functions as F

from pumpwatch.llm import decontamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _hits(text, items):
    words, covered, found = _words(text), set(), set()
    for item, passage in items:
        parts = _words(passage)
        width = min(10, len(parts))
        windows = {tuple(parts[i : i + width]) for i in range(len(parts) - width + 1)} if parts else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                covered.update(range(i, i + width))
                found.add(str(item))
    return len(covered), sorted(found)


def _tables(spark):
    pick = random.Random(3)
    vocabulary = [*(f"word{i}" for i in range(40)), "Été", "ÉTÉ", "straße", "9"]
    item = lambda n: " ".join(pick.choices(vocabulary, k=n))
    items = [(i, item(pick.randint(8, 30))) for i in range(12)] + [(50, "Alpha beta"), (51, None), (52, "!!"), (53, "alpha, BETA"), (54, "gamma")]
    texts = []
    for i in range(60):
        words = pick.choices(vocabulary, k=pick.randint(0, 50))
        if i % 3 == 0:
            words += items[i % 12][1].upper().split(" ") if i % 2 else items[i % 12][1].split(" ")
        texts.append((", " if i % 2 else "\n").join(words + pick.choices(vocabulary, k=5)))
    texts += [None, "", "...", "alpha beta alpha beta", "GAMMA", "(" + items[2][1] + ")" + items[3][1]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    return docs, texts, spark.createDataFrame(items, "item_id long, text string"), items


def test_hits_equal_a_plain_search(spark):
    docs, texts, benchmark, items = _tables(spark)
    found = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontamination.hits(docs, benchmark).collect()}
    expected = {i: _hits(t, items) for i, t in enumerate(texts)}
    assert found == {i: e for i, e in expected.items() if e[0]}
    assert len(found) > 15


def test_a_set_too_large_to_broadcast_gives_the_same(spark, monkeypatch):
    docs, _, benchmark, _ = _tables(spark)
    usual = sorted(map(str, decontamination.hits(docs, benchmark).drop("spans").collect()))
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    assert sorted(map(str, decontamination.hits(docs, benchmark).drop("spans").collect())) == usual


def test_removal_of_texts_and_of_spans(spark):
    docs, texts, benchmark, items = _tables(spark)
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, t in enumerate(texts) if not _hits(t, items)[0]}
    cut = {r["doc_id"]: r["text"] for r in decontamination.remove_contaminated(docs, benchmark, spans_only=True).collect()}
    for i, text in enumerate(texts):
        n_hit = _hits(text, items)[0]
        assert len(_words(cut[i])) == len(_words(text)) - n_hit
        assert n_hit or cut[i] == text


def test_columns_named_like_those_used_inside_stay(spark):
    docs, texts, benchmark, _ = _tables(spark)
    named = docs.withColumns({n: F.lit(n) for n in ("hit", "spans", "doc", "key", "gram")})
    for spans_only in (False, True):
        rows = decontamination.remove_contaminated(named, benchmark, spans_only=spans_only).collect()
        assert rows and all((r["hit"], r["spans"], r["doc"]) == ("hit", "spans", "doc") for r in rows)


def test_empty_tables(spark):
    docs, texts, benchmark, _ = _tables(spark)
    assert decontamination.hits(docs, benchmark.limit(0)).count() == 0
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.hits(docs.limit(0), benchmark).count() == 0


def test_word_count(spark):
    docs, texts, _, _ = _tables(spark)
    counts = {r[0]: r[1] for r in docs.select("doc_id", decontamination.word_count("text")).collect()}
    assert counts == {i: len(_words(t)) for i, t in enumerate(texts)}


def test_texts_are_read_once_for_all_widths(spark, tmp_path):
    docs, _, benchmark, _ = _tables(spark)
    docs.write.parquet(f"{tmp_path}/texts")
    found = decontamination.hits(spark.read.parquet(f"{tmp_path}/texts"), benchmark)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("text#") and sum("Relation" in line and "text#" in line for line in plan.splitlines()) == 1
