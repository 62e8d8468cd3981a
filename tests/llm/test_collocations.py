"""Phrases against a plain Python version, on made-up texts with odd rows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from pumpwatch.llm import collocations as mining
from pumpwatch.llm.collocations import Phrases, collocations


def _plain(rows, wanted):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, wanted.longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= wanted.least}
        inside = Counter()
        for longer, n in candidates.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    inside[longer[i : i + size]] = max(inside[longer[i : i + size]], n)
        ranked = []
        for p, a in candidates.items():
            score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            if not inside[p] or 100 * inside[p] < wanted.absorbed_percent * a:
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[: wanted.top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def _rows():
    pick = random.Random(6)
    words = ["Oil", "pump", "well", "the", "of", "é", "\x01x", "gas-lift", "Öl", "a"]
    rows = []
    for _ in range(400):
        parts = pick.choices(words, k=pick.randint(1, 40))
        for _ in range(pick.randint(0, 3)):
            parts.insert(pick.randrange(len(parts)), pick.choice(["electric submersible pump", "the the the", "flow rate\tof the well today", "stop. go", "a,b"]))
        rows.append((pick.choice([" ", "  ", "\t"]).join(parts), pick.choice(["en", "en", "de", None])))
    return rows + [(None, "en"), ("", "xx"), ("...", None), ("the " * 30_000, "fr"), ("x", "one")]


@pytest.mark.parametrize("wanted", [Phrases(least=20), Phrases(longest=3, least=7, absorbed_percent=60, top=15)])
def test_equals_plain_version(spark, monkeypatch, wanted):
    monkeypatch.setattr(mining, "RANGE_ROWS", 300)
    rows = _rows()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, n int").repartition(6)
    assert {tuple(r) for r in collocations(docs, wanted).collect()} == _plain(rows, wanted)


def test_words_that_are_names_of_languages(spark):
    rows = [("es es es", "en"), ("en en en, en", "es"), ("en en en en", "en"), ("es es", "es"), ("de de de well", "")] * 12
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert {tuple(r) for r in collocations(docs, Phrases(least=10)).collect()} == _plain(rows, Phrases(least=10))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    big = 3_000_000_000_000
    counts = spark.createDataFrame([("en", "a b", big), ("en", "a", big), ("en", "b", big + 1)], "lang string, phrase string, n long")
    totals = spark.createDataFrame([("en", 90 * big)], "lang string, n long")
    assert [r["score"] for r in mining.scored(counts, totals).collect()] == [1000 * big * 90 * big // (big * (big + 1))]
