"""Near-duplicate groups against a comparison of all pairs of fingerprints."""

import random

import xxhash

from pumpwatch.llm import simhash
from pumpwatch.llm.components import connected_components


def _fingerprint(text):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(keys, linked):
    root = {k: k for k in keys}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {k: find(k) for k in keys}


def test_groups_equal_brute_force(spark):
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(3, 60))) for _ in range(60)]
    for base in list(texts[:12]):  # near copies: one word changed somewhere in a longer text
        longer = (base + " ") * 6
        for _ in range(8):
            words = longer.split()
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [None, "", " \t\n", "one", "ONE", "one two", "Größe ÄPFEL x", "größe äPFEL X", texts[3], texts[3].upper()]
    rows = [(7 * i % 211, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    found = {r["doc_id"]: (r["fp"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {k: _fingerprint(t) for k, t, _ in rows}
    assert {k: v[0] for k, v in found.items()} == prints
    keys = sorted(prints)
    linked = [(a, b) for a in keys for b in keys if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {k: v[1] for k, v in found.items()} == _components(keys, linked)
    assert len(linked) > 60


def test_links_connect_exactly_the_fingerprints_within_two_bits(spark):
    pick = random.Random(9)
    values = [0, -1, 1, 1 << 62, -(1 << 63), (1 << 63) - 1]
    for _ in range(40):
        base = pick.getrandbits(64)
        for bits in (0, 1, 2, 2, 3, 4):
            for b in pick.sample(range(64), bits):
                base ^= 1 << b
            values.append(base - (1 << 64) if base >> 63 else base)
    values = sorted(set(values))
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fp long"))
    found = {r["node"]: r["component"] for r in connected_components(links, "fp", "hub").collect()}
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    assert {v: found.get(v, v) for v in values} == _components(values, near)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (None, 3), (200, 201)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(61)}, 200: 200, 201: 200}


def test_keep_first_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (2, "A b c d"), (9, "x y z"), (None, "lone")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in simhash.keep_first(docs).where("doc_id is not null").collect()) == [2, 9]
    assert simhash.keep_first(docs.limit(0)).columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_keep_first_keeps_one_of_rows_that_share_an_id(spark):
    rows = [(1, "a file loaded twice"), (1, "a file loaded twice"), (2, "a file loaded twice"), (1, "quite another text"), (None, "x y"), (None, "x y")]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, "x y"), (0, "x y"), (1, "a file loaded twice"), (1, "quite another text")]
