"""Secret spans against plain regular expressions, and the randomness tests on made-up strings."""

import random
import re
import string

from pumpwatch.llm import secret_scan

# All credentials below are made up for the test.
PATTERNS = [
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
]


def _base(text):
    found = []
    for order, (kind, pattern, keep) in enumerate(PATTERNS):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if keep(m)]
    return [s for _, _, s in sorted(found)]


def _token(pick, alphabet, n):
    return "".join(pick.choices(alphabet, k=n))


def _texts():
    pick = random.Random(4)
    filler = ["Größe", "token", "été", "secret", "=", ":", "river", "AKIA", "deadbeef", "\n", "password", "ſecret = abcdefgh1"]
    texts = [None, "", "password=short", "API_KEY : 'abc.def-123'", "token=secret=abcdefgh", "éé AKIA" + "Z" * 12, "AKIA" + "Z" * 11]
    for _ in range(150):
        parts = pick.choices(filler, k=pick.randint(1, 30))
        parts.insert(pick.randrange(len(parts)), _token(pick, "0123456789abcdef", pick.choice([31, 32, 64])))
        parts.insert(pick.randrange(len(parts)), "AKIA" + _token(pick, string.ascii_uppercase + string.digits, pick.choice([11, 12, 16])))
        parts.insert(pick.randrange(len(parts)), pick.choice(["passwd", "Token", "api_key"]) + pick.choice([" = ", '":"', "="]) + _token(pick, string.ascii_letters, 9))
        texts.append(pick.choice([" ", ""]).join(parts))
    return texts


def test_known_patterns_equal_plain_expressions(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r[0]: r[1] for r in docs.select("doc_id", secret_scan.secret_spans("text")).collect()}
    assert {i: [s for s in spans if not s.startswith("random")] for i, spans in found.items()} == {i: _base(t) for i, t in enumerate(texts)}


def test_random_strings_are_found_and_ordinary_ones_are_not():
    pick = random.Random(8)
    words = "the quick brown fox jumps over lazy dogs while seven wizards quietly mix potions".split()
    caught = false = 0
    for _ in range(200):
        text = " ".join(pick.choices(words, k=200))
        key = _token(pick, string.ascii_letters + string.digits, 40)
        long_word = "".join(pick.choices(words, k=6))
        spans = secret_scan.described_spans(f"{text} {key} {text} {long_word} path/to/some/{words[0]}/file_name".encode())
        caught += f"random:{len(text) + 1}:{len(text) + 41}" in spans
        false += len(spans) - (f"random:{len(text) + 1}:{len(text) + 41}" in spans)
    assert caught >= 190
    assert false <= 4


def test_tests_keep_their_level_on_random_sequences():
    import numpy as np

    source = np.random.default_rng(1)
    p = np.array([secret_scan.randomness_p_values(source.integers(0, 16, 64), 16) for _ in range(2000)])
    assert ((p < 0.05).mean(axis=0) < 0.08).all()
    assert min(secret_scan.randomness_p_values(np.arange(64) % 16, 16)) < 0.001


def test_redaction(spark):
    rows = [(1, "mine is password=hunter2hunter2 ok", 3), (2, "nothing here", 4), (3, None, 5), (4, "", 6), (5, "é " + "ab" * 16, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    clean = {r["doc_id"]: r["text"] for r in docs.withColumn("text", secret_scan.without_secrets("text")).collect()}
    assert clean == {1: "mine is [secret] ok", 2: "nothing here", 3: None, 4: "", 5: "é [secret]"}
