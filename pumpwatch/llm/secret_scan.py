"""Finds credentials in texts: known patterns, and strings that pass a battery of randomness tests.

Patterns give the spans of kind ``assign``, ``access`` and ``hex``. Any other run
of 20 or more letters, digits and ``+/_-`` is a candidate of kind ``random``. Its
encoding (hexadecimal, base 32, letters and digits, base 64) is inferred from the
characters it uses, and it has to

* pass, as a sequence of symbols of that encoding, a chi-squared test of uniform
  use, a runs test around the middle of the alphabet and a serial correlation test;
* be unlikely as ordinary writing. The likelihood ratio of a uniform source to
  the letter transitions of the text around it is an e-value, so its inverse is a
  p-value that falls with the candidate's length. The candidates of a text are
  accepted by the Benjamini-Hochberg rule, weighted by length, at ``FALSE_RATE``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from pumpwatch.llm.text import text_bytes

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
HEX = re.compile(rb"[0-9a-f]{32,}")
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")
ASSIGNED_CHARACTERS = 8
TEST_LEVEL = 0.001  # of each randomness test
FALSE_RATE = 0.01
REDACTED = b"[secret]"
# Encodings from the narrowest alphabet to the widest.
DIGITS, CAPITALS = b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = (
    DIGITS + b"abcdef",
    DIGITS + b"ABCDEF",
    CAPITALS + b"234567",
    DIGITS + CAPITALS.lower(),
    DIGITS + CAPITALS,
    DIGITS + CAPITALS + CAPITALS.lower(),
    CAPITALS + CAPITALS.lower() + DIGITS + b"+/",
    CAPITALS + CAPITALS.lower() + DIGITS + b"-_",
    CAPITALS + CAPITALS.lower() + DIGITS + b"+/-_",
)


def _normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness_p_values(symbols: np.ndarray, size: int) -> tuple[float, float, float]:
    """p-values of uniform use, of the number of runs and of serial correlation for a random sequence."""
    n = len(symbols)
    chi = float((np.bincount(symbols, minlength=size) ** 2).sum()) * size / n - n
    spread = 2 / (9 * (size - 1))
    uniform = 0.5 * math.erfc(((chi / (size - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))
    high = symbols >= size / 2
    a, b = int(high.sum()), int(n - high.sum())
    if min(a, b) == 0:
        return uniform, 0.0, 0.0
    runs = 1 + int((high[1:] != high[:-1]).sum())
    expected = 1 + 2 * a * b / n
    variance = max((expected - 1) * (expected - 2) / (n - 1), 1e-9)
    centred = symbols - symbols.mean()
    correlation = float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9))
    return uniform, _normal_tail((runs - expected) / math.sqrt(variance)), _normal_tail((correlation + 1 / n) * math.sqrt(n))


def _random_spans(text: bytes, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    covered = sorted((start, end) for _, start, end in taken)
    candidates, at = [], 0
    for match in CANDIDATE.finditer(text):
        while at < len(covered) and covered[at][1] <= match.start():
            at += 1
        if at == len(covered) or covered[at][0] >= match.end():
            candidates.append(match.span())
    if not candidates:
        return []
    codes = np.frombuffer(text, np.uint8)
    ordinary = np.ones(len(codes), bool)
    for start, end in [*covered, *candidates]:
        ordinary[start:end] = False
    pairs = codes[:-1].astype(np.int64) * 256 + codes[1:]
    follows = np.bincount(pairs[ordinary[:-1] & ordinary[1:]], minlength=65536).reshape(256, 256)
    single = (follows.sum(axis=0) + 1.0) / (follows.sum() + 256)
    scored = []
    for start, end in candidates:
        token = codes[start:end]
        alphabet = next(a for a in ALPHABETS if not text[start:end].translate(None, a))
        symbols = np.searchsorted(sorted(alphabet), token)
        if min(randomness_p_values(symbols, len(alphabet))) < TEST_LEVEL:
            p = 1.0
        else:
            before, after = token[:-1], token[1:]
            writing = (follows[before, after] + 4 * single[after]) / (follows.sum(axis=1)[before] + 4)
            p = math.exp(min(0.0, float(np.log(writing).sum()) + len(after) * math.log(len(alphabet))))
        scored.append((p, start, end))
    mean = sum(end - start for _, start, end in scored) / len(scored)
    ranked = sorted((p * mean / (end - start), start, end) for p, start, end in scored)
    accepted = max((i + 1 for i, (p, _, _) in enumerate(ranked) if p <= FALSE_RATE * (i + 1) / len(ranked)), default=0)
    return [(3, start, end) for _, start, end in ranked[:accepted]]


def find_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(index of the kind, start, end) in bytes, by start and then kind."""
    spans: list[tuple[int, int, int]] = []
    low = text.lower()
    if any(name in low for name in (b"passw", b"secret", b"token", b"api")):
        spans += [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARACTERS]
    if b"AKIA" in text:
        spans += [(1, *m.span()) for m in ACCESS.finditer(text)]
    spans += [(2, *m.span()) for m in HEX.finditer(text)]
    spans += _random_spans(text, spans)
    return sorted(spans, key=lambda s: (s[1], s[0]))


def described_spans(text: bytes) -> list[str]:
    """``kind:start:end`` of each span, counted in characters."""
    spans = find_spans(text)
    if not spans:
        return []
    if text.isascii():
        return [f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans]
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [f"{KINDS[kind]}:{characters[start]}:{characters[end]}" for kind, start, end in spans]


def secret_spans(text: str | Column) -> Column:
    """Array of ``kind:start:end`` per text, empty for null, start and end in characters, end exclusive."""

    @F.pandas_udf("array<string>")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([described_spans(t) for t in batch], dtype=object)

    return of_batch(text_bytes(text))


def _redact(text: bytes) -> str | None:
    spans = find_spans(text)
    if not spans:
        return None
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return b"".join([*parts, text[at:]]).decode("utf-8", "replace")


def without_secrets(text: str) -> Column:
    """The text column with every span replaced by ``[secret]``; texts without one, null too, stay as they are."""

    @F.pandas_udf("string")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_redact(t) for t in batch], dtype=object)

    return F.coalesce(of_batch(text_bytes(text)), F.col(text))
