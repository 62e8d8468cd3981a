"""Finds personal data in texts: known forms, and identifiers of unknown form by the words before them.

E-mail and network addresses, payment cards and telephone numbers are found by their
form. They are the seeds from which the lexical patterns are learned that lead up to
personal data ("passport no.", "reach me at"). Patterns and the distinct strings that
follow them make a graph. In each round a pattern is as trustworthy as the strings it
leads to are on average, and an unknown string as the trustworthy patterns before it
make it together. Strings of six digits or more that stand behind a trusted pattern are
reported as kind ``context``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.staging import staged
from pumpwatch.llm.text import text_bytes

KINDS = ("email", "ip", "card", "phone", "context")
UNKNOWN = KINDS.index("context")
MAILBOX = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(rb"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(rb"[0-9]++")
NOT_DIGITS = bytes(c for c in range(256) if not 48 <= c <= 57)
IDENTIFIER = MAILBOX[:62] + b"./_-"
IDENTIFIER_RUN = re.compile(rb"[A-Za-z0-9./_-]*+")
IDENTIFIER_DIGITS = 6
PATTERN_WORDS = 2
PLAIN = bytes(48 if 48 <= c <= 57 else ord(chr(c).lower()) if c < 128 else c for c in range(256))  # all digits as 0

Span = tuple[int, int, int]  # start, index of the kind, end


@dataclass(frozen=True)
class Trust:
    """When a pattern is believed to lead to personal data."""

    rounds: int = 3
    least_strings: int = 5  # distinct ones that follow the pattern
    least: float = 0.8


def _passes_luhn(digits: bytes) -> bool:
    values = np.frombuffer(digits[::-1], np.uint8) - 48
    doubled = values[1::2] * 2
    return int(values[::2].sum() + doubled.sum() - 9 * (doubled > 9).sum()) % 10 == 0


def _emails(text: bytes) -> Iterator[Span]:
    at, free = text.find(b"@"), 0
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        before = text[free:at]
        start = free + len(before.rstrip(MAILBOX))
        free = at + 1
        if domain and start < at:
            yield start, 0, domain.end()
            free = domain.end()
        at = text.find(b"@", free)


def known_spans(text: bytes) -> list[Span]:
    """Personal data of known form, by start and then kind."""
    spans = list(_emails(text))
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip(b"0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
    for match in CARD.finditer(text):
        digits = match[0].translate(None, NOT_DIGITS)
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text) if b"+" in text else ():
        if 10 <= len(match[0].translate(None, NOT_DIGITS)) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def unknown_spans(text: bytes, known: list[Span]) -> list[Span]:
    """Runs of letters, digits and ``./_-`` with at least six digits that meet no known span."""
    spans, free, at = [], 0, 0
    for match in DIGITS.finditer(text):
        if match.start() < free:
            continue
        start = free + len(text[free : match.start()].rstrip(IDENTIFIER))
        free = IDENTIFIER_RUN.match(text, match.start()).end()
        word = text[start:free].rstrip(b"./_-")
        while at < len(known) and known[at][2] <= start:
            at += 1
        met = at < len(known) and known[at][0] < free
        if not met and len(word.translate(None, NOT_DIGITS)) >= IDENTIFIER_DIGITS:
            spans.append((start, UNKNOWN, start + len(word)))
    return spans


def _patterns(text: bytes, spans: list[Span]) -> list[str | None]:
    """Up to two words before each span and after the one before it, in lower case and with 0 for every digit."""
    patterns, free = [], 0
    for start, _, end in spans:
        words = text[min(free, start) : start].rsplit(None, PATTERN_WORDS)[-PATTERN_WORDS:]
        patterns.append(b" ".join(words).translate(PLAIN).decode("utf-8", "replace") or None)
        free = max(free, end)
    return patterns


def spans_in_context(text: Column) -> Column:
    """Parallel arrays of each text's known and unknown spans in characters, with their pattern and a hash of their string."""

    @F.pandas_udf("start array<int>, kind array<int>, end array<int>, pattern array<string>, string array<long>")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for content in batch:
                known = known_spans(content)
                spans = sorted(known + unknown_spans(content, known))
                if not spans:
                    rows.append(([], [], [], [], []))
                    continue
                starts, kinds, ends = np.array(spans, np.int64).T
                strings = [xxhash.xxh3_64_intdigest(content[s:e].lower()) - (1 << 63) for s, _, e in spans]
                if not content.isascii():
                    characters = np.concatenate([[0], np.cumsum((np.frombuffer(content, np.uint8) & 0xC0) != 0x80)])
                    starts_in, ends_in = characters[starts], characters[ends]
                else:
                    starts_in, ends_in = starts, ends
                rows.append((starts_in, kinds, ends_in, _patterns(content, spans), strings))
            yield pd.DataFrame(rows, columns=["start", "kind", "end", "pattern", "string"])

    return of_batch(text)


def trusted_patterns(places: DataFrame, trust: Trust) -> DataFrame:
    """(pattern, trust) of the patterns believed in after all rounds; ``places`` has pattern, string and kind.

    Each distinct string counts once for a pattern, however often they occur together.
    """
    links = places.where("pattern IS NOT NULL").groupBy("pattern", "string").agg((F.min("kind") < UNKNOWN).alias("seed"))
    links = staged(links, "patterns")
    believed = links.withColumn("belief", F.col("seed").cast("double"))
    for last in [False] * (trust.rounds - 1) + [True]:
        patterns = believed.groupBy("pattern").agg(F.avg("belief").alias("trust"), F.count("*").alias("n"))
        patterns = patterns.where((F.col("n") >= trust.least_strings) & (F.col("trust") >= trust.least)).select("pattern", "trust")
        if last:
            return patterns
        # Only strings that no seed has the form of are judged by the patterns before them.
        doubt = F.exp(F.sum(F.log(1 - F.least("trust", F.lit(1 - 1e-9)))))
        found = links.where("NOT seed").join(patterns, "pattern").groupBy("string").agg((1 - doubt).alias("found"))
        belief = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("found", F.lit(0.0)))
        believed = staged(links.join(found, "string", "left").select("pattern", "string", belief.alias("belief")), "beliefs")
    raise ValueError("at least one round is needed")


def personal_data(docs: DataFrame, trust: Trust = Trust(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) of every row: its personal data as (start, kind, end), by start and then kind.

    ``kind`` is an index into ``KINDS``; start and end count characters, end exclusive. Null
    and empty texts have no spans. Rows are told apart by their place, not their key, so
    repeated and null keys each keep their own spans.
    """
    scanned = docs.select(F.col(key).alias("key"), spans_in_context(text_bytes(text)).alias("found"))
    rows = staged(scanned.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    zipped = F.arrays_zip("found.start", "found.kind", "found.end", "found.pattern", "found.string")
    places = rows.where(F.size("found.start") > 0).select("row", F.inline(zipped).alias("start", "kind", "end", "pattern", "string"))
    patterns = trusted_patterns(places.select("pattern", "string", "kind"), trust)
    learned = places.where(F.col("kind") == UNKNOWN).join(patterns, "pattern", "left_semi")
    learned = learned.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("learned"))
    known = F.filter(F.arrays_zip("found.start", "found.kind", "found.end"), lambda s: s["kind"] < UNKNOWN)
    both = F.when(F.col("learned").isNull(), known).otherwise(F.array_sort(F.concat(known, "learned")))
    return rows.join(learned, "row", "left").select(F.col("key").alias(key), both.alias("spans"))


def described(spans: str) -> Column:
    """``kind:start:end`` of each span."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"]))
