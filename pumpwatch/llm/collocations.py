"""Mines phrases whose words occur together far more often than apart.

Phrases are counted by sorting suffixes, the runs of words that start at each place of a
text. A scan of all texts first counts words and leading pairs of words. Only places where
two frequent pairs follow each other keep their suffix, up to the first rare pair, for
the shorter phrases are counted by then. The suffixes are dealt out by ranges of their leading words, and each range is sorted by
a three-way quicksort that compares one word at a time: the suffixes equal to the pivot
share a phrase, and their number is its count. Parts too small to hold a frequent phrase
are abandoned unsorted. A phrase that two ranges share is a prefix of a range's first or
last suffix, so these few are counted apart and added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pumpwatch.llm.staging import staged
from pumpwatch.llm.text import text_bytes

# A to Z become lower case, what parts pieces of a text becomes a line feed, a tab a space.
SPACED = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else ord(chr(c).lower()) if c < 128 else c for c in range(256))
CUT = b"."  # stands for the place between two pieces, for no word holds it
NO_LANGUAGE = "und"
PLACES_AT_ONCE = 1_000_000  # places of texts that are counted or cut into suffixes together
WORDS_KEPT = 300_000  # distinct words that a task numbers before it starts anew
FILTER_BITS = 26  # of the codes of frequent pairs; the filter takes 8 MiB whatever the corpus
RANGE_ROWS = 500_000  # suffixes that are sorted together


@dataclass(frozen=True)
class Phrases:
    """Which phrases are candidates, and how many are returned of each language."""

    longest: int = 5  # words
    least: int = 100  # occurrences
    absorbed_percent: int = 100  # share of a phrase's occurrences within a longer one that drops it
    top: int = 2000


class _Words(dict):
    """Numbers words from 1 on and keeps a 64-bit hash of each; 0 is the cut between pieces."""

    def __init__(self):
        super().__init__({CUT: 0})
        self.hashes = [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        return number

    def arrow(self) -> pa.Array:
        """The words by number; an empty one for the cut."""
        return pa.array([b"", *list(self)[1:]], pa.binary()).cast(pa.string())


def _numbered_places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, _Words]]:
    """Language, word numbers of many texts in a row with a cut after each piece, and the words."""
    words, places, held = _Words(), {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            found = text.as_py().translate(SPACED).replace(b"\n", b" . ").split()
            found.append(CUT)
            places.setdefault(lang, []).append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
            held += len(found)
            if held >= PLACES_AT_ONCE or len(words) > WORDS_KEPT:
                yield from ((name, np.concatenate(parts), words) for name, parts in places.items())
                words, places, held = (_Words() if len(words) > WORDS_KEPT else words), {}, 0
    yield from ((name, np.concatenate(parts), words) for name, parts in places.items())


def _codes(lang: str, words: _Words) -> np.ndarray:
    """A 64-bit code of each word in its language.

    The language's hash is a factor. Were the two hashes combined symmetrically, "es" in
    language en and "en" in language es would share a code, and so would their pairs.
    """
    return (np.array(words.hashes, np.uint64) * np.uint64(xxhash.xxh3_64_intdigest(lang.encode()) | 1)).view(np.int64)


def leading_counts(texts: DataFrame, least: int) -> DataFrame:
    """(lang, word, first, second, n): words and pairs of words that occur ``least`` times or more.

    ``first`` and ``second`` are codes of words. A word's row has no ``second`` and a pair's
    no ``word``. Rows with an empty word hold the number of all words of their language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "word", "first", "second", "n"]
        for lang, places, words in _numbered_places(batches):
            codes = _codes(lang, words)
            times = np.bincount(places, minlength=len(words))
            times[0] = len(places) - times[0]
            seen = np.flatnonzero(times)
            columns = [pa.array([lang] * len(seen), pa.string()), words.arrow().take(pa.array(seen)), pa.array(codes[seen]), pa.nulls(len(seen), pa.int64())]
            yield pa.record_batch([*columns, pa.array(times[seen])], names)
            within = (places[:-1] > 0) & (places[1:] > 0)
            pairs, times = np.unique(places[:-1][within].astype(np.int64) * len(words) + places[1:][within], return_counts=True)
            for at in range(0, len(pairs), 100_000):
                first, second = np.divmod(pairs[at : at + 100_000], len(words))
                empty = pa.nulls(len(first), pa.string())
                yield pa.record_batch([empty, empty, pa.array(codes[first]), pa.array(codes[second]), pa.array(times[at : at + 100_000])], names)

    counted = texts.mapInArrow(count, "lang string, word string, first long, second long, n long")
    totals = counted.groupBy("lang", "word", "first", "second").agg(F.sum("n").alias("n"))
    return staged(totals.where((F.col("n") >= least) | (F.col("word") == "")), "leading-words")


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bits of the pairs' codes; other pairs may share a bit, so it only ever lets too many pass."""
    bit = F.shiftright("first", 5).bitwiseXOR(F.shiftright("second", 23)).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("bit")
    found = pairs.select(bit).select(F.shiftright("bit", 6).cast("int").alias("at"), F.expr("shiftleft(1L, cast(bit & 63 AS int))").alias("bits"))
    rows = found.groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits


def frequent_suffixes(texts: DataFrame, pairs: DataFrame, longest: int) -> DataFrame:
    """(lang, w0, w1, ..., n): runs of three to ``longest`` words whose pairs are all frequent, and how often each starts."""
    shared = texts.sparkSession.sparkContext.broadcast(pair_filter(pairs))
    names = [f"w{i}" for i in range(longest)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for lang, places, words in _numbered_places(batches):
            codes = _codes(lang, words)[places]
            bit = ((codes[:-1] >> 5) ^ (codes[1:] >> 23)) & ((1 << FILTER_BITS) - 1)
            frequent = (places[:-1] > 0) & (places[1:] > 0) & ((bits[bit >> 6] >> (bit & 63)) & 1 == 1)
            starts = np.flatnonzero(frequent[:-1] & frequent[1:])
            padded = np.concatenate([places, np.zeros(longest, np.int32)])
            joined = np.concatenate([frequent, np.zeros(longest, bool)])
            columns, going = [padded[starts]], np.ones(len(starts), bool)
            for i in range(1, longest):
                going = going & joined[starts + i - 1]
                columns.append(np.where(going, padded[starts + i], 0))
            suffixes, times = np.unique(np.column_stack(columns), axis=0, return_counts=True)
            vocabulary = words.arrow()
            for at in range(0, len(suffixes), 50_000):
                some = suffixes[at : at + 50_000]
                parts = [vocabulary.take(pa.array(some[:, i])) for i in range(longest)]
                yield pa.record_batch([pa.array([lang] * len(some), pa.string()), *parts, pa.array(times[at : at + 50_000])], ["lang", *names, "n"])

    found = texts.mapInArrow(cut, f"lang string, {', '.join(f'{w} string' for w in names)}, n long")
    return staged(found.groupBy("lang", *names).agg(F.sum("n").alias("n")), "suffixes")


def spelled_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, phrase, n) of pairs given by the codes of their words, all of which are among ``words``."""
    named = lambda code, word: words.select("lang", F.col("first").alias(code), F.col("word").alias(word))
    found = pairs.select("first", "second", "n").join(named("first", "a"), "first").join(named("second", "b"), ["lang", "second"])
    return found.select("lang", F.concat_ws(" ", "a", "b").alias("phrase"), "n")


def quicksorted(suffixes: np.ndarray, times: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(row, words, count) of every phrase of three words or more that occurs ``least`` times.

    A suffix is a row of numbers, its language first and zeros after its last word. The
    phrase is made of the first words of the row returned.
    """
    waiting = [(np.arange(len(times)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if len(rows) == 0 or times[rows].sum() < least:
            continue
        keys = suffixes[rows, depth]
        pivot = np.sort(keys[[0, len(keys) // 2, -1]])[1]
        same = rows[keys == pivot]
        waiting += [(rows[keys < pivot], depth), (rows[keys > pivot], depth)]
        total = int(times[same].sum())
        if (pivot == 0 and depth > 0) or total < least:  # a language may have an empty name
            continue
        if depth >= 3:
            yield int(same[0]), depth, total
        if depth + 1 < suffixes.shape[1]:
            waiting.append((same, depth + 1))


def _edge_row(suffixes: np.ndarray, words: list[str], last: bool) -> np.ndarray:
    """The first or last suffix in the order of its words."""
    rows = np.arange(len(suffixes))
    for depth in range(suffixes.shape[1]):
        keys = suffixes[rows, depth]
        rows = rows[keys == (max if last else min)(np.unique(keys).tolist(), key=words.__getitem__)]
    return suffixes[rows[0]]


def phrase_counts(suffixes: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, phrase, n) of all phrases of three words or more that occur ``least`` times."""
    columns = ["lang", *(f"w{i}" for i in range(longest))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, parts, times = {"": 0}, [], []
        for batch in batches:
            found = []
            for name in columns:
                coded = batch[name].dictionary_encode()
                known = np.array([numbers.setdefault(w, len(numbers)) for w in coded.dictionary.to_pylist()], np.int32)
                found.append(known[coded.indices.to_numpy()])
            parts.append(np.column_stack(found))
            times.append(batch["n"].to_numpy())
        if not parts:
            return
        rows, weights, words = np.concatenate(parts), np.concatenate(times), list(numbers)
        shared = {}
        for edge in (_edge_row(rows, words, last=False), _edge_row(rows, words, last=True)):
            within = np.ones(len(rows), bool)
            for depth in range(len(columns)):
                within &= rows[:, depth] == edge[depth]
                if depth >= 3 and edge[depth] > 0:
                    shared[tuple(edge[: depth + 1].tolist())] = int(weights[within].sum())
        counted = dict(shared)
        for row, depth, total in quicksorted(rows, weights, least):
            counted.setdefault(tuple(rows[row, : depth + 1].tolist()), total)
        phrases = list(counted)
        yield pa.record_batch(
            [
                pa.array([words[p[0]] for p in phrases], pa.string()),
                pa.array([" ".join(words[w] for w in p[1:]) for p in phrases], pa.string()),
                pa.array(list(counted.values()), pa.int64()),
            ],
            ["lang", "phrase", "n"],
        )

    ranges = max(1, -(-suffixes.count() // RANGE_ROWS))
    ranged = suffixes.repartitionByRange(ranges, *columns).mapInArrow(count, "lang string, phrase string, n long")
    return ranged.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _joined(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def scored(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases among ``counts``, each by its lowest-scoring cut in two.

    The score is floor(1000 * a * n / (l * r)) for a phrase that occurs ``a`` times, its
    parts ``l`` and ``r`` times and all words ``n`` times; equal scores go to the shorter first part.
    """
    words = F.split("phrase", " ")
    cuts = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    parts = cuts.withColumns({"first": _joined(words, F.lit(1), F.col("k")), "rest": _joined(words, F.col("k") + 1, F.size(words))})
    of = lambda part, count: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count))
    counted = parts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    whole = lambda name: f"cast({name} AS decimal(19, 0))"
    score = F.expr(f"(1000BD * {whole('a')} * {whole('n')}) div ({whole('l')} * {whole('r')})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return counted.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def outside_longer(phrases: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """``phrases`` without those that a longer one holds in ``percent`` of their occurrences or more.

    A phrase within a longer one is also within one of a single word more, which occurs at
    least as often, so only these are compared.
    """
    words = F.split("phrase", " ")
    shorter = F.array(_joined(words, 1, F.size(words) - 1), _joined(words, 2, F.size(words) - 1))
    longer = counts.where(F.size(words) > 2).select("lang", F.explode(F.array_distinct(shorter)).alias("phrase"), "n")
    most = longer.groupBy("lang", "phrase").agg(F.max("n").alias("_longer"))
    kept = F.col("_longer").isNull() | (100 * F.col("_longer") < percent * F.col("a"))
    return phrases.join(most, ["lang", "phrase"], "left").where(kept).drop("_longer")


def collocations(docs: DataFrame, wanted: Phrases = Phrases(), text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the ``top`` phrases of each language, highest score first.

    Ties go to the more frequent phrase, then to the smaller in byte order. Words are
    counted in every text, repeated rows too. A null text has no words; texts without a
    language form a language of their own, ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), text_bytes(text).alias("text"))
    leading = leading_counts(texts, wanted.least)
    pairs, words = leading.where("second IS NOT NULL"), leading.where(f"word != '' AND n >= {wanted.least}")
    phrases = phrase_counts(frequent_suffixes(texts, pairs, wanted.longest), wanted.longest, wanted.least)
    counts = phrases.unionByName(spelled_pairs(pairs, words)).unionByName(words.select("lang", F.col("word").alias("phrase"), "n"))
    counts, totals = staged(counts, "phrases"), leading.where("word = ''").select("lang", "n")
    best = outside_longer(scored(counts, totals), counts, wanted.absorbed_percent)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
