"""Packs tokenised documents into sequences of a fixed capacity, by the linear grouping scheme.

Only the number of pieces of each length decides how they are packed, so the plan
is made from a histogram with one entry per length, whatever the size of the
corpus, and then carried out as a join:

1. Large lengths are sorted, split into groups of equal cardinality and rounded up
   to the largest length of their group, which leaves few sizes.
2. The best mix of configurations (sets of sizes that fit one sequence) for those
   sizes is found by linear programming with column generation.
3. Actual documents take the places of their group's size, the last place of a
   sequence going to the longest document that fits.
4. What remains, small pieces above all, goes by best fit, longest first, into the
   sequence with the least room that still holds it, or into a new one.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pumpwatch.session import checkpointed

CAPACITY = 4096
END_ID = 1
LARGE_SHARES = (1 / 8, 1 / 4, 1 / 2)  # of the capacity: longer pieces are grouped, shorter ones fitted; the best plan wins
GROUPS = 40
RANKED_TOGETHER = 1_000  # pieces of one length that are numbered in one window
WORDS_KEPT = 800_000  # encodings of distinct words a worker remembers (about 150 MB) before it starts afresh
CLOSING_MARKS = ".,;:!?"
UNUSUAL = "\0"  # stands for a letter that isn't one unit to the tokenizer
CONTROL_SEPARATORS = "\x1c\x1d\x1e\x1f"  # split() parts words at these, the tokenizer doesn't


class _Spellings(dict):
    """Translation of letters to what the tokenizer's model gets: lower case, in its byte alphabet."""

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(chr(code)))
        self[code] = spelled = parts[0][0] if len(parts) == 1 else UNUSUAL
        return spelled


class WordEncoder(dict):
    """Token ids, as little-endian 32-bit integers, of texts for a tokenizer that drops white space.

    Words are encoded one by one and remembered: such a tokenizer never forms a
    token across white space, nor across the end of a run of letters. Words of
    letters alone go to its model directly.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.spellings = _Spellings(self.tokenizer)

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(CLOSING_MARKS)
        if letters != word and letters[-1:].isalpha():
            ids = self[letters] + self[word[len(letters) :]]
        elif (
            word.isalpha()
            and (word.isascii() or is_normalized("NFC", word))
            and UNUSUAL not in (spelled := word.translate(self.spellings))
        ):
            # A capitalised word shares the ids of its lower-case form where that is known.
            ids = self.get(spelled) if spelled != word and word.isascii() else None
            if ids is None:
                ids = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if any(c in text for c in CONTROL_SEPARATORS):
            return self._encode(text)
        if len(self) > WORDS_KEPT:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


def pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, with_ids: bool = False, short_ids: bool = False) -> DataFrame:
    """(key, piece, start, length, ids_crc32[, ids]): each text's ids and an end id, cut into pieces of ``capacity``.

    A null text is empty and has the end id alone. With ``short_ids`` the ids are a
    binary column of two bytes each, the lower first, for vocabularies of up to 65,536.
    """
    with_ids = with_ids or short_ids
    fields = "piece int, start long, length int, ids_crc32 long" + (", ids binary" if short_ids else ", ids array<int>" * with_ids)
    key_type = docs.schema[key].dataType.simpleString()
    end = np.array([END_ID], "<u4").tobytes()
    step = 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer)
        if short_ids and encoder.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary has ids of more than two bytes")
        for batch in batches:
            rows = []
            for doc, content in zip(batch["key"], batch["text"], strict=True):
                ids = encoder.encode(content) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    row = (doc, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    values = np.frombuffer(part, "<i4")
                    rows.append((*row, values.astype("<u2").tobytes() if short_ids else values) if with_ids else row)
            names = ["key", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
            yield pd.DataFrame(rows, columns=names).astype({"key": batch["key"].dtype})

    narrow = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return narrow.mapInPandas(cut, f"key {key_type}, {fields}")


def _best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """Counts per size with the highest total value that fit the capacity together."""
    best, picks = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        longer, pick = best.copy(), np.full(capacity + 1, -1)
        for i, (size, value) in enumerate(zip(sizes, values, strict=True)):
            gain = best[: capacity + 1 - size] + value
            better = gain > longer[size:] + 1e-12
            longer[size:][better] = gain[better]
            pick[size:][better] = i
        picks.append(pick)
        best = longer
    counts, room = np.zeros(len(sizes)), capacity
    for pick in reversed(picks):
        if pick[room] >= 0:
            counts[pick[room]] += 1
            room -= int(sizes[pick[room]])
    return counts, float(best[capacity])


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """(times, counts per size): the whole parts of the linear program's fewest sequences holding ``demand``."""
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(50 * len(sizes)):
        counts, value = _best_configuration(sizes, np.linalg.solve(basis.T, np.ones(len(sizes))), capacity)
        if value <= 1 + 1e-7:
            break
        times, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, counts)
        ratio = np.where(change > 1e-9, np.maximum(times, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = counts
    times = np.linalg.solve(basis, demand)
    return [(int(t + 1e-6), basis[:, j].astype(int)) for j, t in enumerate(times) if t >= 1 - 1e-6]


class _Plan:
    """Sequences of equal content kept as one class: [number of sequences, room left, [(length, times), ...]]."""

    def __init__(self, lengths: dict[int, int], capacity: int) -> None:
        self.left = {length: n for length, n in lengths.items() if n > 0}
        self.capacity = capacity
        self.by_room: dict[int, list] = {}
        self.rooms: list[int] = []

    def put(self, number: int, room: int, content: list[tuple[int, int]]) -> None:
        if number <= 0:
            return
        if room not in self.by_room:
            self.by_room[room] = []
            insort(self.rooms, room)
        self.by_room[room].append((number, content))

    def take(self, length: int) -> tuple[int, int, list[tuple[int, int]]]:
        """The class with the least room for ``length``, or as many new sequences as may be needed."""
        at = bisect_left(self.rooms, length)
        if at == len(self.rooms):
            return self.left[length], self.capacity, []
        room = self.rooms[at]
        number, content = self.by_room[room].pop()
        if not self.by_room[room]:
            del self.by_room[room], self.rooms[at]
        return number, room, content

    def group_large(self, share: float) -> None:
        large = sorted((length for length in self.left if self.capacity > length > self.capacity * share), reverse=True)
        total = sum(self.left[length] for length in large)
        if not total:
            return
        self.large = large[::-1]
        groups: list[list[int]] = []
        seen = 0
        for length in large:
            if not groups or seen * GROUPS >= len(groups) * total:
                groups.append([])
            groups[-1].append(length)
            seen += self.left[length]
        sizes = np.array([g[0] for g in groups])
        demand = np.array([float(sum(self.left[length] for length in g)) for g in groups])
        for times, counts in configurations(sizes, demand, self.capacity):
            self.substitute(times, [groups[i] for i, n in enumerate(counts) for _ in range(n)])

    def substitute(self, times: int, places: list[list[int]]) -> None:
        """Fill ``times`` sequences with one actual piece for each of ``places``, a group of lengths.

        The last place, the smallest, gets the longest large piece that still fits.
        """
        while times:
            chosen: list[int] = []
            for group in places[:-1]:
                length = next((x for x in group if self.left.get(x, 0) > chosen.count(x)), None)
                if length is not None:
                    chosen.append(length)
            room = self.capacity - sum(chosen)
            at = bisect_right(self.large, room)
            while at and self.left[self.large[at - 1]] <= chosen.count(self.large[at - 1]):
                if not self.left[self.large[at - 1]]:
                    del self.large[at - 1]
                at -= 1
            if at:
                chosen.append(self.large[at - 1])
            if not chosen:
                return
            at_once = min(times, *(self.left[x] // chosen.count(x) for x in chosen))
            for x in chosen:
                self.left[x] -= at_once
            self.put(at_once, self.capacity - sum(chosen), [(x, 1) for x in chosen])
            times -= at_once

    def fit_rest(self) -> None:
        for length in sorted(self.left, reverse=True):
            while (n := self.left[length]) > 0:
                number, room, content = self.take(length)
                each = room // length
                if n < each:  # fewer than one sequence would hold
                    used, each = 1, n
                else:
                    used = min(number, n // each)
                if content or used == 1 < number:
                    self.put(number - used if content else 0, room, content)
                self.put(used, room - each * length, [*content, (length, each)])
                self.left[length] -= used * each


def packing_plan(lengths: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go, for a number of pieces per length.

    A row says: the pieces of ``length`` numbered ``first`` to before ``until`` fill
    sequences from ``sequence`` on, ``each`` side by side in one, from ``offset``.
    """
    plans = []
    for share in LARGE_SHARES:
        plans.append(_Plan(lengths, capacity))
        plans[-1].group_large(share)
        plans[-1].fit_rest()
    plan = min(plans, key=lambda p: sum(number for classes in p.by_room.values() for number, _ in classes))
    rows, used, sequence = [], dict.fromkeys(lengths, 0), 0
    for classes in plan.by_room.values():
        for number, content in classes:
            offset = 0
            for length, each in content:
                first = used[length]
                used[length] = until = first + number * each
                rows.append((length, first, until, sequence, each, offset))
                offset += length * each
            sequence += number
    return pd.DataFrame(rows, columns=["length", "first", "until", "sequence", "each", "offset"], dtype="int64")


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence exceeds ``capacity`` and none has gaps."""
    spark = cut.sparkSession
    cut = checkpointed(cut)
    lengths = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    schema = "length long, first long, until long, sequence long, each long, offset long"
    plan = spark.createDataFrame(packing_plan(lengths, capacity), schema)
    counts = spark.createDataFrame(list(lengths.items()), "length int, parts long")
    parts = F.ceil(F.col("parts") / RANKED_TOGETHER)
    dealt = cut.join(F.broadcast(counts), "length").withColumn("part", F.pmod(F.xxhash64("key", "piece"), parts)).drop("parts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("numbered"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("key", "piece")) - 1
    ranked = dealt.withColumn("within", within).join(starts, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("within") + F.col("numbered")).drop("within", "numbered", "part")
    places = F.broadcast(plan.withColumnRenamed("length", "planned"))  # at most some thousand rows per capacity
    nth = F.col("rank") - F.col("first")
    return (
        ranked.join(places, (F.col("length") == F.col("planned")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("until")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(nth / F.col("each")))
        .withColumn("offset", F.col("offset") + nth % F.col("each") * F.col("length"))
        .select(*cut.columns, "sequence_id", "offset")
    )


def default_tokenizer() -> str:
    """The tokenizer file word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
