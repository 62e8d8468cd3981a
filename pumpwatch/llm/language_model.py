"""Log-probabilities of texts under a word n-gram model run as a weighted backoff automaton.

Tokens are words and one end of text. Every word, pair and triple of words in the
training texts is part of the model, however rare, so the model grows with the corpus.

States of the automaton are the last two words, the last word alone, and the root; two
ends of text stand before each first word. A state has an arc for each token that
followed it in training, with the token's discounted share among the followers, and a
failure arc to the next shorter state, with the discounts of all its arcs. So the more
different tokens followed a state, the more mass it passes on, and the weights of a state
add up to one. The discount of each length follows from how many n-grams occur once and
twice. Behind the root, one token stands for all unseen words. A token's probability is
the sum over its paths: its arc here, or the failure arc and then its paths from there.
The state carried from token to token is the last two words, so the tokens of a block of
texts can take their steps side by side.

No place gets the whole model. Texts are dealt into blocks of bounded size. A block
sends the codes of its arcs, dealt by state into ranges, with their counts in its
training texts; each range adds up the counts of all blocks and answers every block for
the arcs and states that it asked for. The arcs of the root and of other frequent states
are dealt by token instead, and only what a state needs of them, two sums, is added up
over the ranges.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.staging import staged
from pumpwatch.llm.text import text_bytes

BLOCK_BYTES = 12 << 20
STATE_BITS, TOKEN_BITS = 34, 24  # of an arc's code, above them two for the length of its state and one for a split state
CODE_BITS = STATE_BITS + TOKEN_BITS
SPLIT_BITS = 10
SPLIT_STATES = 1000  # beside the root; below 2 ** SPLIT_BITS
SPLIT_SHARE = 500  # a state met in one of so many places of a sample may be split
SAMPLE_BYTES = 4 << 20  # decides only which states are split, not what any text scores
LEAST_RANGES = 64  # of the arcs of each length
END = b""  # no word is empty
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text between white space, A to Z in lower case, and the end."""
    return [*text.lower().split(), END]


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _states(texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Hashes of all tokens and of the three states before each, shortest first, and where texts start."""
    numbers = _Numbers()
    parts = []
    for text in texts:
        words = tokens(text)
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
    starts = np.cumsum([0, *map(len, parts[:-1])])
    token = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))[np.concatenate(parts)]
    last = np.roll(token, 1)  # the last token of every text is an end
    before = np.roll(token, 2)
    before[starts] = xxhash.xxh64_intdigest(END)
    return token, [np.zeros_like(token), last, before * FACTOR + last], starts


def _arc_codes(texts: list[bytes], split: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Codes of the three arcs that lead to each token, shortest state first, and where texts start.

    Codes sort by length, then by state; those of the ``split`` states come last, by token.
    """
    token, states, starts = _states(texts)
    codes = []
    for length, state in enumerate(states):
        code = state >> np.uint64(64 - STATE_BITS) << np.uint64(TOKEN_BITS) | token >> np.uint64(64 - TOKEN_BITS)
        number = np.minimum(np.searchsorted(split, state), len(split) - 1)
        at = np.flatnonzero(split[number] == state)
        mixed = (state[at] * FACTOR + token[at]) >> np.uint64(64 - CODE_BITS + SPLIT_BITS)
        code[at] = mixed << np.uint64(SPLIT_BITS) | number[at].astype(np.uint64) | np.uint64(1 << CODE_BITS)
        codes.append(code | np.uint64(2 * length << CODE_BITS))
    return codes, starts


def _firsts(states: np.ndarray) -> np.ndarray:
    """Whether each of some sorted states differs from the one before it."""
    return np.concatenate([np.ones(min(len(states), 1), bool), states[1:] != states[:-1]])


def _frequent_states(texts: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of the root and of states that a sample of the texts meets often."""

    def count(batches):
        for batch in batches:
            _, states, _ = _states(list(batch["text"]))
            for state in states[1:]:
                met, times = np.unique(state, return_counts=True)
                often = times * SPLIT_SHARE >= len(state)
                yield pd.DataFrame({"state": met[often].view(np.int64), "times": times[often]})

    sample = texts.select("text").sample(min(1.0, SAMPLE_BYTES / size), seed=1)
    met = sample.mapInPandas(count, "state long, times long").groupBy("state").agg(F.sum("times").alias("times"))
    top = met.orderBy(F.desc("times"), "state").limit(SPLIT_STATES).collect()
    return np.unique(np.array([0, *(r["state"] for r in top)], np.int64).view(np.uint64))


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with bytes of equal weight side by side."""
    press = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return press.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()) + press.flush()


def _unpacked(content: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(content), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _sorted_counts(block: pd.DataFrame, split: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of a block, in order, and their counts in its training texts."""
    codes, starts = _arc_codes(list(block["text"]), split)
    train = np.repeat(block["train"].to_numpy(np.uint64), np.diff(starts, append=len(codes[0])))
    found, counts = [], []
    for code in codes:
        met = np.sort(code << np.uint64(1) | train)  # the lowest bit marks training texts
        first = np.flatnonzero(_firsts(met >> np.uint64(1)))
        found.append(met[first] >> np.uint64(1))
        counts.append(np.add.reduceat(met & np.uint64(1), first).astype(np.int64))
    return np.concatenate(found), np.concatenate(counts)


def _sum_range(sent: pd.DataFrame) -> pd.DataFrame:
    """Answers each block with sums over all blocks: the count of each arc, and each state's count and number of arcs.

    The first row also has what concerns all blocks: arcs that occur once and twice, and the sums of split states.
    """
    parts = [_unpacked(c).cumsum(dtype=np.uint64) for c in sent["codes"]]
    found, where = np.unique(np.concatenate(parts), return_inverse=True)
    counts = np.bincount(where, np.concatenate([_unpacked(n) for n in sent["counts"]]), len(found)).astype(np.int64)
    length, is_split = divmod(int(found[0]) >> CODE_BITS, 2)
    if is_split:
        state = (found & np.uint64((1 << SPLIT_BITS) - 1)).astype(np.int64)
    else:
        state = np.cumsum(_firsts(found >> np.uint64(TOKEN_BITS))) - 1
    times = np.bincount(state, counts).astype(np.int64)
    arcs = np.bincount(state, counts > 0).astype(np.int64)
    answers = []
    for part in np.split(where, np.cumsum([len(p) for p in parts])[:-1]):
        asked = state[part]
        asked = asked[:0] if is_split else asked[_firsts(asked)]
        answers.append((_packed(counts[part]), _packed(times[asked]), _packed(arcs[asked])))
    answered = pd.DataFrame(answers, columns=["counts", "times", "arcs"]).assign(block=sent["block"].to_numpy(), range=sent["range"].to_numpy())
    others = len(sent) - 1
    answered["length"] = length
    answered["ones"] = [int((counts == 1).sum())] + [0] * others
    answered["twos"] = [int((counts == 2).sum())] + [0] * others
    answered["split_times"] = [times if is_split else []] + [[]] * others
    answered["split_arcs"] = [arcs if is_split else []] + [[]] * others
    return answered


def _step(shorter: np.ndarray, seen: np.ndarray, times: np.ndarray, arcs: np.ndarray, discount: float, where: np.ndarray) -> np.ndarray:
    """Probability of each token from a state, given that from the next shorter one; ``where`` names its arc."""
    out_of = np.maximum(times, 1)
    arc = np.maximum(seen - discount, 0) / out_of
    failure = np.where(times > 0, discount * arcs / out_of, 1.0)
    return arc[where] + failure[where] * shorter


def score(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, train, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    The model learns from the rows where ``train`` holds. ``score`` is the log10
    probability of the whole text; ``base_score`` that under single words with one
    added to each count. A null text has the end alone; without training rows every
    token is unseen and both scores are 0. Rows with the same id, or none, are scored
    each by itself.
    """
    texts = docs.select(F.col(key).alias("key"), text_bytes(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
    n_blocks = -(-size // BLOCK_BYTES)
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(n_blocks)).cast("int"))
    range_bits = (max(LEAST_RANGES, n_blocks // 4) - 1).bit_length()
    split = _frequent_states(texts, size)

    def send(block: pd.DataFrame) -> pd.DataFrame:
        found, counts = _sorted_counts(block, split)
        ranges = (found >> np.uint64(CODE_BITS - range_bits)).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ranges)) + 1), len(found)]
        rows = [(ranges[a], _packed(np.diff(found[a:b], prepend=np.uint64(0))), _packed(counts[a:b])) for a, b in zip(cuts, cuts[1:])]
        return pd.DataFrame(rows, columns=["range", "codes", "counts"]).assign(block=block["block"].iloc[0])

    sent = blocks.groupBy("block").applyInPandas(send, "range int, codes binary, counts binary, block int")
    fields = "block int, range int, counts binary, times binary, arcs binary, length int, ones long, twos long, split_times array<long>, split_arcs array<long>"
    answers = staged(sent.groupBy("range").applyInPandas(_sum_range, fields), "arc-counts")
    discounts = [0.5] * 3
    for r in answers.groupBy("length").agg(F.sum("ones").alias("ones"), F.sum("twos").alias("twos")).collect():
        discounts[r["length"]] = (r["ones"] + 1) / (r["ones"] + 2 * r["twos"] + 2)
    sums = answers.select(F.posexplode(F.arrays_zip("split_times", "split_arcs")).alias("state", "sums")).groupBy("state")
    of_split = np.zeros((2, len(split)), np.int64)
    for r in sums.agg(F.sum("sums.split_times").alias("times"), F.sum("sums.split_arcs").alias("arcs")).collect():
        of_split[:, r["state"]] = r["times"], r["arcs"]
    total, distinct = of_split[:, 0].tolist()  # of the root

    def score_block(_: tuple, block: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        codes, starts = _arc_codes(list(block["text"]), split)
        answered = answered.sort_values("range")
        counts, *of_states = (np.concatenate([_unpacked(c) for c in answered[name]]).astype(np.int64) for name in ("counts", "times", "arcs"))
        added = lambda values: np.add.reduceat(values, starts)
        for length in range(3):
            found, where = np.unique(codes[length], return_inverse=True)
            codes[length] = None
            seen, counts = counts[: len(found)], counts[len(found) :]
            whole = np.searchsorted(found, np.uint64(2 * length + 1 << CODE_BITS))
            state = np.cumsum(_firsts(found[:whole] >> np.uint64(TOKEN_BITS))) - 1
            number = (found[whole:] & np.uint64((1 << SPLIT_BITS) - 1)).astype(np.int64)
            times, arcs = (np.concatenate([sums[state], split_sums[number]]) for sums, split_sums in zip(of_states, of_split))
            of_states = [sums[state[-1] + 1 if whole else 0 :] for sums in of_states]
            if length == 0:
                known = (seen > 0)[where]
                base = added((np.log10(seen + 1) - math.log10(total + distinct + 1))[where])
                probability = np.where(known, 0.0, 1.0)  # behind the root is the token for all unseen words
            probability = _step(probability, seen, times, arcs, discounts[length], where)
        return pd.DataFrame({
            "key": block["key"],
            "train": block["train"],
            "n_tokens": np.diff(starts, append=len(known)),
            "n_known": added(known.astype(np.int64)),
            "base_score": base,
            "score": added(np.log10(probability)),
        })

    fields = f"key {docs.schema[key].dataType.simpleString()}, train boolean, n_tokens long, n_known long, base_score double, score double"
    met = blocks.groupBy("block").cogroup(answers.select("block", "range", "counts", "times", "arcs").groupBy("block"))
    scored = met.applyInPandas(score_block, fields)
    return scored.select(F.col("key").alias(key), "train", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
