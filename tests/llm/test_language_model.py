"""The n-gram model: base scores from plain counts, probabilities that add up to one, held-out gain."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pumpwatch.llm import language_model


def _texts():
    pick = random.Random(3)
    follow = {w: pick.sample([f"w{i}" for i in range(40)], 3) for w in [f"w{i}" for i in range(40)]}
    texts = []
    for _ in range(300):
        word, words = "w0", []
        for _ in range(pick.randint(0, 60)):
            word = pick.choice(follow[word]) if pick.random() < 0.9 else f"W{pick.randrange(40)}".lower()
            words.append(word.upper() if pick.random() < 0.1 else word)
            if pick.random() < 0.03:
                words.append(f"rare{pick.randrange(10**6)}")
        texts.append("\t".join(words))
    return [None, "", " \n", "É é", "never seen", *texts]


@pytest.mark.parametrize("block_bytes", [2_000, 1 << 24])
def test_scores(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = {r["doc_id"]: r for r in language_model.score(docs, F.col("doc_id") % 4 != 1).collect()}
    split = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for i, t in enumerate(texts) if i % 4 != 1 for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = split(text)
        assert (rows[i]["train"], rows[i]["n_tokens"], rows[i]["train_tokens"]) == (i % 4 != 1, len(words), total)
        assert rows[i]["n_known"] == sum(w in counts for w in words)
        assert math.isclose(rows[i]["base_score"], sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)
    held_out = [r for i, r in rows.items() if i % 4 == 1]
    assert sum(r["score"] for r in held_out) > 0.8 * sum(r["base_score"] for r in held_out)


class _Automaton:
    """The model with states, arcs and failure arcs in dictionaries, walked token by token."""

    def __init__(self, texts):
        self.arcs = defaultdict(Counter)
        for text in texts:
            state = ("", "")
            for token in self.tokens(text):
                for shorter in (state, state[1:], ()):
                    self.arcs[shorter][token] += 1
                state = (state[1], token)
        self.discounts = []
        for length in range(3):
            counts = Counter(n for state, arcs in self.arcs.items() if len(state) == length for n in arcs.values())
            self.discounts.append((counts[1] + 1) / (counts[1] + 2 * counts[2] + 2))

    @staticmethod
    def tokens(text):
        return [*(text or "").lower().split(), ""]

    def weight(self, state, token):
        arcs, discount = self.arcs[state], self.discounts[len(state)]
        times = sum(arcs.values())
        failure = discount * len(arcs) / times if times else 1.0
        arc = (arcs[token] - discount) / times if token in arcs else 0.0
        if state:
            return arc + failure * self.weight(state[1:], token)
        return arc or failure

    def score(self, text):
        state, sum_of_logs = ("", ""), 0.0
        for token in self.tokens(text):
            sum_of_logs += math.log10(self.weight(state, token))
            state = (state[1], token)
        return sum_of_logs


@pytest.mark.parametrize(("block_bytes", "split_states"), [(2_000, 5), (1 << 24, 0), (1 << 24, 1000)])
def test_equals_an_automaton_walked_token_by_token(spark, monkeypatch, block_bytes, split_states):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(language_model, "SPLIT_STATES", split_states)
    texts = [t for t in _texts() if t != "É é"]
    plain = _Automaton(t for i, t in enumerate(texts) if i % 4 != 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in language_model.score(docs, F.col("doc_id") % 4 != 1).collect():
        assert math.isclose(r["score"], plain.score(texts[r["doc_id"]]), rel_tol=1e-9)


def test_every_state_spreads_a_mass_of_one():
    plain = _Automaton(_texts())
    unseen = "not in any text"
    for state in [(), ("", ""), ("w1",), ("w1", "w2"), ("w3", unseen), (unseen, unseen)]:
        assert math.isclose(sum(plain.weight(state, token) for token in [*plain.arcs[()], unseen]), 1.0)


def test_rows_without_an_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "b"), (7, "a b"), (7, "a b"), (7, None)], "doc_id long, text string")
    rows = language_model.score(docs, F.lit(True)).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in rows) == [(0, 2), (0, 3), (7, 1), (7, 3), (7, 3)]
    assert len({r["score"] for r in rows if r["n_tokens"] == 3}) == 1


def test_rare_pairs_and_triples_count_in_a_large_corpus(spark):
    pick = random.Random(4)
    filler = [(i, " ".join(f"w{pick.randrange(500)}" for _ in range(20_000))) for i in range(20)]
    rare = [(100 + i, "red fox jumps") for i in range(3)]
    asked = [(200, "red fox jumps"), (201, "fox red jumps")]
    docs = spark.createDataFrame(filler + rare + asked, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in language_model.score(docs, F.col("doc_id") < 200).collect()}
    assert scores[200] > scores[201] + 3


def test_no_rows_and_no_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert language_model.score(docs.limit(0), F.lit(True)).count() == 0
    row = language_model.score(docs, F.lit(False)).first()
    assert (row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (0, 0, 0.0, 0.0)
