"""Held-out accuracy of the toxicity model on made-up texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pumpwatch.llm import toxicity

CALM = "river stone window garden letter morning paper silver bridge market candle winter".split()
RUDE = ["zorgling", "zorgmuk", "zorgpaf", "zorgtil", "zorgnex"]  # made-up insults of one stem


def _texts(n, seed):
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = [pick.choice(CALM) + pick.choice(["", "s", "ly"]) for _ in range(pick.randint(5, 200))]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(2):
                words.insert(pick.randrange(len(words)), pick.choice(RUDE))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = _texts(400, 1) + [(900, None, 0), (901, "", 0), (902, "unlabelled zorgling", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))


def _scores(spark, model, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    return {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(docs, model)).collect()}


def test_separates_unseen_texts(spark, model):
    rows = _texts(200, 2)
    scores = _scores(spark, model, [(i, text, "clash") for i, text, _ in rows])
    wrong = [i for i, _, toxic in rows if (scores[i] >= 0.3) != bool(toxic)]
    assert len(wrong) <= 4


def test_unseen_word_of_a_known_stem_counts_and_rare_words_do_not(spark, model):
    calm = " ".join(CALM * 20)
    scores = _scores(spark, model, [(1, calm + " Zorgwump zorgell", ""), (2, calm + " qixjo vwanth", ""), (3, calm, "")])
    assert scores[1] > 0.5 > scores[2]
    assert scores[3] < 0.3


def test_odd_texts_get_low_scores(spark, model):
    scores = _scores(spark, model, [(1, None, None), (2, "", None), (3, " \n ", None), (4, "river " * 200_000, None)])
    assert scores[1] == scores[2] == scores[3]
    assert all(0 <= s < 0.3 for s in scores.values())


def test_fit_on_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert 0 <= _scores(spark, toxicity.fit(empty, empty), [(1, "river", None)])[1] <= 1


def test_curve_keeps_the_shares_of_all_labels(spark):
    rows = [(i, text, int(i % 10 == 0)) for i, (_, text, _) in enumerate(_texts(400, 1))]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = labelled.drop("toxic"), labelled.drop("text")
    toxic, ordinary = labels.where("toxic = 1"), labels.where("toxic = 0")
    picked = ordinary.orderBy(F.xxhash64("doc_id")).limit(60)
    sampled, balanced = toxicity.fit(docs, labels, rows_per_class=60), toxicity.fit(docs, toxic.unionByName(picked))
    assert math.isclose(sampled.intercept - balanced.intercept, math.log(60 / ordinary.count()), rel_tol=1e-9)


def _plain_difference(word, texts_of_class):
    """The definition, counted anew for every step from all words of the two classes."""
    long, short, kept = toxicity.ORDER - 1, toxicity.SHARED_ORDER - 1, toxicity.DISCOUNT
    spelled = [[f"\n{w}\n" for w in words] for words in texts_of_class]
    places = [[(s[max(0, i - long) : i], s[i]) for s in words for i in range(1, len(s))] for words in spelled]

    def shared(context, follower):
        shorter = shared(context[1:], follower) if context else 1 / toxicity.ALPHABET
        extended = {c[-len(context) - 1 :] + f for side in places for c, f in side if len(c) > len(context) and c.endswith(context)}
        if not extended:
            return shorter
        followers = Counter(e[-1] for e in extended)
        return (max(followers[follower] - kept, 0) + kept * len(followers) * shorter) / len(extended)

    total = 0.0
    for i in range(1, len(word) + 2):
        context, follower = f"\n{word}\n"[max(0, i - long) : i], f"\n{word}\n"[i]
        backoff, logs = shared(context[1:][-short:], follower), []
        for side in places:
            followers = Counter(f for c, f in side if c == context)
            n = sum(followers.values())
            logs.append(math.log((max(followers[follower] - kept, 0) + kept * len(followers) * backoff) / n if n else backoff))
        total += logs[0] - logs[1]
    return total


def test_differences_equal_the_definition():
    classes = [RUDE * 2 + CALM[:4], CALM * 2 + [w + "s" for w in CALM]]
    models = toxicity.ClassModels(*map(Counter, classes))
    for word in [*RUDE, *CALM, "zorgriver", "windowpaneless", "q", "\u00e9t\u00e9"]:
        assert math.isclose(models.word_difference(word), _plain_difference(word, classes), abs_tol=1e-9)


def test_whole_text_and_passages_are_normalised_by_length():
    scorer = toxicity.PassageScorer(toxicity.ClassModels(Counter(RUDE), Counter(CALM)))
    words = [*CALM, RUDE[0], *CALM]
    highest, whole = scorer.evidence(" ".join(words))
    assert highest == pytest.approx(max(scorer[w] for w in words))
    assert whole == pytest.approx(sum(scorer[w] for w in words) / len(words))
