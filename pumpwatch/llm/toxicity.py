"""Toxicity scores from two class-conditional Kneser-Ney models that share their backoff counts.

Words are spelled out as character n-grams. Each class (toxic, ordinary) has its
own counts for long contexts, mostly all that a word has had so far; whatever a class
has not seen backs off to one Kneser-Ney model of short contexts counted over both
classes, so a rare expression gets the same probability from both and decides nothing.

The difference of the two log-likelihoods is divided by the number of words, for the
whole text and for every run of ``PASSAGE`` words. The whole text's value and the
highest of a run are turned into a probability by a logistic curve fitted on labelled
texts that the counts have not seen. The run lets one insult in a long text weigh as
much as in a short one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 8  # characters of a class's n-grams, the predicted one included
SHARED_ORDER = 4  # the same for the n-grams that the classes share
DISCOUNT = 0.9
PASSAGE = 1  # words
ALPHABET = 2000  # characters among which the shortest context spreads its mass
WORDS_KEPT = 300_000  # scores of distinct words a worker remembers before it starts afresh
ROWS_PER_CLASS = 4_000  # labelled texts used for fitting, at most, of each class


def _grams(word: str) -> Iterator[tuple[str, str]]:
    spelled = f"\n{word}\n"
    for i in range(1, len(spelled)):
        yield spelled[max(0, i - ORDER + 1) : i], spelled[i]


class _Counts:
    """How often each character followed a context, with the context's total and number of distinct followers."""

    def __init__(self) -> None:
        self.gram: Counter = Counter()
        self.total: Counter = Counter()
        self.types: Counter = Counter()

    def add(self, context: str, follower: str, n: int) -> None:
        gram = context + follower
        if gram not in self.gram:
            self.types[context] += 1
        self.gram[gram] += n
        self.total[context] += n

    def passed_on(self, context: str) -> float:
        """Share of its mass that a context leaves to the backoff."""
        total = self.total.get(context, 0)
        return DISCOUNT * self.types[context] / total if total else 1.0

    def smoothed(self, context: str, follower: str, backoff: float) -> float:
        seen = self.gram.get(context + follower, 0)
        own = (seen - DISCOUNT) / self.total[context] if seen else 0.0
        return own + self.passed_on(context) * backoff


class ClassModels:
    """The two models; ``word_difference`` is log P(word | toxic) - log P(word | ordinary).

    Only differences are kept: one for each n-gram that a class has seen, and one for each
    context, which holds for all other followers, as their shared backoff cancels out.
    """

    def __init__(self, toxic: Counter, ordinary: Counter) -> None:
        classes = (_Counts(), _Counts())
        extended: set[str] = set()  # shared n-grams with the character before them
        for counts, words in zip(classes, (toxic, ordinary), strict=True):
            for word, n in words.items():
                for context, follower in _grams(word):
                    counts.add(context, follower, n)
                    for cut in range(max(1, len(context) - SHARED_ORDER + 1), len(context) + 1):
                        extended.add(context[cut - 1 :] + follower)
        shared = _Counts()
        for gram, n in Counter(e[1:] for e in extended).items():
            shared.add(gram[:-1], gram[-1], n)
        del extended

        def backoff(context: str, follower: str) -> float:
            shorter = backoff(context[1:], follower) if context else 1.0 / ALPHABET
            return shared.smoothed(context, follower, shorter)

        self.steps: dict[str, float] = {}
        self.others: dict[str, float] = {}
        for counts in classes:
            for gram in counts.gram:
                if gram not in self.steps:
                    context, follower = gram[:-1], gram[-1]
                    p = backoff(context[1:][1 - SHARED_ORDER :], follower)
                    toxic_p, ordinary_p = (c.smoothed(context, follower, p) for c in classes)
                    self.steps[gram] = math.log(toxic_p / ordinary_p)
            for context in counts.total:
                if context not in self.others:
                    self.others[context] = math.log(classes[0].passed_on(context) / classes[1].passed_on(context))

    def __getstate__(self) -> list[tuple[str, np.ndarray]]:
        """The n-grams as one text, which takes far less memory to send; no word holds a space."""
        return [(" ".join(d), np.fromiter(d.values(), float, len(d))) for d in (self.steps, self.others)]

    def __setstate__(self, state: list[tuple[str, np.ndarray]]) -> None:
        self.steps, self.others = (dict(zip(grams.split(" "), values.tolist())) for grams, values in state)

    def word_difference(self, word: str) -> float:
        total = 0.0
        spelled = f"\n{word}\n"
        i = 1
        while i < len(spelled):
            start = max(0, i - ORDER + 1)
            step = self.steps.get(spelled[start : i + 1])
            if step is None:
                step = self.others.get(spelled[start:i])
            if step is None:
                i = max(i + 1, ORDER)  # both back off to the same probability, also after a longer beginning of the word
                continue
            total += step
            i += 1
        return total


class PassageScorer(dict):
    """Length-normalised differences of whole texts and their passages; remembers the words it has scored."""

    def __init__(self, models: ClassModels) -> None:
        super().__init__()
        self.models = models

    def __missing__(self, word: str) -> float:
        self[word] = score = self.models.word_difference(word)
        return score

    def evidence(self, text: str | None) -> tuple[float, float]:
        """The highest difference of a passage and that of the whole text."""
        words = (text or "").lower().split()
        if not words:
            return 0.0, 0.0
        if len(self) > WORDS_KEPT:
            self.clear()
        sums = np.concatenate([[0.0], np.cumsum(np.fromiter(map(self.__getitem__, words), float, len(words)))])
        width = min(PASSAGE, len(words))
        return float((sums[width:] - sums[:-width]).max()) / width, float(sums[-1]) / len(words)


def _word_counts(texts: Iterable[str | None]) -> Counter:
    counts: Counter = Counter()
    for text in texts:
        counts.update((text or "").lower().split())
    return counts


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and intercept of P(y = 1 | x), lightly regularised, by Newton's method."""
    features = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(features.shape[1])
    ridge = np.array([1e-2] * x.shape[1] + [1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (y - p) - ridge * weights
        hessian = (features * (p * (1 - p))[:, None]).T @ features + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


class ToxicityModel:
    """Fitted on texts with labels; three quarters feed the counts, the rest the logistic curve."""

    def __init__(self, texts: list[str | None], labels: list[int]) -> None:
        kept = [i for i in range(len(texts)) if i % 4]
        self.models = ClassModels(
            _word_counts(texts[i] for i in kept if labels[i]), _word_counts(texts[i] for i in kept if not labels[i])
        )
        unseen = [i for i in range(len(texts)) if not i % 4]
        scorer = PassageScorer(self.models)
        evidence = np.array([scorer.evidence(texts[i]) for i in unseen])
        truth = np.array([float(bool(labels[i])) for i in unseen])
        self.slopes, self.intercept = _logistic(evidence, truth) if len(unseen) else (np.ones(2), 0.0)

    def probabilities(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.slopes + self.intercept, -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` marks as toxic (above 0) or ordinary.

    Takes all of them, or ``rows_per_class`` of each class picked by a hash of their
    key; the curve is then set back to the classes' shares among all labels. Rows without
    a label are left out; a null text counts as empty.
    """
    marked = labels.select(F.col(key).alias("key"), (F.col(label) > 0).alias("positive"), F.xxhash64(key).alias("pick"))
    picked = [marked.where(c).orderBy("pick", "key").limit(rows_per_class) for c in (F.col("positive"), ~F.col("positive"))]
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "key").select("pick", "positive", "text").collect()
    rows.sort(key=lambda r: (r["pick"], r["positive"], r["text"] or ""))
    model = ToxicityModel([r["text"] for r in rows], [int(r["positive"]) for r in rows])
    labelled = {r["positive"]: r["count"] for r in marked.where("positive is not null").groupBy("positive").count().collect()}
    taken = {c: min(n, rows_per_class) / n for c, n in labelled.items()}
    if len(taken) == 2:
        model.intercept -= math.log(taken[True] / taken[False])
    return model


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text"):
    """Column with the probability, from 0 to 1, that a text is toxic.

    Whole texts are read, in lower case. A null or empty text has no evidence
    either way and gets the curve's value at zero.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        scorer = PassageScorer(fitted.models)
        for batch in batches:
            yield pd.Series(fitted.probabilities(np.array([scorer.evidence(t) for t in batch]).reshape(-1, 2)))

    return score(docs[text])
