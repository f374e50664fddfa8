"""Text quality learnt without labels: rough heuristics vote, and their agreement teaches a scorer.

Several heuristics call a text good or bad, or abstain. None is right always,
but expectation maximisation finds how far each can be trusted from how they
agree over the whole corpus. The resulting probabilities are the training labels
of a linear scorer over hashed words and word shapes, which also judges texts
that no heuristic has an opinion on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import Words, array_slices, mix, text_bytes

#: Texts that the scorer is fitted on, drawn evenly from the corpus.
TRAINING_TEXTS = 5_000
THRESHOLD = 0.5
FEATURES = 1 << 16

#: Measure of a text, above which it is bad, up to which it is good; abstain in between.
LABELLERS = {
    "capitals": (0.4, 0.15),
    "shouted_words": (0.25, 0.1),
    "symbols": (0.04, 0.015),
    "symbol_words": (0.1, 0.03),
    "symbol_ends": (0.2, 0.05),
    "repeated_words": (0.3, 0.1),
    "returning_words": (0.5, 0.25),
}

_UPPER, _LETTER, _DIGIT, _SYMBOL = (np.zeros(256, np.int32) for _ in range(4))
_UPPER[ord("A"):ord("Z") + 1] = 1
_LETTER[ord("a"):ord("z") + 1] = 1
_LETTER[128:] = 1
_LETTER += _UPPER
_DIGIT[ord("0"):ord("9") + 1] = 1
_SYMBOL[33:128] = 1
_SYMBOL -= _SYMBOL * (_LETTER + _DIGIT)
_SYMBOL[[ord(c) for c in ".,;:?'\"-()"]] = 0


def _per_word(data: np.ndarray, words: Words, kind: np.ndarray) -> np.ndarray:
    """How many bytes of a kind each word has."""
    return np.add.reduceat(kind[data], words.start) if len(words.start) else np.zeros(0, np.int32)


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], Words, np.ndarray]:
    """Measures by heuristic (a value per text), the texts' words, and a code of each word's shape."""
    data, _ = text_bytes(texts)
    words = Words.of(texts, lower=False)
    n = np.maximum(1, np.bincount(words.text, minlength=words.n_texts))

    def total(x):
        return np.bincount(words.text, weights=x, minlength=words.n_texts)

    upper, letters, digits, symbols = (_per_word(data, words, k) for k in (_UPPER, _LETTER, _DIGIT, _SYMBOL))
    chars = np.maximum(1, total(letters + digits + symbols))
    again, back = (np.zeros(len(words.hash), bool) for _ in range(2))
    for step in range(1, 5):
        same = (words.hash[step:] == words.hash[:-step]) & (words.text[step:] == words.text[:-step])
        back[step:] |= same
        if step == 1:
            again[1:] = same
    shouted = (upper > 1) & (upper >= 0.6 * letters)
    bare = (letters + digits == 0) & (symbols > 0)
    marked = (letters > 0) & (symbols > 0)
    shape = (np.minimum(upper, 3) + 4 * np.minimum(digits, 3) + 16 * np.minimum(symbols, 3)
             + 64 * np.minimum(letters // 4, 7) + 512 * shouted + 1024 * again)
    return {"capitals": total(upper) / chars, "shouted_words": total(shouted) / n,
            "symbols": total(symbols) / chars, "symbol_words": total(bare) / n,
            "symbol_ends": total(marked) / n, "repeated_words": total(again) / n,
            "returning_words": total(back) / n}, words, shape


def votes(measures: dict[str, np.ndarray]) -> np.ndarray:
    """One number per text that spells all votes: digit 0 for bad, 1 for good, 2 for abstaining."""
    code = 0
    for name, (bad, good) in LABELLERS.items():
        code = code * 3 + np.where(measures[name] > bad, 0, np.where(measures[name] <= good, 1, 2))
    return code


def trust(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """The probability that a text is good for each pattern of votes, by expectation maximisation.

    Each labeller has its own chances of voting good, bad or not at all on good
    and on bad texts. They start from the share of bad votes in each pattern.
    """
    n = len(LABELLERS)
    vote = patterns[:, None] // 3 ** np.arange(n - 1, -1, -1) % 3
    good = np.where((vote == 0).any(axis=1), 0.05, 0.95)
    for _ in range(steps):
        likely = np.zeros((2, len(patterns)))
        for side, share in enumerate((1 - good, good)):
            weight = share * counts
            likely[side] = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for j in range(n):
                chance = np.bincount(vote[:, j], weights=weight, minlength=3) + 1
                likely[side] += np.log(chance / chance.sum())[vote[:, j]]
        good = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -50, 50)))
    return good


def _features(words: Words, shape: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashed features per word: the word in lower-case-blind spelling and its shape."""
    return (words.hash % np.uint64(FEATURES)).astype(np.int64), \
        (mix(shape.astype(np.uint64) + np.uint64(1)) % np.uint64(FEATURES)).astype(np.int64)


@dataclass
class Scorer:
    """A linear scorer: the mean weight of a text's features, put through a logistic curve."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        _, words, shape = measure(texts)
        spelling, form = _features(words, shape)
        total = np.bincount(words.text, weights=self.weights[spelling] + self.weights[form], minlength=words.n_texts)
        n = np.maximum(1, np.bincount(words.text, minlength=words.n_texts))
        return 1 / (1 + np.exp(-np.clip(total / n + self.bias, -30, 30)))


def fit_scorer(text: np.ndarray, feature: np.ndarray, share: np.ndarray, label: np.ndarray,
               steps: int = 200, rate: float = 0.5) -> Scorer:
    """Logistic regression on soft labels; features come as (text, feature, share of the text's words).

    Good and bad texts weigh the same in total, whatever their numbers.
    """
    weights, bias = np.zeros(FEATURES), 0.0
    if not len(label):
        return Scorer(weights, 1.0)
    balance = label / max(1e-9, label.sum()) + (1 - label) / max(1e-9, (1 - label).sum())
    balance /= balance.sum()
    pace, pace_bias = np.full(FEATURES, 1e-8), 1e-8
    for _ in range(steps):
        guess = np.bincount(text, weights=weights[feature] * share, minlength=len(label)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(guess, -30, 30))) - label)
        slope = np.bincount(feature, weights=error[text] * share, minlength=FEATURES) + 1e-6 * weights
        pace += slope ** 2
        pace_bias += error.sum() ** 2
        weights -= rate * slope / np.sqrt(pace)
        bias -= rate * error.sum() / np.sqrt(pace_bias)
    return Scorer(weights, bias)


def _vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in array_slices(batch["text"]):
            pattern, count = np.unique(votes(measure(texts)[0]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(count)], names=["pattern", "n"])


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in array_slices(batch["text"]):
            measures, words, shape = measure(texts)
            spelling, form = _features(words, shape)
            key, count = np.unique(np.tile(words.text, 2) * FEATURES + np.append(spelling, form), return_counts=True)
            owner = key // FEATURES
            ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts)))).astype(np.int32)
            n = np.bincount(words.text, minlength=len(texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(votes(measures)), pa.ListArray.from_arrays(ends, pa.array((key % FEATURES).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array((count / n[owner]).astype(np.float32)))],
                names=["pattern", "feature", "share"])


def _has_words(text: Column) -> Column:
    """Whether a text has anything but white space and control characters."""
    return text.rlike(r"[^\x00-\x20]")


def learn_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  training_texts: int = TRAINING_TEXTS) -> Scorer:
    """Fit the scorer to a corpus.

    The labellers vote on every text; the driver receives only how often each
    pattern of votes occurs. The scorer itself is fitted on at most about
    ``training_texts`` texts drawn evenly by id and text, so that of many copies
    no more are drawn than of other texts. Texts without words teach nothing.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(_has_words(F.col("text")))
    counted = (texts.select("text").mapInArrow(_vote_batches, "pattern long, n long")
               .groupBy("pattern").agg(F.sum("n").alias("n")).collect())
    patterns, counts = (np.array([r[i] for r in counted], np.int64) for i in (0, 1))
    good = dict(zip(patterns.tolist(), trust(patterns, counts).tolist())) if counted else {}
    part = min(1.0, training_texts / max(1, counts.sum()))
    drawn = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(1_000_003)) < part * 1_000_003)
    rows = drawn.select("text").mapInArrow(_feature_batches, "pattern long, feature array<int>, share array<float>").toArrow()
    feature, share = rows["feature"].combine_chunks(), rows["share"].combine_chunks()
    text = np.repeat(np.arange(len(rows)), np.diff(feature.offsets.to_numpy()))
    label = np.array([good.get(p, 0.5) for p in rows["pattern"].to_pylist()])
    return fit_scorer(text, feature.flatten().to_numpy(), share.flatten().to_numpy(), label)


def quality(scorer: Scorer):
    """A function of a text column: the probability that the text is good, 1 for texts without words and null texts."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [scorer.score(part) for part in array_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return lambda text: F.when(_has_words(text), score(text)).otherwise(F.lit(1.0))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = THRESHOLD, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``id_col``, ``quality`` (0 to 1) and ``keep`` (``quality`` is at least ``threshold``) for every document.

    Texts without any words have nothing against them: they get 1. Repeated rows
    get equal scores, and other columns are ignored.
    """
    score = quality(learn_quality(docs, id_col, text_col, training_texts))
    return (docs.select(F.col(id_col), score(F.col(text_col)).alias("quality"))
            .withColumn("keep", F.col("quality") >= threshold))


def drop_bad_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                   training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """The documents, in their columns, whose quality is at least ``threshold``."""
    return docs.where(quality(learn_quality(docs, id_col, text_col, training_texts))(docs[text_col]) >= threshold)
