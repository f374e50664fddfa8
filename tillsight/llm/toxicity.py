"""Toxicity of texts by a support vector machine over a gapped string kernel.

Two words are alike if they share runs of three letters, in order but possibly
with other letters between them; gaps count for less. So an insult is recognised
with letters added, spaced out or in another ending. The machine is trained on
words, each weighted by how many toxic and clean labelled texts hold it, through
its kernel with a few landmark words. Since the kernel is a sum over
subsequences, the trained machine is one weight per subsequence, and judging a
text needs no comparison with landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import array_slices, mix

#: Bounds on what the machine is fitted on.
TRAINING_TEXTS = 20_000
TRAINING_WORDS = 40_000
INSULT_LANDMARKS, OTHER_LANDMARKS = 128, 128
#: Weight of all insults against that of all other words.
INSULT_WEIGHT = 0.005
THRESHOLD = 0.7

#: Second and third letter of a subsequence, counted from its first, and its weight.
GAPS = [(1, 2, 1.0), (1, 3, 0.5), (2, 3, 0.5), (1, 4, 0.25), (2, 4, 0.25), (3, 4, 0.25)]
SLOTS = 1 << 20
LONGEST_WORD = 32
SLICE = 1 << 20

_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x3000)])


@dataclass
class LetterWords:
    """The words of some texts, letters only: code points, first letter of each word, its text."""

    letters: np.ndarray
    start: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LetterWords:
        """Split at white space and leave out all that is no letter; letters standing alone form one word."""
        lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
        code = np.frombuffer("".join(lower.to_pylist()).encode("utf-32-le", "replace"), np.uint32)
        bounds = np.cumsum(pc.utf8_length(lower).to_numpy(zero_copy_only=False))
        space = (code <= 32) | (code == 0xA0)
        at = np.flatnonzero(~space & ((code >= 0x3000) | _IS_LETTER[np.minimum(code, 0x2FFF)]))
        if not len(at):
            return cls(np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64))
        text = np.searchsorted(bounds, at, side="right")
        token = np.cumsum(space)[at]
        opens = np.append(True, (token[1:] != token[:-1]) | (text[1:] != text[:-1]))
        start = np.flatnonzero(opens)
        alone = np.diff(np.append(start, len(at))) == 1
        follows = np.append(False, alone[1:] & alone[:-1] & (text[start[1:]] == text[start[:-1]]))
        start = start[~follows]
        size = np.diff(np.append(start, len(at)))
        place = np.arange(len(at)) - np.repeat(start, size)
        start = np.flatnonzero(place % LONGEST_WORD == 0)
        return cls(code[at], start, text[start])

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each kind of gap: slots of the subsequences, their words, and their weight."""
        # A mark before and after each word lets its first and last letters count as such.
        size = np.diff(np.append(self.start, len(self.letters)))
        n = len(self.letters) + 2 * len(size)
        letter = np.zeros(n, np.uint64)
        letter[np.arange(len(self.letters)) + 2 * np.repeat(np.arange(len(size)), size) + 1] = self.letters
        word = np.repeat(np.arange(len(size)), size + 2)
        for second, third, weight in GAPS:
            first = np.flatnonzero(word[third:] == word[:max(0, n - third)])
            key = (letter[first] << np.uint64(42)) | (letter[first + second] << np.uint64(21)) | letter[first + third]
            yield (mix(key) & np.uint64(SLOTS - 1)).astype(np.int64), word[first], weight

    def spelt(self) -> list[str]:
        """The words as strings."""
        ends = np.append(self.start, len(self.letters))
        return [self.letters[a:b].tobytes().decode("utf-32-le") for a, b in zip(ends, ends[1:])]


@dataclass
class ToxicityModel:
    """One weight per subsequence, and the curve from a text's worst word to its score."""

    weights: np.ndarray
    slope: float = 1.0
    middle: float = 0.0

    def worst(self, texts: pa.Array) -> np.ndarray:
        """The highest value of any word of each text, -1 without words of three letters."""
        words = LetterWords.of(texts)
        value, length = np.zeros(len(words.start)), np.zeros(len(words.start))
        for slot, word, weight in words.subsequences():
            value += weight * np.bincount(word, self.weights[slot], minlength=len(value))
            length += weight ** 2 * np.bincount(word, minlength=len(value))
        value = np.where(length > 0, value / np.sqrt(np.maximum(length, 1e-9)), -1.0)
        worst = np.full(len(texts), -1.0)
        np.maximum.at(worst, words.text, value)
        return worst

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.worst(texts) - self.middle), -30, 30)))


def _vectors(words: list[str], slots: np.ndarray) -> np.ndarray:
    """Kernel vectors of words over these (sorted) slots, of length one before slots are left out."""
    out, length = np.zeros((len(words), len(slots)), np.float32), np.zeros(len(words))
    for slot, word, weight in LetterWords.of(pa.array(words, pa.string())).subsequences():
        length += weight ** 2 * np.bincount(word, minlength=len(words))
        column = np.searchsorted(slots, slot).clip(max=len(slots) - 1)
        hit = slots[column] == slot
        np.add.at(out, (word[hit], column[hit]), np.float32(weight))
    return out / np.sqrt(np.maximum(length, 1e-9))[:, None].astype(np.float32)


def fit_words(words: list[str], toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int]) -> ToxicityModel:
    """Train on words with the numbers of toxic and clean texts that hold them; ``totals`` counts all such texts."""
    if not words or not min(totals):
        return ToxicityModel(np.zeros(SLOTS, np.float32), middle=1e3)
    base = totals[0] / sum(totals)
    surprise = (toxic - base * (toxic + clean)) / np.sqrt(base * (1 - base) * (toxic + clean))
    insults = np.argsort(-surprise, kind="stable")[:INSULT_LANDMARKS]
    others = np.setdiff1d(np.arange(len(words)), insults)
    usual = others[np.argsort(-clean[others], kind="stable")][:OTHER_LANDMARKS]
    values, _ = _fit_landmarks(words, toxic, clean, np.append(insults, usual))
    # The clean words that this takes for insults are the landmarks that tell the two apart.
    alarms = others[np.argsort(-clean[others] * np.maximum(0, 1 + values[others]), kind="stable")][:OTHER_LANDMARKS]
    return ToxicityModel(_fit_landmarks(words, toxic, clean, np.append(insults, alarms))[1])


def _fit_landmarks(words: list[str], toxic: np.ndarray, clean: np.ndarray,
                   chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of every word and the weights of subsequences, for these landmarks."""
    landmarks = [words[i] for i in chosen]
    slots = np.unique(np.concatenate([s for s, _, _ in LetterWords.of(pa.array(landmarks)).subsequences()]))
    marks = _vectors(landmarks, slots)
    size, turn = np.linalg.eigh((marks @ marks.T).astype(float))
    project = marks.T @ (turn / np.sqrt(np.maximum(size, 1e-3)))
    x = np.concatenate([_vectors(words[i:i + 2000], slots) @ project for i in range(0, len(words), 2000)])
    x = np.column_stack([x, np.ones(len(x))])
    # A word counts as clean as often as clean texts hold it, and as toxic as far as it is in
    # more toxic texts than chance explains.
    chance = toxic.sum() / (toxic + clean).sum() * (toxic + clean)
    excess = np.maximum(0, toxic - chance - 2 * np.sqrt(chance))
    sides = [(1.0, INSULT_WEIGHT * excess / max(1e-9, excess.sum())), (-1.0, clean / max(1e-9, clean.sum()))]
    w = np.zeros(x.shape[1])
    for _ in range(15):  # Newton steps on the squared hinge loss
        square, slope, value = 1e-7 * np.eye(len(w)), np.zeros(len(w)), x @ w
        for sign, weight in sides:
            weight = weight * (sign * value < 1)
            square += (x * weight[:, None]).T @ x
            slope += sign * (x.T @ weight)
        new = np.linalg.solve(square, slope)
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    weights = np.zeros(SLOTS, np.float32)
    weights[slots] = project @ w[:-1]
    return x @ w, weights


def fit_curve(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve from a text's worst word to its being toxic."""
    x, w = np.column_stack([worst, np.ones(len(worst))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w = w - np.linalg.solve(curve, x.T @ (p - toxic) + 1e-2 * w)
    slope = max(w[0], 1e-6)
    return slope, -w[1] / slope


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, part in _parts(batch):
            words = LetterWords.of(part["text"])
            found = set(zip(words.text.tolist(), words.spelt()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for _, w in found], pa.string()), part["toxic"].take(pa.array([t for t, _ in found], pa.int64()))],
                names=["word", "toxic"])


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    at = 0
    for texts in array_slices(batch["text"], SLICE):
        yield at, batch.slice(at, len(texts))
        at += len(texts)


def learn_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit the machine to texts labelled 1 (toxic) or 0; other labels and null texts are left out.

    At most about ``training_texts`` texts are used, drawn evenly by id and text, and of
    their words the ``TRAINING_WORDS`` that most texts hold.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    rows = rows.where("toxic in (0, 1) and text is not null")
    part = min(1.0, training_texts / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(1_000_003)) < part * 1_000_003).drop("id").checkpoint()
    totals = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = (rows.mapInArrow(_word_counts, "word string, toxic int").where("length(word) > 2")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc("n"), "word").limit(TRAINING_WORDS).collect())
    toxic, n = (np.array([r[i] for r in counts], float) for i in (1, 2))
    model = fit_words([r["word"] for r in counts], toxic, n - toxic, (totals.get(1, 0), totals.get(0, 0)))
    if min(totals.get(1, 0), totals.get(0, 0)):
        seen = rows.select("toxic", _column(model, "worst")("text").alias("worst")).toArrow()
        model.slope, model.middle = fit_curve(seen["worst"].to_numpy(), seen["toxic"].to_numpy())
    return model


def _column(model: ToxicityModel, what: str):
    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        parts = [getattr(model, what)(part) for part in array_slices(texts, SLICE)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return judge


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on, else 0) for every document.

    Only the text counts. Null texts and texts without a word of three letters
    get the lowest score. Repeated rows stay, and other columns are ignored.
    """
    return (docs.select(F.col(id_col), _column(model, "score")(F.col(text_col)).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
