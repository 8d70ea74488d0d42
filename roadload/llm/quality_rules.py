"""Quality rules: fixed limits on counted properties, and a calibrated word and character n-gram classifier.

Counts and classifier are computed together in one pass over an Arrow batch. All n-grams are hashed to 2^16 weights per
kind, so the model has a fixed size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadload.llm.text import SPACE, edges, mix, passes, span_hashes
from roadload.llm.training import Adam, frame_bytes, labelled_texts, sigmoid

#: Words in a window that counts as repeated when the text has it twice.
WINDOW = 8
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SHIFT = np.uint64(48)


def _per_text(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many marks each text has; ``at``: the texts' offsets in ``marks``."""
    sums = np.append(0, np.cumsum(marks, dtype=np.int64))
    return sums[at[1:]] - sums[at[:-1]]


def _copies(hashes: np.ndarray, rows: np.ndarray, keep: str | bool) -> np.ndarray:
    """Whether a hash occurs again within its text (``keep``: which occurrence does not count, as in pandas)."""
    return pd.Series(mix(mix(hashes) + rows.astype(np.uint64))).duplicated(keep=keep).to_numpy()


class Words:
    """The words of a slice of texts: ``starts``, ``ends``, ``hashes``, and each text's first word in ``at``."""

    def __init__(self, data: np.ndarray, at: np.ndarray) -> None:
        self.starts, self.ends = edges(~SPACE[data], at)
        self.hashes = span_hashes(data, self.starts, self.ends)
        self.at = np.searchsorted(self.starts, at)


def counts(data: np.ndarray, at: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """The counted properties of each text."""
    n_words = np.diff(words.at)
    starts, ends = edges(data != 10, at)
    filled = _per_text(~SPACE[data], np.append(starts, len(data))) > 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[filled], ends[filled]
    lines = np.searchsorted(starts, at)
    rows = np.repeat(np.arange(len(at) - 1), np.diff(lines))
    again = _copies(span_hashes(data, starts, ends), rows, "first")

    n = max(0, len(words.hashes) - WINDOW + 1)
    rows = np.repeat(np.arange(len(at) - 1), n_words)
    whole = rows[:n] == rows[WINDOW - 1 :]  # the window lies in one text
    joined = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + words.hashes[i : i + n]
    found = np.flatnonzero(whole)[_copies(joined[whole], rows[:n][whole], False)]
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(covered, found, 1)
    np.add.at(covered, found + WINDOW, -1)
    return {
        "n_words": n_words,
        "word_chars": _per_text(~SPACE[data] & ((data & 0xC0) != 0x80), at),
        "n_symbols": _per_text(_SYMBOL[data], at),
        "n_dup_lines": _per_text(again, lines),
        "n_repeat_words": _per_text(np.cumsum(covered)[:-1] > 0, words.at),
    }


class NgramModel:
    """Logistic regression on the mean weights of a text's words, neighbouring words and three-byte runs.

    Two neighbouring words are hashed by the difference of their hashes, so a word said twice is always the same pair.
    """

    def __init__(self) -> None:
        self.values = {k: np.zeros(1 << 16, np.float32) for k in ("word", "pair", "run")} | {"bias": np.zeros(1, np.float32)}
        self.slope, self.shift = 1.0, 0.0

    @staticmethod
    def codes(data: np.ndarray, at: np.ndarray, words: Words) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Per kind of n-gram: hashes, and the texts' offsets in them. N-grams across two texts have code 0."""
        pair = mix(words.hashes - np.append(np.uint64(0), words.hashes[:-1])) >> _SHIFT
        pair[words.at[:-1][words.at[:-1] < len(pair)]] = 0
        wide = data.astype(np.uint32)
        run = wide.copy()
        run[:-1] |= wide[1:] << 8
        run[:-2] |= wide[2:] << 16
        run = (run * np.uint32(0x9E3779B1)) >> np.uint32(16)
        cut = at[1:][at[1:] > at[:-1]]
        run[cut - 1] = 0
        run[np.maximum(cut - 2, 0)] = 0
        return {"word": (words.hashes >> _SHIFT, words.at), "pair": (pair, words.at), "run": (run, at)}

    def logits(self, codes: dict[str, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        total = self.values["bias"].astype(np.float64)
        for kind, (code, at) in codes.items():
            sums = np.append(0, np.cumsum(self.values[kind][code], dtype=np.float64))
            total = total + (sums[at[1:]] - sums[at[:-1]]) / np.maximum(np.diff(at), 1)
        return total

    def score(self, codes: dict[str, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Calibrated probabilities of label 1."""
        return sigmoid(self.slope * self.logits(codes) + self.shift)

    def fit(self, texts: pd.Series, labels: np.ndarray, epochs: int) -> None:
        """Learn the weights from three quarters of the rows, and the calibration from the rest."""
        groups = [np.arange(len(texts))[i::16] for i in range(16)]
        seen = []
        for rows in groups:
            data, at = frame_bytes(texts.iloc[rows])
            seen.append((self.codes(data, at, Words(data, at)), labels[rows]))
        steps = Adam(self.values, 0.2)
        for _ in range(epochs):
            for codes, right in seen[:12]:
                if len(right):
                    wrong = (sigmoid(self.logits(codes)) - right) / len(right)
                    slopes = {"bias": wrong.sum(keepdims=True)}
                    for kind, (code, at) in codes.items():
                        share = np.repeat(wrong / np.maximum(np.diff(at), 1), np.diff(at))
                        slopes[kind] = np.bincount(code.astype(np.int64), share, 1 << 16)
                    steps.step(slopes)
        held = [(self.logits(codes), right) for codes, right in seen[12:] if len(right)]
        if held:
            self._calibrate(np.concatenate([x for x, _ in held]), np.concatenate([y for _, y in held]))

    def _calibrate(self, logits: np.ndarray, right: np.ndarray) -> None:
        """Platt's scaling: a logistic fit of the held-out labels, softened by one row of each label."""
        ones = right.sum()
        goal = np.where(right == 1, (ones + 1) / (ones + 2), 1 / (len(right) - ones + 2))
        fitted = np.array([1.0, 0.0])
        inputs = np.stack([logits, np.ones_like(logits)], 1)
        for _ in range(25):
            p = sigmoid(inputs @ fitted)
            bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
            fitted -= np.linalg.solve(bend, inputs.T @ (p - goal) + 1e-3 * (fitted - [1, 0]))
        if np.isfinite(fitted).all() and fitted[0] > 0:
            self.slope, self.shift = fitted.tolist()


def train_ngrams(
    docs: DataFrame, labels: DataFrame, most_rows: int = 3000, most_chars: int = 4000, epochs: int = 8
) -> NgramModel | None:
    """A model learnt from at most ``most_rows`` labelled documents, a slice of at most ``most_chars`` of each.

    Rows with a null teach nothing; without any others there is no model.
    """
    rows = labelled_texts(docs, labels, most_rows, most_chars)
    if rows.empty:
        return None
    model = NgramModel()
    model.fit(rows["text"], rows["label"].to_numpy(np.float64), epochs)
    return model


def measured(model: NgramModel | None, text: Column) -> Column:
    """struct of the counts (longs) and ``probability`` of label 1 for a whole text.

    A null text has no word and counts as empty; without a model the probability is 0.5.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.arrow_udf(f"struct<{','.join(f'{x}:long' for x in names)},probability:double>")
    def measure(texts: pa.Array) -> pa.Array:
        found = {x: [np.zeros(0, np.int64)] for x in names} | {"probability": [np.zeros(0)]}
        for _, data, at in passes(texts):
            words = Words(data, at)
            for k, v in counts(data, at, words).items():
                found[k].append(v)
            even = np.full(len(at) - 1, 0.5)
            found["probability"].append(even if model is None else model.score(model.codes(data, at, words)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in found.values()], list(found))

    return measure(text)


def apply_rules(
    docs: DataFrame,
    model: NgramModel | None,
    least_words: int = 20,
    most_repeated: int = 30,
    least_probability: float = 0.3,
) -> DataFrame:
    """The documents with their counts, ``probability``, ``base_failed`` and ``kept``; every row stays.

    ``base_failed``: too few words, or more than ``most_repeated`` percent of them in
    repeated windows. ``kept``: not failed, and
    likely enough to be of good quality.
    """
    kept = docs.withColumn("_measured", measured(model, F.col("text")))
    names = kept.schema["_measured"].dataType.names
    kept = kept.withColumns({x: F.col("_measured")[x] for x in names}).drop("_measured")
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")
    )
    return kept.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= least_probability)
    )
