"""Language identification by a small convolutional network over bytes.

Filters of two, three and four bytes slide over windows of 256 bytes; each filter's highest answer in a window goes
through a softmax layer. Every window of a text is judged, and the text's probabilities are the mean over its windows.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadload.llm.text import passes
from roadload.llm.training import Adam, batches, frame_bytes, self_labelled_texts, windows

#: Bytes in a window (a power of two), widths of the filters, and filters of each width.
LENGTH, WIDTHS, FILTERS = 256, (2, 3, 4), 8
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class ByteNetwork:
    """``taps``: each filter's weight of every byte at each of four places (zero beyond its width)."""

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        draw, n = np.random.default_rng(seed), FILTERS * len(WIDTHS)
        self.languages = languages
        self.open = np.repeat(np.arange(max(WIDTHS))[:, None] < np.array(WIDTHS), FILTERS, axis=1).astype(np.float32)
        self.values = {
            "taps": draw.normal(0, 0.3, (max(WIDTHS), 256, n)).astype(np.float32) * self.open[:, None],
            "shift": np.zeros(n, np.float32),
            "out": draw.normal(0, 0.1, (n, len(languages))).astype(np.float32),
            "bias": np.zeros(len(languages), np.float32),
        }
        self.values["taps"][:, 0] = 0

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Answers to the first two and the last two bytes of a place, by the pair of bytes."""
        taps = self.values["taps"]
        return tuple((taps[i][:, None] + taps[i + 1][None]).reshape(1 << 16, -1) for i in (0, 2))

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        x = pooled @ self.values["out"] + self.values["bias"]
        x = np.exp(x - x.max(1, keepdims=True))
        return x / x.sum(1, keepdims=True)

    def judge(self, laid: np.ndarray) -> np.ndarray:
        """Probabilities of the languages for each window."""
        first, last = self.pairs
        after = np.append(laid, np.zeros(3, np.uint8)).astype(np.uint16)
        pair = after[:-1] << 8 | after[1:]
        best = []
        for i in range(0, len(laid), 32 * LENGTH):  # small enough for the processor's cache
            end = min(i + 32 * LENGTH, len(laid))
            answers = first.take(pair[i:end], axis=0, mode="clip")
            answers += last.take(pair[i + 2 : end + 2], axis=0, mode="clip")
            answers = answers.reshape(-1, LENGTH, answers.shape[1])
            while answers.shape[1] > 1:  # halves, as numpy's own maximum over a middle axis is slow
                half = answers.shape[1] // 2
                answers = np.maximum(answers[:, :half], answers[:, half:])
            best.append(answers[:, 0])
        return self._softmax(np.maximum(np.concatenate(best) + self.values["shift"], 0))

    def fit(self, laid: np.ndarray, labels: np.ndarray, steps: int, rate: float = 0.01) -> None:
        """Learn from windows with known languages (numbers into ``languages``)."""
        values = self.values
        adam = Adam(values, rate)
        grid = np.concatenate([laid.reshape(-1, LENGTH), np.zeros((len(labels), 3), np.uint8)], axis=1)
        filters = np.arange(values["shift"].size)
        for rows in batches(len(labels), 64, steps, seed=11):
            seen = grid[rows]
            answers = sum(values["taps"][k][seen[:, k : k + LENGTH]] for k in range(max(WIDTHS)))
            where = answers.argmax(1)
            pooled = np.maximum(np.take_along_axis(answers, where[:, None], 1)[:, 0] + values["shift"], 0)
            wrong = self._softmax(pooled)
            wrong[np.arange(len(rows)), labels[rows]] -= 1
            wrong /= len(rows)
            back = (wrong @ values["out"].T) * (pooled > 0)
            taps = np.zeros_like(values["taps"])
            for k in range(max(WIDTHS)):
                np.add.at(taps[k], (np.take_along_axis(seen, where + k, 1), filters), back)
            taps *= self.open[:, None]
            taps[:, 0] = 0
            adam.step({"taps": taps, "shift": back.sum(0), "out": pooled.T @ wrong, "bias": wrong.sum(0)})
        self.__dict__.pop("pairs", None)


def train_network(docs: DataFrame, most_rows: int = 3000, most_chars: int = 1000, steps: int = 600) -> ByteNetwork | None:
    """A network learnt from at most ``most_rows`` documents (doc_id, text, lang), a slice of each.

    Rows without text or lang teach nothing; without any others there is no network.
    """
    rows = self_labelled_texts(docs, "lang", most_rows, most_chars)
    if rows.empty:
        return None
    labels, languages = pd.factorize(rows["label"], sort=True)
    network = ByteNetwork(list(languages))
    data, at = frame_bytes(rows["text"])
    laid, first = windows(_LOWER[data], at, LENGTH, 3)
    network.fit(laid, np.repeat(labels, np.diff(first)), steps)
    return network


def language(network: ByteNetwork | None, text: Column) -> Column:
    """struct(lang_pred, score): the likeliest language and its probability.

    A text that is null, empty or without any letter, or judged without a network, is ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def judged(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, data, at in passes(texts):
            laid, first = windows(_LOWER[data], at, LENGTH, 3)
            mean = np.add.reduceat(network.judge(laid), first[:-1]) / np.diff(first)[:, None]
            names += [network.languages[i] for i in mean.argmax(1)]
            scores.append(np.minimum(mean.max(1), 1).astype(np.float64))
        scores = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    nothing = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return nothing if network is None else F.when(text.rlike(r"\p{L}"), judged(text)).otherwise(nothing)
