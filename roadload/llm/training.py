"""Bounded, repeatable samples of labelled documents, and the optimizer that small numpy models share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadload.llm.text import text_bytes


def _sampled(rows: DataFrame, n: int, most_rows: int) -> DataFrame:
    """The ``most_rows`` rows with the lowest hashes of doc_id, out of about ``n``: a rerun takes the same ones.

    Only about twice as many rows as wanted are ever sorted.
    """
    order = F.xxhash64("doc_id", F.lit("sample"))
    if n > 2 * most_rows:
        rows = rows.filter(order < -(1 << 63) + (most_rows << 65) // n)
    return rows.orderBy(order, *rows.columns).limit(most_rows)


def _slice(most_chars: int) -> Column:
    """``text``, or of a longer one the slice of so many characters that lies where the hash of doc_id says."""
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.char_length("text") - most_chars + 1, F.lit(1))).cast("int")
    return F.substring("text", start, F.lit(most_chars)).alias("text")


def labelled_texts(docs: DataFrame, labels: DataFrame, most_rows: int, most_chars: int) -> pd.DataFrame:
    """``label`` and ``text`` of at most ``most_rows`` documents; of a text, a slice of at most ``most_chars``.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, label). Only the chosen labels, a bounded number, are broadcast; no
    text is shuffled. Nulls are left out.
    """
    labels = labels.select("doc_id", "label").dropna()
    chosen = _sampled(labels, labels.count(), most_rows)
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
    return _collected(rows.select("doc_id", "label", _slice(most_chars)).limit(most_rows))


def self_labelled_texts(docs: DataFrame, label: str, most_rows: int, most_chars: int) -> pd.DataFrame:
    """As ``labelled_texts``, with labels from a column of ``docs``: each row's text has that row's label."""
    rows = docs.select("doc_id", F.col(label).alias("label"), _slice(most_chars)).dropna()
    return _collected(_sampled(rows, docs.select(label).dropna().count(), most_rows))


def _collected(rows: DataFrame) -> pd.DataFrame:
    return rows.toPandas().sort_values(["doc_id", "text", "label"]).reset_index(drop=True)


class Adam:
    """Adam's steps for a dictionary of arrays, in place."""

    def __init__(self, values: dict[str, np.ndarray], rate: float) -> None:
        self.values, self.rate, self.steps = values, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in values.items()}
        self.square = {k: np.zeros_like(v) for k, v in values.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, slope in slopes.items():
            self.mean[k] += 0.1 * (slope - self.mean[k])
            self.square[k] += 0.001 * (slope * slope - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.999**self.steps)
            self.values[k] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(self.values[k].dtype)


def batches(rows: int, size: int, steps: int, seed: int) -> Iterator[np.ndarray]:
    """Row numbers for so many training steps: all rows in a random order, then again in another."""
    draw, order = np.random.default_rng(seed), np.zeros(0, np.int64)
    for _ in range(steps):
        if not len(order):
            order = draw.permutation(rows)
        yield order[:size]
        order = order[size:]


def windows(data: np.ndarray, at: np.ndarray, length: int, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts laid out in windows of ``length`` bytes, and each text's first window (n + 1 numbers).

    Every text starts a window and has at least ``gap`` zero bytes after it, so nothing reaches into the next text.
    """
    count = (at[1:] - at[:-1] + gap + length - 1) // length
    first = np.append(0, np.cumsum(count))
    laid = np.zeros(first[-1] * length, np.uint8)
    for s, e, to in zip(at[:-1].tolist(), at[1:].tolist(), (first[:-1] * length).tolist(), strict=True):
        laid[to : to + e - s] = data[s:e]
    return laid, first


def frame_bytes(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """``text_bytes`` of a pandas column."""
    return text_bytes(pa.array(texts, pa.string()))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
