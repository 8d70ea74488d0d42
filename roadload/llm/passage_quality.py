"""Document quality by attention over passages, learnt from document labels alone.

A document is a bag of passages of 512 bytes. Each passage is encoded from its pairs of neighbouring characters and repeated words; gated
attention gives every passage a weight, and the weighted mean of the encodings is scored by a logistic unit. So one
label per document also teaches which passages decide it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadload.llm.text import SPACE, edges, passes, span_hashes
from roadload.llm.training import Adam, batches, frame_bytes, labelled_texts, sigmoid, windows

LENGTH, CODE, GATE = 512, 16, 8
#: Kinds of characters: small letters and signs by themselves; capitals, digits, blanks and bytes beyond ASCII together.
_KINDS = np.full(256, 63, np.uint16)
_KINDS[0] = 0
_KINDS[97:123] = np.arange(1, 27)
_KINDS[65:91], _KINDS[48:58], _KINDS[[9, 11, 12, 13, 32]], _KINDS[10] = 27, 28, 29, 30
_SIGNS = [i for i in range(33, 127) if not chr(i).isalnum()]
_KINDS[_SIGNS] = 31 + np.arange(len(_SIGNS))
_PAIRS = 64 * 64
#: Stands at the start of a word that is the same as the one before it.
_REPEAT = 1


def _pair_codes(laid: np.ndarray) -> np.ndarray:
    kinds = _KINDS[laid]
    codes = kinds * np.uint16(64)
    codes[:-1] += kinds[1:]
    starts, ends = edges((laid > 0) & ~SPACE[laid], np.zeros(0, np.int64))
    words = span_hashes(laid, starts, ends)
    again = np.flatnonzero((words[1:] == words[:-1]) & (laid[ends[:-1]] > 0))  # zero bytes lie between texts
    codes[starts[again + 1]] = _REPEAT
    return codes


class PassageAttention:
    def __init__(self, seed: int = 5) -> None:
        draw = np.random.default_rng(seed)
        shapes = {"code": (_PAIRS, CODE), "seen": (CODE, GATE), "gate": (CODE, GATE), "weigh": (GATE,), "out": (CODE,)}
        self.values = {k: draw.normal(0, 0.3, shape).astype(np.float32) for k, shape in shapes.items()}
        self.values |= {"shift": np.zeros(CODE, np.float32), "bias": np.zeros(1, np.float32)}

    def _attend(self, encoded: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Passages' two gates and weights, and the documents' weighted encodings. ``first``: first passages, n + 1."""
        seen, gate = np.tanh(encoded @ self.values["seen"]), sigmoid(encoded @ self.values["gate"])
        say, bags = (seen * gate) @ self.values["weigh"], np.diff(first)
        say = np.exp(say - np.repeat(np.maximum.reduceat(say, first[:-1]), bags))
        weight = say / np.repeat(np.add.reduceat(say, first[:-1]), bags)
        return seen, gate, weight, np.add.reduceat(weight[:, None] * encoded, first[:-1])

    def score(self, laid: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The documents' probabilities of label 1."""
        codes = _pair_codes(laid)
        sums = [
            self.values["code"].take(codes[i : i + 32 * LENGTH], axis=0, mode="clip").reshape(-1, LENGTH, CODE).sum(1)
            for i in range(0, len(codes), 32 * LENGTH)
        ]
        filled = np.maximum((laid.reshape(-1, LENGTH) > 0).sum(1), 1)[:, None]
        empty = (LENGTH - (codes.reshape(-1, LENGTH) > 0).sum(1))[:, None] * self.values["code"][0]
        encoded = np.tanh((np.concatenate(sums) - empty) * (8 / filled) + self.values["shift"])
        return sigmoid(self._attend(encoded, first)[3] @ self.values["out"] + self.values["bias"])

    def fit(self, laid: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int, rate: float = 0.01) -> None:
        values = self.values
        adam = Adam(values, rate)
        codes = _pair_codes(laid).reshape(-1, LENGTH)
        filled = np.maximum((laid.reshape(-1, LENGTH) > 0).sum(1), 1)
        for rows in batches(len(labels), 64, steps, seed=3):
            bags = first[rows + 1] - first[rows]
            at = np.append(0, np.cumsum(bags))
            own = np.repeat(first[rows] - at[:-1], bags) + np.arange(at[-1])
            cells = codes[own].astype(np.int64) + np.arange(len(own))[:, None] * _PAIRS
            pairs = np.bincount(cells.ravel(), minlength=len(own) * _PAIRS).reshape(-1, _PAIRS).astype(np.float32)
            pairs[:, 0] = 0
            pairs *= (8 / filled[own])[:, None].astype(np.float32)
            encoded = np.tanh(pairs @ values["code"] + values["shift"])
            seen, gate, weight, whole = self._attend(encoded, at)
            wrong = (sigmoid(whole @ values["out"] + values["bias"]) - labels[rows]) / len(rows)
            to_whole = np.repeat(wrong[:, None] * values["out"], bags, axis=0)
            to_weight = (to_whole * encoded).sum(1)
            mean = np.repeat(np.add.reduceat(to_weight * weight, at[:-1]), bags)
            to_say = (weight * (to_weight - mean))[:, None] * values["weigh"]
            to_seen, to_gate = to_say * gate * (1 - seen**2), to_say * seen * gate * (1 - gate)
            back = to_whole * weight[:, None] + to_seen @ values["seen"].T + to_gate @ values["gate"].T
            back *= 1 - encoded**2
            slopes = {"code": pairs.T @ back + 1e-5 * values["code"], "shift": back.sum(0)}
            slopes |= {"seen": encoded.T @ to_seen, "gate": encoded.T @ to_gate, "out": whole.T @ wrong}
            weigh = (seen * gate).T @ (weight * (to_weight - mean))
            adam.step(slopes | {"weigh": weigh, "bias": wrong.sum(keepdims=True)})


def train_attention(
    docs: DataFrame, labels: DataFrame, most_rows: int = 3000, most_chars: int = 5000, steps: int = 200
) -> PassageAttention | None:
    """A model learnt from at most ``most_rows`` labelled documents, a slice of at most ``most_chars`` of each.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, label) with label 0 or 1. Rows with a null teach nothing; without
    any others there is no model.
    """
    rows = labelled_texts(docs, labels, most_rows, most_chars)
    if rows.empty:
        return None
    model = PassageAttention()
    laid, first = windows(*frame_bytes(rows["text"]), LENGTH, 1)
    model.fit(laid, first, rows["label"].to_numpy(np.float32), steps)
    return model


def quality(model: PassageAttention | None, text: Column) -> Column:
    """The probability that a whole text would be labelled 1. A null text counts as empty; without a model it is 0.5."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        found = [model.score(*windows(data, at, LENGTH, 1)) for _, data, at in passes(texts)]
        return pa.array(np.concatenate(found).astype(np.float64) if found else np.zeros(0))

    return F.lit(0.5) if model is None else scored(text)
