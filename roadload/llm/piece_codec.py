"""Exact SentencePiece encoding and decoding by a table of marked words.

A SentencePiece model turns blanks into marks that belong to the word after them, and puts one mark before the text.
Where no piece has a mark behind another character, no piece reaches from one marked word into the next, and each word
is segmented alone. So each distinct marked word of a batch is segmented once, and its ids are put at all its places.
A worker keeps the table, within a fixed number of bytes, for the batches that follow.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadload.llm.tokens import PieceMemo

MARK = "▁"
#: Models that change these characters or these blanks are not taken.
_KEPT = "  ﬁ  Å "


def marked_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the marked words: blanks with the characters up to the next blank. Texts open with a blank."""
    blank = data == 32
    opens = blank.copy()
    opens[1:] &= ~blank[:-1]
    opens[at[:-1][at[:-1] < at[1:]]] = True
    starts = np.flatnonzero(opens)
    return starts, np.append(starts[1:], len(data))[: len(starts)]


@lru_cache(maxsize=2)
def _model(path: str) -> tuple[PieceMemo, list[bytes], list[int]]:
    """The table of marked words, the bytes that each id stands for, and which ids start with a mark."""
    model = SentencePieceProcessor(model_file=path)
    if model.decode(model.encode(_KEPT)) != _KEPT:
        raise ValueError(f"{path} normalizes texts; only models that keep every character can be used")
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    mark = [model.piece_to_id(MARK)]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # the model itself puts the first mark before a text, but none before an empty one
        found = [ids or mark for ids in model.encode([word[1:] for word in words], num_threads=1)]
        return np.concatenate([np.array(x, np.uint32) for x in found]), np.array([len(x) for x in found])

    crossing = any(MARK in x.lstrip(MARK) for x in pieces)
    table = PieceMemo(marked_words, encode, lambda text: model.encode(text[1:]), {}, len(pieces), np.full(256, crossing))

    def meaning(i: int) -> bytes:
        if model.is_control(i):
            return b""
        if model.is_byte(i):
            return bytes([int(pieces[i][3:5], 16)])
        return (" ⁇ " if model.is_unknown(i) else pieces[i].replace(MARK, " ")).encode()

    return table, [meaning(i) for i in range(len(pieces))], [int(x.startswith(MARK)) for x in pieces]


def encoded(text: Column, path: str) -> Column:
    """The ids (array of int) of a whole text by the model file ``path``, without begin and end ids.

    An empty text and a null have no ids. A mark that a text itself contains counts as a blank, as in the model.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found, sizes = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for _, ids, at in _model(path)[0].ids(texts):
            found.append(ids)
            sizes.append(np.diff(at))
        ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))

    marked = F.concat(F.lit(" "), F.replace(text, F.lit(MARK), F.lit(" ")))
    return encode(F.when(F.length(text) > 0, marked).otherwise(""))


def decoded(ids: Column, path: str) -> Column:
    """The text that ids stand for, without the blank that the model put before it. A null counts as no ids."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        _, meaning, marked = _model(path)
        texts = []
        for x in ids:
            own = x.values.to_numpy().tolist() if x.is_valid else []
            first = next((i for i in own if meaning[i]), None)
            whole = b"".join(map(meaning.__getitem__, own))
            texts.append(whole[0 if first is None else marked[first] :].decode("utf-8", "replace"))
        return pa.array(texts, pa.string())

    return decode(ids)
