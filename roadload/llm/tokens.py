"""Token ids of whole texts, by looking up each distinct piece of text between token boundaries only once.

Byte-pair tokenizers first split a text by a pattern and then merge within each piece. The splits are found here for a
whole Arrow batch at once, and each distinct piece goes through the given encoder a single time per worker. Texts with
characters beyond ASCII and the Latin-1 letters, or with a special token's string, go to the tokenizer whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from roadload.llm.text import passes, span_hashes

#: Bytes that a worker spends on the pieces that it remembers; beyond this it starts afresh, which changes no result.
MOST_BYTES = 16 << 20

_LETTER, _DIGIT, _OTHER, _BLANK = 1, 2, 3, 0
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[[9, 10, 13, 32]] = _BLANK
_KINDS[48:58] = _DIGIT
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
#: Bytes outside plain texts, which hold tab, newline, return, printable ASCII and the letters from U+00C0 to U+00FF.
#: Each of those letters is the byte C3 and one more; 97 and B7 there are the signs for times and divided by.
_STRANGE = np.zeros(256, bool)
_STRANGE[[*range(9), 11, 12, *range(14, 32), 0x7F, 0x97, 0xB7, 0xC0, 0xC1, 0xC2, *range(0xC4, 256)]] = True
_SHORT_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def _shortened(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, any_case: bool) -> dict[int, int]:
    """Apostrophes that open an ending such as 's or 're, with that ending's end."""
    found = {}
    for s, e in zip(starts.tolist(), ends.tolist(), strict=True):
        after = bytes(data[s + 1 : min(s + 3, e)]).decode("latin-1")
        after = after.lower() if any_case else after
        if size := next((len(x) for x in _SHORT_ENDINGS if after.startswith(x)), 0):
            found[s] = s + 1 + size
    return found


def _runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of one kind of character within a text: kinds, starts, ends, and whether a run opens a text."""
    kinds = _KINDS[data]
    change = np.ones(len(data), bool)
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:])
    opens = np.zeros(len(data), bool)
    opens[at[:-1][at[:-1] < at[1:]]] = True
    starts = np.flatnonzero(change | opens)
    return kinds[starts], starts, np.append(starts[1:], len(data)), opens[starts]


def _split_endings(data, at, starts, ends, quoted, any_case):
    """Cut the spans so that an ending after an apostrophe is a piece of its own; ``quoted``: spans that may open one."""
    texts_end = at[np.searchsorted(at, starts[quoted], "right")]
    found = _shortened(data, starts[quoted], texts_end, any_case)
    if not found:
        return starts, ends
    cut = np.fromiter(found.values(), np.int64, len(found))
    opening = np.fromiter(found, np.int64, len(found))
    i = np.searchsorted(starts, opening)
    ends = ends.copy()
    rest_ends = ends[i + 1]  # the letters after the apostrophe
    starts = starts.copy()
    ends[i] = cut
    starts[i + 1] = cut
    keep = np.ones(len(starts), bool)
    keep[i + 1] = cut < rest_ends
    return starts[keep], ends[keep]


def spaced_pieces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces that cover the text, each run of letters, digits or other signs with the one space before it."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds, starts, ends, opens = _runs(data, at)
    blank = kinds == _BLANK
    last = np.append(opens[1:], True)  # the run ends its text
    ends_in_space = blank & ~last & (data[ends - 1] == 32)
    joined = np.append(False, ends_in_space[:-1])  # runs that take the space before them
    own = starts - joined
    splits = blank & ~last & (ends - starts > 1)  # blanks before the last one are a piece
    keep = ~ends_in_space | splits
    quoted_runs = (kinds == _OTHER) & ~joined & (ends - starts == 1) & (data[starts] == 39) & ~last
    edge = np.concatenate([own[keep], (ends - 1)[splits & ~ends_in_space]])
    edge.sort()
    starts, ends = edge, np.append(edge[1:], len(data))
    quoted = np.searchsorted(starts, own[quoted_runs])
    return _split_endings(data, at, starts, ends, quoted, any_case=False) if len(quoted) else (starts, ends)


def bare_pieces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters, single digits and runs of other signs; blanks belong to no piece."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds, starts, ends, opens = _runs(data, at)
    last = np.append(opens[1:], True)
    quoted = starts[(kinds == _OTHER) & (ends - starts == 1) & (data[starts] == 39) & ~last]
    digits = kinds == _DIGIT
    if (long := digits & (ends - starts > 1)).any():
        each = np.flatnonzero(_KINDS[data] == _DIGIT)
        keep = (kinds != _BLANK) & ~digits
        starts, ends = np.concatenate([starts[keep], each]), np.concatenate([ends[keep], each + 1])
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
    else:
        keep = kinds != _BLANK
        starts, ends = starts[keep], ends[keep]
    del long
    at_quote = np.searchsorted(starts, quoted)
    near = at_quote < len(starts) - 1
    near[near] = starts[at_quote[near] + 1] == ends[at_quote[near]]  # something follows without a blank
    at_quote = at_quote[near]
    return _split_endings(data, at, starts, ends, at_quote, any_case=True) if len(at_quote) else (starts, ends)


class PieceMemo:
    """Ids by piece of text.

    ``pieces`` splits texts, ``encode`` gives the ids of many pieces (all ids, and how many each piece has), and
    ``encode_whole`` those of a text that cannot be split here: one with a byte of ``strange`` (a flag for each byte) or
    a special token. ``special``: special tokens; ``n_ids``: ids there are.
    """

    def __init__(
        self,
        pieces: Callable,
        encode: Callable,
        encode_whole: Callable,
        special: dict[str, int],
        n_ids: int,
        strange: np.ndarray = _STRANGE,
    ):
        self.pieces, self.encode, self.encode_whole, self.strange = pieces, encode, encode_whole, strange
        self.special = [x.encode() for x in special]
        self.n_ids = n_ids
        self.forget()

    def forget(self) -> None:
        self.keys, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Remember the pieces with these ascending keys."""
        whole = data.tobytes()
        ids, size = self.encode([whole[s:e].decode() for s, e in zip(starts.tolist(), ends.tolist(), strict=True)])
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[self.used : self.used + len(ids)] = ids
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.at = np.insert(self.at, place, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.used += len(ids)

    def _look_up(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = self.pieces(data, at)
        codes, keys = pd.factorize(span_hashes(data, starts, ends))
        order = np.argsort(keys)  # numpy finds ascending keys much faster
        keys, rank = keys[order], np.empty_like(order)
        rank[order] = np.arange(len(order))
        codes = rank[codes]
        if 24 * len(self.keys) + 4 * self.used > MOST_BYTES:
            self.forget()
        place = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = self.keys[place] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            example = np.zeros(len(keys), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            self._learn(data, keys[new], starts[example[new]], ends[example[new]])
            place = np.searchsorted(self.keys, keys)
        place = place[codes]
        size = self.size[place]
        total = np.append(0, np.cumsum(size))
        ids = self.flat[np.repeat(self.at[place] - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, at)]

    def ids(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For slices of the texts: (first row, all ids, offsets of the texts in them)."""
        for row, data, at in passes(texts):
            strange = np.append(0, np.cumsum(self.strange[data]))
            whole = strange[at[1:]] > strange[at[:-1]]
            text = data.tobytes()
            for x in self.special:
                found = text.find(x)
                while found >= 0:
                    whole[np.searchsorted(at, found, "right") - 1] = True
                    found = text.find(x, found + 1)
            i = 0
            while i < len(whole):
                if whole[i]:
                    ids = np.asarray(self.encode_whole(text[at[i] : at[i + 1]].decode()), np.uint32)
                    yield row + i, ids, np.array([0, len(ids)])
                    i += 1
                    continue
                end = i + int(np.argmax(np.append(whole[i:], True)))
                yield row + i, *self._look_up(data[at[i] : at[end]], at[i : end + 1] - at[i])
                i = end


@lru_cache(maxsize=2)
def tokenizer_memo(path: str, spaced: bool) -> PieceMemo:
    """A memo over the tokenizer file at ``path``. ``spaced``: its pieces keep the space before them."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))

    special = {x.content: i for i, x in tokenizer.get_added_tokens_decoder().items()}
    n_ids = 1 + max(tokenizer.get_vocab(with_added_tokens=True).values(), default=0)

    def whole(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return PieceMemo(spaced_pieces if spaced else bare_pieces, encode, whole, special, n_ids)
