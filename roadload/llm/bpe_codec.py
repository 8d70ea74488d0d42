"""Exact byte-pair encoding in linear time by backtracking, and decoding from an offset table.

Byte-pair merging leaves a sequence of tokens in which no two neighbours would have merged differently. So a piece can
be encoded from left to right: take the longest token that an Aho-Corasick pass found at a place; where it cannot stand
beside the token before it, try the next shorter one; where none is left, step back. Which two tokens can stand side by
side follows from the merge rules and is kept in a table.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadload.llm.tokens import PieceMemo, spaced_pieces

_NEVER = 1 << 40


def byte_signs() -> str:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is printable, else U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(x if x in shown else next(spare)) for x in range(256))


class BacktrackingEncoder:
    """``vocabulary``: id by token, in byte signs; ``merges``: pairs of tokens, the first to be merged first."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self.vocabulary = vocabulary
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in reversed(merges)}
        self.automaton = ahocorasick.Automaton()
        for token in vocabulary:
            if len(token) == 1 or token in self.halves:  # a token that no merge makes is never in a result
                self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str | None] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The token's parts at its left (0) or right (1) edge while it is merged, each with the rank that ends it."""
        parts, ends = [token], [_NEVER]
        while len(parts[-1]) > 1:
            halves = self.halves[parts[-1]]
            parts.append(halves[side])
            ends.append(self.rank[halves])
        return list(zip(parts, ends, strict=True))[::-1]

    def _stand(self, a: str, b: str) -> bool:
        """Whether merging leaves a and b side by side: at no time do the parts that touch merge with each other."""
        left, right = self._edge(a, 1), self._edge(b, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            rank = self.rank.get((x, y), _NEVER)
            if rank < x_ends and rank <= y_ends and rank != _NEVER:  # of equal pairs the left one merges first
                return False
            if x_ends == y_ends == _NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _next_shorter(self, token: str) -> str | None:
        if token not in self.shorter:
            starts = (token[:n] for n in range(len(token) - 1, 0, -1))
            self.shorter[token] = next((x for x in starts if len(x) == 1 or x in self.halves), None)
        return self.shorter[token]

    def tokens(self, piece: str) -> list[str]:
        """The tokens of one piece, in byte signs."""
        longest: list[str | None] = [None] * len(piece)
        for last, token in self.automaton.iter(piece):
            longest[last + 1 - len(token)] = token  # later ends are longer
        found: list[str] = []
        closed: set[int] = set()  # places from which the rest cannot be encoded
        at, token = 0, longest[0] if piece else None
        while at < len(piece):
            end = at + len(token)
            if end not in closed:
                if not found:
                    fits = True
                elif (fits := self.compatible.get(pair := (found[-1], token))) is None:
                    fits = self.compatible[pair] = self._stand(*pair)
                if fits:
                    found.append(token)
                    at = end
                    token = longest[at] if at < len(piece) else None
                    continue
            if (shorter := self._next_shorter(token)) is None:
                closed.add(at)
                token = found.pop()
                at -= len(token)
            else:
                token = shorter
        return found


@lru_cache(maxsize=2)
def codec(path: str) -> tuple[PieceMemo, np.ndarray, np.ndarray]:
    """A memo of encoded pieces for the byte-level tokenizer file at ``path``; its tokens' bytes and their offsets."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    tokenizer, signs = Tokenizer.from_file(path), byte_signs()
    merges = [tuple(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
    encoder = BacktrackingEncoder(model["vocab"], merges)
    special = {x.content: i for i, x in tokenizer.get_added_tokens_decoder().items()}
    cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
    show = {i: sign for i, sign in enumerate(signs)}

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [[*map(model["vocab"].__getitem__, encoder.tokens(x))] for x in pieces]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def encode_plain(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return encode([x.encode().decode("latin-1").translate(show) for x in pieces])

    def encode_whole(text: str) -> np.ndarray:
        found = [np.zeros(0, np.uint32)]
        for part in cut.split(text) if cut else [text]:
            if part in special:
                found.append(np.array([special[part]], np.uint32))
            elif part:
                found.append(encode([x for x, _ in tokenizer.pre_tokenizer.pre_tokenize_str(part)])[0])
        return np.concatenate(found)

    value = {sign: i for i, sign in enumerate(signs)}
    tokens = [b""] * (1 + max(*model["vocab"].values(), *special.values()))
    for token, i in model["vocab"].items():
        tokens[i] = bytes(value[x] for x in token)
    for token, i in special.items():
        tokens[i] = token.encode()
    offsets = np.append(0, np.cumsum([len(x) for x in tokens]))
    memo = PieceMemo(spaced_pieces, encode_plain, encode_whole, special, len(tokens))
    return memo, np.frombuffer(b"".join(tokens), np.uint8), offsets


def encoded(text: Column, path: str) -> Column:
    """The ids (array of int) of a whole text under the tokenizer file at ``path``. A null counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for _, found, at in codec(path)[0].ids(texts):
            ids.append(found)
            sizes.append(np.diff(at))
        offsets = np.append(0, np.cumsum(np.concatenate(sizes))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).view(np.int32)))

    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """The text of an array of ids; bytes that are not UTF-8 become replacement characters. A null gives an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        _, tokens, offsets = codec(path)
        values, out = rows.values.to_numpy(zero_copy_only=False), []
        for start, end in zip(rows.offsets[:-1].to_pylist(), rows.offsets[1:].to_pylist(), strict=True):
            found = values[start:end]
            size = offsets[found + 1] - offsets[found]
            ends = np.cumsum(size)
            places = np.repeat(offsets[found] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
            out.append(tokens[places].tobytes().decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return decode(ids)


def ids_digest(ids: Column) -> Column:
    """SHA-256, in hexadecimal digits, of ids as little-endian unsigned 32-bit numbers."""

    @F.arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        values, at = rows.values.to_numpy(zero_copy_only=False).astype("<u4"), rows.offsets.to_numpy()
        spans = zip(at[:-1].tolist(), at[1:].tolist(), strict=True)
        return pa.array([sha256(values[s:e]).hexdigest() for s, e in spans], pa.string())

    return digest(ids)
