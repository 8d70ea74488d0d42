"""Language-model scores from a subword lattice.

The vocabulary of an existing tokenizer gives the pieces. A text's probability is the sum over all ways to cut its words
into pieces of the product of the pieces' probabilities, found by the forward recursion in log space. Words never share a
piece, so each distinct word of the corpus goes through the lattice once, and a text's logarithm is the sum over its
words and its end. Pieces' probabilities start from the vocabulary's own scores and are moved by how often the
tokenizer uses each piece in the training texts.

Corpus counts are exact for all words. The most frequent ones, a bounded number, go to every task; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import exp, log, log1p

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadload.llm.text import SPACE, edges, passes, span_hashes, stored

START = "▁"  # opens each word in the vocabulary
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LN10 = log(10)
#: The logarithm of a probability of zero, as a number that can be subtracted from itself.
_NEVER = -1e300
#: Bytes of text whose words are counted together.
_COUNTED = 8 << 20


@cache
def vocabulary(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def prior(path: str) -> np.ndarray:
    """Probabilities of all pieces from the vocabulary's scores alone: by Zipf's law, inverse to the order of scores.

    Control pieces have none, but for the end of a text.
    """
    pieces = vocabulary(path)
    n = pieces.get_piece_size()
    order = np.argsort(np.argsort([-pieces.get_score(i) for i in range(n)], kind="stable"))
    share = 1 / (order + 10.0)
    share[[i for i in range(n) if (pieces.is_control(i) or pieces.is_unknown(i)) and i != pieces.eos_id()]] = 0
    return share / share.sum()


class Lattice:
    """Sums over all segmentations of a word, given each piece's probability."""

    def __init__(self, path: str, share: np.ndarray) -> None:
        pieces = vocabulary(path)
        self.automaton = ahocorasick.Automaton()
        self.bytes = [0.0] * 256
        for i in np.flatnonzero(share > 0).tolist():
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = log(share[i])
            elif not pieces.is_control(i) and START not in piece[1:]:
                self.automaton.add_word(piece, (len(piece), log(share[i])))
        self.automaton.make_automaton()
        self.single = frozenset(x for x in self.automaton if len(x) == 1)
        self.end = log(share[pieces.eos_id()])

    def word(self, word: str) -> float:
        """The natural logarithm of the word's probability. Characters without a piece are spelled in bytes."""
        text = START + word
        steps = self.automaton.iter(text)
        if not self.single.issuperset(text):
            spelled = [(i, (1, sum(self.bytes[b] for b in x.encode()))) for i, x in enumerate(text) if x not in self.single]
            steps = sorted([*steps, *spelled])
        forward = [0.0] + [_NEVER] * len(text)
        for last, (size, weight) in steps:
            a, b = forward[last + 1 - size] + weight, forward[last + 1]
            forward[last + 1] = a + log1p(exp(b - a)) if a > b else b + log1p(exp(a - b))
        return forward[-1]


def _lowered(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = _LOWER[data]
    starts, ends = edges(~SPACE[data], at)
    return data, starts, ends, span_hashes(data, starts, ends)


def count_words(docs: DataFrame, learn: str) -> DataFrame:
    """(word, seen, learnt): how often each word occurs in all texts, and in those where the column ``learn`` holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learnt = batch.column("learn").fill_null(False).to_numpy(zero_copy_only=False)
            for row, data, at in passes(batch.column("text"), _COUNTED):
                data, starts, ends, hashes = _lowered(data, at)
                codes, keys = pd.factorize(hashes)
                example = np.zeros(len(keys), np.int64)
                example[codes] = np.arange(len(codes))
                owner = np.repeat(learnt[row : row + len(at) - 1], np.diff(np.searchsorted(starts, at)))
                whole = data.tobytes()
                spans = zip(starts[example].tolist(), ends[example].tolist(), strict=True)
                words = pa.array([whole[s:e] for s, e in spans], pa.binary()).cast(pa.string())
                seen = np.bincount(codes, minlength=len(keys)).astype(np.int64)
                known = np.bincount(codes, owner, len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([words, pa.array(seen), pa.array(known)], ["word", "seen", "learnt"])

    rows = docs.select("text", F.col(learn).alias("learn")).mapInArrow(count, "word string, seen long, learnt long")
    return rows.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("learnt").alias("learnt"))


def piece_probabilities(words: DataFrame, path: str, ends: int, prior_weight: float = 32_000) -> np.ndarray:
    """Each piece's probability: its uses in the learnt words, plus ``prior_weight`` times its prior.

    ``ends``: learnt texts, each with one end. What comes to the driver is one number for each piece.
    """

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, used = vocabulary(path), None
        for batch in batches:
            ids = pieces.encode(batch.column("word").to_pylist(), num_threads=1)
            times = np.repeat(batch.column("learnt").to_numpy(), [len(x) for x in ids]).astype(np.float64)
            found = np.bincount(np.concatenate([np.array(x, np.int64) for x in ids]), times, pieces.get_piece_size())
            used = found if used is None else used + found
        if used is not None:
            some = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(used[some])], ["piece", "used"])

    rows = words.filter("learnt > 0").select("word", "learnt").mapInArrow(use, "piece long, used double")
    share = prior(path)
    total = share * prior_weight
    for piece, used in rows.groupBy("piece").agg(F.sum("used")).collect():
        total[piece] += used * (share[piece] > 0)
    total[vocabulary(path).eos_id()] += ends
    return total / total.sum()


def weighed_words(words: DataFrame, path: str, share: np.ndarray) -> DataFrame:
    """(key, learnt, weight): each word's hash, its learnt count and the logarithm of its probability."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(path, share)
        for batch in batches:
            weights = pa.array([lattice.word(x) for x in batch.column("word").to_pylist()], pa.float64())
            keys = [np.zeros(0, np.uint64)]
            for _, data, at in passes(batch.column("word")):
                keys.append(span_hashes(data, at[:-1], at[1:]))
            keys = pa.array(np.concatenate(keys).view(np.int64))
            yield pa.RecordBatch.from_arrays([keys, batch.column("learnt"), weights], ["key", "learnt", "weight"])

    return words.select("word", "learnt").mapInArrow(weigh, "key long, learnt long, weight double")


def _common_from(words: DataFrame, most: int) -> int:
    """The lowest power of two that at most ``most`` words reach in number of occurrences."""
    powers = words.groupBy(F.floor(F.log2("seen")).cast("int").alias("power")).count().orderBy(F.desc("power"))
    total, lowest = 0, None
    for power, n in powers.collect():  # at most 64 rows
        total += n
        if total > most:
            break
        lowest = power
    return 1 << 62 if lowest is None else 1 << lowest


def score_texts(docs: DataFrame, learn: str, path: str, common_words: int = 200_000) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every text; logarithms to base 10.

    Tokens are a text's words, with A to Z in lower case, and one end. Rows where the boolean column ``learn`` holds are
    learnt from. ``n_known``: tokens that occur there; ``train_tokens``: all tokens there; ``base_score``: the text under
    single-token counts with one added to each; ``score``: under the lattice with the vocabulary file ``path``. A null
    text counts as empty, a null in ``learn`` as false; equal rows are scored one by one.
    """
    words = stored(count_words(docs, learn))
    total = words.agg(F.sum("learnt"), F.count(F.when(F.col("learnt") > 0, 1))).first()
    ends = docs.filter(F.col(learn)).count()
    n, distinct = (total[0] or 0) + ends, total[1] + (ends > 0)
    share = piece_probabilities(words, path, ends)
    limit = _common_from(words, common_words)
    common = weighed_words(words.filter(F.col("seen") >= limit), path, share).toPandas().sort_values("key")
    keys, learnt, weights = (common[x].to_numpy() for x in ("key", "learnt", "weight"))
    rare = weighed_words(words.filter(F.col("seen") < limit), path, share)
    floor = np.log10(n + distinct + 1)
    end_base, end_score = np.log10(ends + 1) - floor, log(share[vocabulary(path).eos_id()]) / _LN10
    tables = docs.sparkSession.sparkContext.broadcast((keys, learnt, weights))  # at most common_words rows

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, learnt, weights = tables.value
        values = np.stack([learnt > 0, np.log10(learnt + 1.0), weights, np.ones(len(keys))], 1)
        values = np.concatenate([values, np.zeros((1, 4))])  # the last row: not among them
        for batch in batches:
            for row, data, at in passes(batch.column("text")):
                _, starts, _, hashes = _lowered(data, at)
                codes, found = pd.factorize(hashes.view(np.int64))
                place = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))
                place[keys[place] != found if len(keys) else slice(None)] = len(keys)
                place, first = place[codes], np.searchsorted(starts, at)
                sums = np.concatenate([np.zeros((1, 4)), np.cumsum(values[place], 0)])
                sums = sums[first[1:]] - sums[first[:-1]]
                others = np.flatnonzero(place == len(keys))
                rest = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(others, first).astype(np.int32)), pa.array(found[codes[others]])
                )
                size = np.diff(first)
                ids = batch.column("doc_id").slice(row, len(size))
                columns = [ids, pa.array(size), pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1]), pa.array(sums[:, 2]), rest]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "known", "base", "lattice", "rest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, known long, base double, lattice double, rest array<long>"
    parts = docs.select("doc_id", "text").mapInArrow(add_up, schema)
    parts = stored(parts.withColumn("row", F.monotonically_increasing_id()))
    joined = parts.select("row", F.explode("rest").alias("key")).join(rare, "key")
    more = joined.groupBy("row").agg(
        F.count(F.when(F.col("learnt") > 0, 1)).alias("more_known"),
        F.sum(F.log10(F.col("learnt") + 1)).alias("more_base"),
        F.sum("weight").alias("more_lattice"),
    )

    def plus(a: str, b: str) -> Column:
        return F.col(a) + F.coalesce(b, F.lit(0))

    return parts.join(more, "row", "left").select(
        "doc_id",
        (F.col("n_words") + 1).alias("n_tokens"),
        (plus("known", "more_known") + int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (plus("base", "more_base") - F.col("n_words") * float(floor) + float(end_base)).alias("base_score"),
        (plus("lattice", "more_lattice") / _LN10 + end_score).alias("score"),
    )
