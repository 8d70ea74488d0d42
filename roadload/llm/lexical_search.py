"""Ranked lexical search: the best documents for each of many texts, by the words that they share.

The documents are read once for a block of search texts and keep only the terms that these contain. Tasks then take the
documents in batches. For each search text, bitmap operations mark which of its terms a document has, and documents with
the same mask form a group. A mask's terms bound the score of its group, so groups are scored from the highest bound
down, until no bound reaches the lowest of the best scores so far. Each task reports its best, and the best of those are
the result.

A term is a longest run of characters other than ASCII signs and blanks; only A to Z are lower-cased.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadload.llm.text import edges, passes, span_hashes, stored

_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NO_ID = -(1 << 63)


def terms(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term in the texts, and the number of its text."""
    starts, ends = edges(_TERM[data], at)
    return span_hashes(_LOWER[data], starts, ends), np.searchsorted(at, starts, "right") - 1


def _postings(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, times): a document's number of terms, and which of the ``wanted`` hashes it has how often."""
    schema = pa.schema({"doc_id": pa.int64(), "n": pa.int64(), "terms": pa.list_(pa.int32()), "times": pa.list_(pa.int32())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for row, data, at in passes(batch.column("text")):
                hashes, doc = terms(data, at)
                place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                known = wanted[place] == hashes
                found, times = np.unique(doc[known] * len(wanted) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(found, np.arange(len(at)) * len(wanted)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (found % len(wanted), times)]
                n = pa.array(np.bincount(doc, minlength=len(at) - 1))
                yield pa.RecordBatch.from_arrays([ids.slice(row, len(at) - 1), n, *lists], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


class _Batch:
    """Documents with the impact of each of their terms, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int, n_docs: int, all_terms: int):
        self.ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
        lists = batch.column("terms")
        self.at = np.asarray(lists.offsets).astype(np.int64)
        self.at -= self.at[0]
        self.terms, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(self.ids)), np.diff(self.at))
        damping = 25 + 75 * batch.column("n").to_numpy() * n_docs // max(1, all_terms)
        self.impacts = 1_000_000_000 * times // (1000 * times + 8 * damping[doc])
        order = np.argsort(self.terms, kind="stable")
        self.docs = doc[order]
        self.spans = np.searchsorted(self.terms[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, self.terms, self.impacts)

    def groups(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each document's group, and which of the ``chosen`` terms the groups have (a row of flags for each group)."""
        masks = np.zeros((-(-len(chosen) // 64), len(self.ids)), np.uint64)
        for i, term in enumerate(chosen.tolist()):
            masks[i // 64, self.docs[self.spans[term] : self.spans[term + 1]]] |= np.uint64(1 << i % 64)
        group = np.zeros(len(self.ids), np.int64)
        for part in masks:
            codes, different = pd.factorize(part)
            group = pd.factorize(group * len(different) + codes)[0]
        example = np.zeros(group.max(initial=-1) + 1, np.int64)
        example[group] = np.arange(len(group))
        bits = np.arange(len(chosen))
        return group, (masks[bits // 64][:, example] >> (bits % 64).astype(np.uint64)[:, None] & np.uint64(1)).T.astype(bool)

    def scores(self, docs: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Exact scores of documents; ``values`` has what each term is worth."""
        size = self.at[docs + 1] - self.at[docs]
        total = np.append(0, np.cumsum(size))
        place = np.repeat(self.at[docs] - total[:-1], size) + np.arange(total[-1])
        summed = np.append(0, np.cumsum(self.impacts[place] * values[self.terms[place]]))
        return summed[total[1:]] - summed[total[:-1]]


def improve(best: tuple[np.ndarray, np.ndarray], batch: _Batch, chosen: np.ndarray, worth: np.ndarray, most: int):
    """The ``most`` best (scores, ids) of those so far and the batch's, for a text with these terms and their worth."""
    group, has = batch.groups(chosen)
    bounds = has @ (worth * batch.highest[chosen])
    order = np.argsort(-bounds, kind="stable")
    bounds = bounds[order]
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    by_rank = np.argsort(rank[group], kind="stable")
    ends = np.cumsum(np.bincount(rank[group], minlength=len(order)))
    values = np.zeros(len(batch.highest), np.int64)
    values[chosen] = worth
    done, step = 0, most
    while done < len(order) and bounds[done] >= (best[0][most - 1] if len(best[0]) == most else 1):
        until = min(done + step, len(order))
        docs = by_rank[ends[done - 1] if done else 0 : ends[until - 1]]
        found = batch.scores(docs, values)
        scores, ids = np.append(best[0], found[found > 0]), np.append(best[1], batch.ids[docs[found > 0]])
        first = np.lexsort((ids, -scores))[:most]
        best, done, step = (scores[first], ids[first]), until, 2 * step
    return best


def _search_block(docs: DataFrame, texts: list[str], most: int) -> DataFrame:
    """(item, doc_id, score): the best documents of every task for each text, by its number in the list."""
    data = [np.frombuffer(x.encode(), np.uint8) for x in texts]
    found = [Counter(terms(x, np.array([0, len(x)]))[0].tolist()) for x in data]
    wanted = np.array(sorted(set().union(*found)), np.uint64)
    if not len(wanted):
        return docs.sparkSession.createDataFrame([], "item int, doc_id long, score long")
    rows = stored(_postings(docs, wanted))
    n_docs, all_terms = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row for each wanted term
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(wanted))])
    items = []
    for counts in found:
        chosen = np.searchsorted(wanted, np.array(list(counts), np.uint64))
        items.append((chosen, np.array(list(counts.values()), np.int64) * weights[chosen]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        for whole in batches:
            for start in range(0, len(whole), 4096):
                batch = _Batch(whole.slice(start, 4096), len(wanted), n_docs, all_terms)
                best = [improve(b, batch, *x, most) if len(x[0]) else b for b, x in zip(best, items, strict=True)]
        item = np.repeat(np.arange(len(best), dtype=np.int32), [len(x[0]) for x in best])
        scores, ids = (np.concatenate(x) for x in zip(*best, strict=True))
        ids = pa.array(ids, mask=ids == _NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(item), ids, pa.array(scores)], names=["item", "doc_id", "score"])

    return rows.mapInArrow(search, "item int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 10, block_bytes: int = 1 << 22) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best of all ``docs`` for each text of ``items``, best first.

    A score sums, over a text's terms with repeats, the term's rarity times how much of a document of its length the term
    makes up. Documents without a common term are not listed; equal scores rank by ascending doc_id, a null first. Every
    row of ``docs`` is a document of its own. Equal rows of ``items`` count once; different texts with one item_id are
    ranked apart. Null and empty texts match nothing. Search texts are taken in blocks of about ``block_bytes``, each of
    which reads the documents once.
    """
    items = items.select("item_id", "text").filter("text != ''").distinct()
    n_blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found = []
    for block in range(n_blocks):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame(
            [(i, x["item_id"]) for i, x in enumerate(chosen)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}"
        )
        rows = _search_block(docs, [x["text"] for x in chosen], most)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
        best = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
        found.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    whole = found[0]
    for rows in found[1:]:
        whole = whole.union(rows)
    return whole
