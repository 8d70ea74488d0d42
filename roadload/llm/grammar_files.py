"""Tokenized corpora in files compressed by grammars (Re-Pair), readable from any document on.

A block of documents is one sequence of token ids. Its most frequent neighbouring pairs are replaced by new symbols,
again and again; the block stores the rules, the length of what each new symbol stands for, and the shortened sequence.
Rules never touch the end id, so every document starts at a symbol. Blocks are rows of Parquet files, which any
storage that Spark writes to can hold:

- ``part``, ``first_token``: the file part and how many ids of that part come before the block;
- ``doc_ids``, ``starts``: the documents in order, and the symbol each starts at (one more for the end);
- ``base``, ``rules``, ``lengths``: the first new symbol, its pairs (two unsigned 32-bit numbers each) and lengths;
- ``symbols``: the sequence, as unsigned numbers of ``width`` bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadload.llm.ordering import range_of, range_starts
from roadload.llm.tokens import tokenizer_memo

END = 0
BLOCK = (
    "part int, first_token long, n_tokens long, doc_ids array<long>, starts array<int>, base int, rules binary, "
    "lengths binary, width int, symbols binary"
)


def _slot(keys: np.ndarray) -> np.ndarray:
    """A 16-bit hash of pairs."""
    bits = 8 * keys.itemsize
    return (keys * keys.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits) | 1)) >> keys.dtype.type(bits - 16)


def shorten(ids: np.ndarray, base: int, least: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, rules): frequent pairs replaced by new symbols, until no pair occurs ``least`` times or more.

    Each round replaces many pairs, the most frequent first. A pair that must wait, as one with the same hash or with more
    occurrences goes first, has its turn in a later round. New symbols count up from ``base``. They have 16 bits where the
    ids themselves do; if these run out while frequent pairs still make up half of the sequence, all symbols get 32 bits.
    Pairs with the end id stay.
    """
    small = base < 1 << 16
    symbols, rules = ids.astype(np.uint16 if small else np.uint32), np.zeros((0, 2), np.uint32)
    while True:
        kind, bits = (np.uint32, 16) if small else (np.uint64, 32)
        shift, room = kind(bits), (1 << bits) - base - len(rules)
        keys = symbols[:-1].astype(kind) << shift | symbols[1:]
        ends = np.flatnonzero(symbols == END)
        keys[ends[ends < len(keys)]] = 0
        keys[ends[ends > 0] - 1] = 0
        ordered = np.sort(keys)
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else np.zeros(0, np.int64)
        times = np.diff(np.append(first, len(ordered)))
        often = np.flatnonzero((times >= least) & (ordered[first] > 0))
        if not len(often):
            return symbols, rules
        if room == 0:
            if not small or 2 * times[often].sum() < len(symbols):
                return symbols, rules
            small, symbols = False, symbols.astype(np.uint32)
            continue
        # a part of the room for each round, so that pairs of new symbols, and so long passages, get theirs
        often = often[np.argsort(-times[often], kind="stable")[: min(1 << 14, -(-room // 2))]]
        chosen = ordered[first[often]]
        owner = np.zeros(1 << 16, np.int32)  # by hash; of pairs with the same hash the most frequent one goes first
        owner[_slot(chosen[::-1])] = np.arange(len(chosen), dtype=np.int32)[::-1]
        chosen = chosen[np.unique(owner[_slot(chosen)])]
        owner[_slot(chosen)] = np.arange(len(chosen), dtype=np.int32)
        held = np.ones(1 << 16, kind)  # 1 would be a pair with the end id, which no key is
        held[_slot(chosen)] = chosen
        slots = _slot(keys)
        at = np.flatnonzero(held[slots] == keys)
        place = owner[slots[at]]
        fresh = np.append(True, np.diff(at) > 1)  # in a run of overlapping pairs, take every other one
        run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        taken = (np.arange(len(at)) - run_start) % 2 == 0
        at, place = at[taken], place[taken]
        used = np.flatnonzero(np.bincount(place, minlength=len(chosen)))  # overlaps may leave a pair none of its places
        number = np.zeros(len(chosen), np.int64)
        number[used] = np.arange(len(used))
        symbols[at] = base + len(rules) + number[place]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        pairs = np.stack([chosen[used] >> shift, chosen[used] & kind((1 << bits) - 1)], 1)
        rules = np.concatenate([rules, pairs.astype(np.uint32)])


def expand(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for."""
    symbols = symbols.astype(np.uint32)
    while (new := symbols >= base).any():
        at = np.cumsum(1 + new) - 1 - new
        pair = rules[symbols[new] - base]
        out = np.empty(len(symbols) + int(new.sum()), np.uint32)
        out[at] = symbols
        out[at[new]], out[at[new] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def expansion_lengths(base: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each new symbol stands for; a rule uses only ids and earlier symbols."""
    lengths = np.ones(len(rules), np.int64)
    while True:
        sides = [np.where(x >= base, lengths[np.maximum(x.astype(np.int64) - base, 0)], 1) for x in rules.T]
        if np.array_equal(total := sides[0] + sides[1], lengths):
            return lengths.astype(np.uint32)
        lengths = total


def read_block(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A stored block's symbols, rules and lengths of new symbols."""
    symbols = np.frombuffer(block["symbols"], f"<u{block['width']}")
    return symbols, np.frombuffer(block["rules"], "<u4").reshape(-1, 2), np.frombuffer(block["lengths"], "<u4")


def ids_between(block: dict, document: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the block's n-th document; only symbols that reach into that range are expanded."""
    symbols, rules, lengths = read_block(block)
    symbols = symbols[block["starts"][document] : block["starts"][document + 1]].astype(np.int64)
    new = symbols >= block["base"]
    size = np.ones(len(symbols), np.int64)
    size[new] = lengths[symbols[new] - block["base"]]
    ends = np.cumsum(size)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = ends[first - 1] if first else 0
    return expand(symbols[first:last], block["base"], rules)[start - skipped : max(start, stop) - skipped]


def write_corpus(
    docs: DataFrame, path: str, tokenizer: str, per_range: int = 8192, block_tokens: int = 1 << 20
) -> None:
    """Tokenize ``docs`` (doc_id, text) with the tokenizer file and write them below ``path`` by ascending doc_id.

    Each text is followed by the end id 0; a null counts as empty. Nulls in doc_id come first, equal ids are ordered by
    text. A block has about ``block_tokens`` ids and never parts a document. ``path`` must not exist yet.
    """
    rows = docs.select("doc_id", "text", range_of(F.col("doc_id"), range_starts(docs, "doc_id", per_range))["part"].alias("part"))
    rows = rows.repartition("part").sortWithinPartitions("part", "doc_id", "text")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = tokenizer_memo(tokenizer, True)
        base = memo.n_ids
        ids, doc_ids, sizes = [], [], []
        part, before, held = None, 0, 0

        def packed() -> pa.RecordBatch:
            nonlocal before
            whole = np.concatenate(ids)
            symbols, rules = shorten(whole, base)
            count = np.ones(len(symbols), np.int64)
            new, lengths = symbols >= base, expansion_lengths(base, rules)
            count[new] = lengths[symbols[new] - base]
            starts = np.searchsorted(np.append(0, np.cumsum(count)), np.append(0, np.cumsum(sizes)))
            row = {"part": part, "first_token": before, "n_tokens": len(whole), "doc_ids": doc_ids, "starts": starts.tolist()}
            row |= {"base": base, "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes()}
            row |= {"width": symbols.itemsize, "symbols": symbols.astype(f"<u{symbols.itemsize}").tobytes()}
            before += len(whole)
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK)

        for batch in batches:
            keys, parts = batch.column("doc_id").to_pylist(), batch.column("part").to_pylist()
            for row, found, at in memo.ids(batch.column("text")):
                for i in range(len(at) - 1):
                    if sizes and (held >= block_tokens or parts[row + i] != part):
                        yield packed()
                        ids, doc_ids, sizes, held = [], [], [], 0
                    if parts[row + i] != part:
                        part, before = parts[row + i], 0
                    ids += [found[at[i] : at[i + 1]], np.array([END], np.uint32)]
                    doc_ids.append(keys[row + i])
                    sizes.append(int(at[i + 1] - at[i]) + 1)
                    held += sizes[-1]
        if sizes:
            yield packed()

    rows.mapInArrow(blocks, BLOCK).write.parquet(path)


_LONGS, _INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
_BLOCK = pa.schema(
    {"part": pa.int32(), "first_token": pa.int64(), "n_tokens": pa.int64(), "doc_ids": _LONGS, "starts": _INTS}
    | {"base": pa.int32(), "rules": pa.binary(), "lengths": pa.binary(), "width": pa.int32(), "symbols": pa.binary()}
)


def read_corpus(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of files that ``write_corpus`` wrote: (doc_id, start, n_tokens, ids_crc32, ids).

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is over the ids as little-endian unsigned 32-bit
    numbers; both and ``n_tokens`` include the end ids. Without ``with_ids`` the ids themselves are left out.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # one row a range
    parts = np.array([x["part"] for x in sizes], np.int64)
    before = np.append(0, np.cumsum([x["n"] for x in sizes]))
    fields = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()}
    schema = pa.schema(fields | ({"ids": _LONGS} if with_ids else {}))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1).to_pylist()[0]
                symbols, rules, _ = read_block(block)
                ids = expand(symbols, block["base"], rules)
                yield _documents(block, ids, int(before[np.searchsorted(parts, block["part"])]), schema)

    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)


def _documents(block: dict, ids: np.ndarray, before: int, schema: pa.Schema) -> pa.RecordBatch:
    symbols, _, lengths = read_block(block)
    count = np.ones(len(symbols), np.int64)
    new = symbols >= block["base"]
    count[new] = lengths[symbols[new].astype(np.int64) - block["base"]]
    at = np.append(0, np.cumsum(count))[block["starts"]]
    plain = ids.astype("<u4")
    columns = {
        "doc_id": block["doc_ids"],
        "start": before + block["first_token"] + at[:-1],
        "n_tokens": np.diff(at),
        "ids_crc32": [zlib.crc32(plain[s:e]) for s, e in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)],
    }
    if "ids" in schema.names:
        columns["ids"] = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int64)))
    return pa.RecordBatch.from_arrays([pa.array(columns[x.name], x.type) for x in schema], schema=schema)
