"""Packing documents into sequences of a fixed number of tokens, with a proof of how close to the optimum it is.

Pieces of documents are spread evenly over tasks, and each task packs its share by best-fit decreasing. Lower bounds
from dual feasible functions then say how many sequences the share needs at least. Shares that meet their bound are
done, but for their emptiest sequence. All pieces in other sequences with room left are exchanged between the tasks and
packed again, as long as that saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadload.llm.text import stored
from roadload.llm.tokens import tokenizer_memo

END = 0
_CODEC = pa.Codec("zstd", 1)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that the lengths need: the best over two families of dual feasible functions.

    Such a function maps lengths so that whatever fits a bin still sums to one bin at most; so the mapped sum, rounded
    up, is a bound. One family rounds lengths down to multiples of capacity / k; the other counts lengths above
    capacity - t as whole bins and ignores those below t.
    """
    sizes, times = np.unique(lengths, return_counts=True)
    best = -(-int((sizes * times).sum()) // capacity)
    for k in range(2, 21):
        shares = sizes * (k + 1)
        # in units of 1 / (k * capacity) of a bin
        units = np.where(shares % capacity == 0, sizes * k, shares // capacity * capacity)
        best = max(best, -(-int((units * times).sum()) // (k * capacity)))
    for t in np.unique(np.append(sizes, capacity + 1 - sizes)):
        if 0 < t <= capacity // 2:
            units = np.where(sizes > capacity - t, capacity, np.where(sizes < t, 0, sizes))
            best = max(best, -(-int((units * times).sum()) // capacity))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each length's bin and offset in it, and the room left in each bin."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = 0  # bit r is set while a bin has room r
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fitting := filled >> size:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[left].pop()
            if not with_room[left]:
                filled ^= 1 << left
        else:
            left, chosen = capacity, len(room)
            room.append(capacity)
        bins[i], offsets[i] = chosen, capacity - left
        room[chosen] = left - size
        with_room[left - size].append(chosen)
        filled |= 1 << (left - size)
    return bins, offsets, np.array(room, np.int64)


def pack(pieces: DataFrame, capacity: int, per_task: int = 50_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (longs): where each piece lies, gapless from 0 in its sequence.

    ``length`` (1 to ``capacity``) is a piece's size; other columns pass through, and best are few: every exchange moves
    them. A task has about ``per_task`` pieces. Exchanges go on until one saves no sequence.
    """
    own = [x for x in pieces.columns if x not in ("sequence_id", "offset")]
    fields = [*pieces.select(own).schema, *(T.StructField(x, T.LongType()) for x in ("sequence_id", "offset"))]
    schema = T.StructType([*fields, T.StructField("_open", T.BooleanType())])

    def packed(table: pa.Table) -> pa.Table:
        share, at = table.column("_share")[0].as_py(), table.column("_round")[0].as_py()
        lengths = table.column("length").to_numpy().astype(np.int64)
        bins, offsets, room = best_fit(lengths, capacity)
        proven = len(room) == least_bins(lengths, capacity)
        # of a proven share only the emptiest sequence can still be saved, by joining it with those of other shares
        again = (np.arange(len(room)) == room.argmax()) if proven else np.ones(len(room), bool)
        table = table.select(own).append_column("sequence_id", pa.array((at << 52) + (share << 28) + bins))
        return table.append_column("offset", pa.array(offsets)).append_column("_open", pa.array((again & (room > 0))[bins]))

    def one_round(rows: DataFrame, n: int, at: int) -> DataFrame:
        share = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(at)), F.lit(-(-n // per_task)))
        rows = rows.select(*own, share.alias("_share"), F.lit(at).alias("_round"))
        return stored(rows.groupBy("_share").applyInArrow(packed, schema))

    n = pieces.count()
    if n == 0:
        return pieces.select(*own, *[F.lit(None).cast("long").alias(x) for x in ("sequence_id", "offset")])
    found, done, at = one_round(pieces, n, 0), [], 0
    size = F.count("*").alias("n"), F.countDistinct("sequence_id").alias("bins")
    while n > per_task:
        waiting, at = found.filter("_open"), at + 1
        before = waiting.agg(*size).first()
        if before["bins"] < 2:
            break
        again = one_round(waiting, before["n"], at)
        if again.agg(*size).first()["bins"] >= before["bins"]:
            break
        done.append(found.filter("not _open"))
        found = again
    for rows in done:
        found = found.union(rows)
    return found.drop("_open")


def _pressed(ids: np.ndarray) -> bytes:
    """Ids as compressed bytes: the lowest byte of every id, then the second ones and so on, which compresses best."""
    return _CODEC.compress(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True)


def _restored(pressed: pa.Array, lengths: pa.Array) -> list[np.ndarray]:
    """The ids of each piece from its compressed bytes and its length."""
    pairs = zip(pressed, lengths.to_pylist(), strict=True)
    whole = (np.frombuffer(_CODEC.decompress(x.as_buffer(), 4 * n), np.uint8) for x, n in pairs)
    return [x.reshape(4, -1).T.copy().view("<u4").ravel() for x in whole]


def _ids(pressed: Column, length: Column) -> Column:
    @F.arrow_udf("array<int>")
    def restore(pressed: pa.Array, lengths: pa.Array) -> pa.Array:
        ids = _restored(pressed, lengths)
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, "<u4"), *ids]).astype(np.int32)))

    return restore(pressed, length)


def _ids_crc32(pressed: Column, length: Column) -> Column:
    @F.arrow_udf("long")
    def digest(pressed: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(x) for x in _restored(pressed, lengths)], pa.int64())

    return digest(pressed, length)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, pressed): ``docs`` tokenized with the file ``tokenizer``, long ones cut.

    The end id 0 follows every text; a null counts as empty. Only a document of more than ``capacity`` ids is cut, into
    pieces of that many; ``piece`` counts from 0 and ``start`` is the ids before it. ``pressed`` has the piece's ids,
    compressed.
    """
    fields = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "pressed": pa.binary()}
    schema = pa.schema(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = tokenizer_memo(tokenizer, False)
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for row, found, at in memo.ids(batch.column("text")):
                pieces = []
                for i in range(len(at) - 1):
                    ids = np.append(found[at[i] : at[i + 1]], END)
                    for n, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        pieces.append((keys[row + i], n, start, len(part), _pressed(part)))
                columns = zip(*pieces, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, x.type) for c, x in zip(columns, schema, strict=True)], schema=schema)

    ddl = "doc_id long, piece int, start long, length long, pressed binary"
    return docs.select("doc_id", "text").mapInArrow(cut, ddl)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """The tokens of all documents in sequences: ``token_pieces`` with what ``pack`` gives each.

    ``ids_crc32`` is over a piece's ids, as little-endian unsigned 32-bit numbers. ``with_ids`` adds the ids themselves.
    Sequences are planned from lengths alone, so the ids move only once.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity).withColumn("row", F.monotonically_increasing_id()))
    found = pieces.join(pack(pieces.select("row", "length"), capacity).drop("length"), "row")
    pressed = F.col("pressed"), F.col("length")
    ids = [_ids_crc32(*pressed).alias("ids_crc32"), *[_ids(*pressed).alias("ids")] * with_ids]
    return found.select("doc_id", "piece", "start", "length", *ids, "sequence_id", "offset")
