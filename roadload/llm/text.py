"""Texts as Arrow hands them to a task: one run of UTF-8 bytes with offsets, read by numpy without Python strings.

A *word* is a longest run of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that one numpy pass handles; a longer document is a pass of its own.
PASS_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Keeps the first 0 to 8 bytes of a 64-bit word.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the n + 1 offsets of the texts in them. A null counts as empty."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    found = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return found, at - at[0]


def passes(texts: pa.Array, most: int = PASS_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts in slices of about ``most`` bytes: (first row, bytes, offsets). Every text is in one slice, whole."""
    data, at = text_bytes(texts)
    row = 0
    while row < len(at) - 1:
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def edges(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds; the end of a text ends its run."""
    if len(inside) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = at[(at > 0) & (at < len(inside))]
    first[cuts] |= inside[cuts]
    last[cuts - 1] |= inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, taken eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))  # the eight bytes from each place on
    left = ends - starts
    hashes = mix(mix(left.astype(np.uint64)) ^ (eight[starts] & _FIRST[np.minimum(left, 8)]))
    more = np.flatnonzero(left > 8)
    at, left = starts[more] + 8, left[more] - 8
    while len(more):
        hashes[more] = mix(hashes[more] * np.uint64(0x9E3779B97F4A7C15) + (eight[at] & _FIRST[np.minimum(left, 8)]))
        on = left > 8
        more, at, left = more[on], at[on] + 8, left[on] - 8
    return hashes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole result."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(33))


def crc32_mod(column: Column, n: int) -> Column:
    """crc32 of a value's text, modulo ``n``: a fixed split of rows into folds. A null belongs to fold 0."""
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % n, F.lit(0))


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``.

    Where that is unset, a local session uses a folder below its SQL warehouse; a session on a cluster fails, as a
    machine's own disk would lose rows with the machine.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return folder.rstrip("/")


def stored(rows: DataFrame) -> DataFrame:
    """The rows, computed once and read back from the shared folder, so that a lost executor costs no earlier step."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()
