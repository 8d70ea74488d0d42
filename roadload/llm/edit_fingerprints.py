"""Fingerprints that stay alike under edits.

A randomised embedding turns edit distance into Hamming distance: a walk reads a text's characters one after the other
and stays at each for one or more steps, as a table of random bits, shared by all texts, says for that character at
that step. After an insertion or deletion two walks soon fall into step again, so texts a few edits apart show the same
character at nearly every step. The fingerprint is a sample of what the walk shows, one hexadecimal digit for each
sampled step, with as many samples between steps 64 and 128 as between 128 and 256 and so on: short and long texts
alike are covered to their end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadload.llm.ordering import range_of, range_starts
from roadload.llm.simhash import groups
from roadload.llm.text import stored

#: Samples in each doubling of the steps, and the steps of the first stretch.
SAMPLES, FIRST = 32, 64
PERIOD = 256

_draw = np.random.default_rng(20231103)


def _walks() -> list[bytes]:
    """For each class of character and step (modulo the period), the step at which the next character starts."""
    moves = _draw.random((256, PERIOD)) < 0.5
    moves[:, -1] = True
    steps = np.where(np.tile(moves, 2), np.arange(2 * PERIOD), 2 * PERIOD)
    following = np.minimum.accumulate(steps[:, ::-1], axis=1)[:, ::-1][:, :PERIOD]
    return [row.tobytes() for row in ((following + 1) % PERIOD).astype(np.uint8)]


_NEXT = _walks()
_JITTER = _draw.random((64, SAMPLES))
_DIGIT = _draw.integers(0, 16, (64 * SAMPLES, 256)).astype(np.uint8)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _sampled_steps(stretches: int) -> np.ndarray:
    """The sampled steps of the first stretches, ascending: one from each equal part of a stretch."""
    low = np.array([0, *(FIRST << i for i in range(stretches - 1))])[:, None]
    size = np.array([FIRST, *(FIRST << i for i in range(stretches - 1))])[:, None]
    return (low + size * (np.arange(SAMPLES) + _JITTER[:stretches]) / SAMPLES).astype(np.int64).ravel()


def fingerprint_of(text: str) -> str:
    """The fingerprint of a text; one without characters has an empty one. Steps after the end show ``-``."""
    if not text:
        return ""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = ((points ^ (points >> 8) ^ (points >> 16)) & 255).astype(np.uint8).tobytes()
    step, seen, following = 0, bytearray(), _NEXT
    add = seen.append
    for c in classes:
        step = following[c][step]
        add(step)
    ends = np.frombuffer(seen, np.uint8).astype(np.int64)
    stay = np.diff(ends, prepend=0) % PERIOD
    stay[stay == 0] = PERIOD
    ends = np.cumsum(stay)  # the steps at which the characters end
    stretches = max(1, int(ends[-1] - 1).bit_length() - FIRST.bit_length() + 2)
    steps = _sampled_steps(stretches)
    at = np.searchsorted(ends, steps, "right")
    shown = np.frombuffer(classes, np.uint8)[np.minimum(at, len(classes) - 1)]
    digits = _HEX[_DIGIT[np.arange(len(steps)), shown]]
    return np.where(at < len(classes), digits, ord("-")).astype(np.uint8).tobytes().decode()


def likeness_of(a: str, b: str) -> float:
    """The share of steps at which two walks agree, from 0 to 1.

    Each sample counts for the steps that it stands for. Steps beyond the end of both texts do not count.
    """
    if a == b:
        return 1.0
    size = max(len(a), len(b))
    x, y = (np.frombuffer(s.ljust(size, "-").encode(), np.uint8) for s in (a, b))
    filled, same = (x != 45) | (y != 45), x == y
    weight = np.repeat([1.0, *(2.0**i for i in range(size // SAMPLES - 1))], SAMPLES) * filled
    return float(weight[same].sum() / weight.sum())


def edit_fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text. A null counts as empty."""

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(x.as_py() or "") for x in texts], pa.string())

    return fingerprints(text)


def likeness(a: Column, b: Column) -> Column:
    """``likeness_of`` two fingerprint columns; a null counts as the fingerprint of an empty text."""

    @F.arrow_udf("double")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return pa.array([likeness_of(x or "", y or "") for x, y in pairs], pa.float64())

    return alike(a, b)


def band_keys(fingerprint: Column, bands: int = 16, width: int = 6) -> Column:
    """Keys (array of strings) of which texts a few edits apart share at least one, nearly always.

    Each key has ``width`` samples of one stretch of the walk, the same ones for all texts. Keys come from the last two
    stretches that the text fills, as a near copy may end in the stretch before or after.
    """
    draw = np.random.default_rng(bands * 100 + width)
    chosen = [sorted(draw.choice(SAMPLES, width, replace=False).tolist()) for _ in range(bands)]
    last = F.greatest(F.length(fingerprint) / SAMPLES - 2, F.lit(0)).cast("int")

    def key(stretch: Column, band: int) -> Column:
        samples = [F.substring(fingerprint, stretch * SAMPLES + i + 1, F.lit(1)) for i in chosen[band]]
        return F.concat(stretch.cast("string"), F.lit(f":{band}:"), *samples)

    stretches = last, F.greatest(last - 1, F.lit(0))
    return F.array_distinct(F.array(*[key(x, band) for x in stretches for band in range(bands)]))


def near_copies(docs: DataFrame, least: float = 0.8, bands: int = 16, width: int = 6) -> DataFrame:
    """(doc_id, fingerprint, component_id): the groups of documents whose fingerprints are alike by ``least`` or more.

    Fingerprints that share a band key are compared, and links are followed to the smallest doc_id. Equal texts are one
    fingerprint from the start, so only different texts are ever compared. Texts without characters, and nulls, are one
    group. A null doc_id counts only if its group has no other.
    """
    prints = stored(docs.select("doc_id", edit_fingerprint(F.col("text")).alias("fingerprint")))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    keyed = firsts.select(F.col("fingerprint").alias("a"), F.explode(band_keys(F.col("fingerprint"), bands, width)).alias("key"))
    pairs = keyed.join(keyed.withColumnRenamed("a", "b"), "key").where("a < b").select("a", "b").distinct()
    members = groups(pairs.where(likeness(F.col("a"), F.col("b")) >= least)).withColumnRenamed("node", "fingerprint")
    linked = firsts.join(members, "fingerprint")
    lowest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = linked.join(lowest, "root").select("fingerprint", "component_id")
    whole = firsts.join(linked, "fingerprint", "left")
    whole = whole.select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(whole, "fingerprint").select("doc_id", "fingerprint", "component_id")


def with_edited(docs: DataFrame, per_range: int = 8192) -> DataFrame:
    """Each document beside a known edit of it: (doc_id, n_chars, edited, fingerprint, edited_fingerprint, next_fingerprint).

    In ``edited`` the last quarter of the text is replaced by as much of the start of the next document's, by ascending
    doc_id; the first document follows the last. This measures how fingerprints answer to a large edit and to another
    text. Texts are shuffled once, into ranges of doc_id; the first document of each range also goes to the range
    before it. A null text counts as empty; rows with a null doc_id come first; equal ids are ordered by text.
    """
    starts = range_starts(docs, "doc_id", per_range)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), range_of(F.col("doc_id"), starts).alias("at"))
    # Before the shuffle: Spark forgets how rows are partitioned after a Python function, and would shuffle them again.
    rows = rows.withColumn("fingerprint", edit_fingerprint(F.col("text")))
    part, last = F.col("at.part"), max(0, len(starts) - 1)

    def place(part: Column, lap: int) -> Column:
        return F.struct(part.alias("part"), F.lit(lap).alias("lap"))

    before = F.when(part > 0, place(part - 1, 1)).otherwise(place(F.lit(last), 2))
    places = F.when(F.col("at.opens"), F.array(place(part, 0), before)).otherwise(F.array(place(part, 0)))
    rows = rows.select("doc_id", "text", "fingerprint", F.inline(places))
    order = Window.partitionBy("part").orderBy("lap", "doc_id", "text")
    size, other = F.char_length("text"), F.lead("text").over(order)
    following = F.lead("fingerprint").over(order)
    rows = rows.withColumns({"n_chars": size.cast("long"), "other": other, "next_fingerprint": following}).filter("lap = 0")
    moved = F.floor(size / 4).cast("int")
    rows = rows.withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), size - moved), F.substring("other", F.lit(1), moved))
    )
    rows = rows.withColumn("edited_fingerprint", edit_fingerprint(F.col("edited")))
    return rows.select("doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "next_fingerprint")
