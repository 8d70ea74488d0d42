"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits. It is split into six blocks; two fingerprints that differ in at most three bits agree in at
least three whole blocks. So each distinct fingerprint is keyed once for every choice of three blocks, pairs with an
equal key are compared bit by bit, and the links are joined into groups. Equal fingerprints are one row from the start,
so copies cost nothing, however many there are.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadload.llm.text import stored, text_bytes

SEED = 42


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words joined by spaces, repeats included; of all words if there are fewer."""
    words = text.lower().split()  # bytes: only A to Z change, and only ASCII blanks separate
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = list(accumulate(len(x) + 1 for x in words))
    starts = [0, *ends[: len(ends) - width]] if len(words) > width else [0]
    hashed = xxhash.xxh64_intdigest
    found = [hashed(joined[s : e - 1], SEED) for s, e in zip(starts, ends[min(width, len(words)) - 1 :], strict=True)]
    return np.array(found, np.uint64)


def fingerprint(text: Column, width: int = 3) -> Column:
    """The 64-bit fingerprint (long) of a whole text: each bit is 1 if it is set in over half of the shingle hashes.

    A text without words, and a null, has fingerprint zero.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        data, at = text_bytes(texts)
        whole, prints = data.tobytes(), np.zeros(len(texts), np.uint64)
        for i, (s, e) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
            hashes = shingle_hashes(whole[s:e], width)
            if len(hashes):
                ones = np.zeros(64, np.int64)
                for part in np.array_split(hashes, -(-len(hashes) // 4096)):
                    ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
                prints[i] = np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0]
        return pa.array(prints.view(np.int64))

    return fingerprints(text)


def block_masks(blocks: int) -> list[int]:
    """Bit masks that split 64 bits into so many blocks of nearly equal size."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_pairs(prints: DataFrame, most_bits: int = 3, blocks: int = 6) -> DataFrame:
    """(a, b) with a < b: every pair of the distinct longs in ``prints.fp`` that differ in at most ``most_bits`` bits.

    More blocks give longer keys and fewer chance meetings, but more keys for each fingerprint. Each pair comes once,
    from the first choice of blocks in which it agrees.
    """
    if not 0 <= most_bits < blocks:
        raise ValueError("there must be more blocks than bits that may differ")
    masks = block_masks(blocks)
    choices = [sum(x) for x in combinations(masks, blocks - most_bits)]
    keyed = prints.select(
        "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(x))) for x in choices])).alias("choice", "key")
    )
    left, right = keyed.alias("left"), keyed.alias("right")
    differ = F.col("left.fp").bitwiseXOR(F.col("right.fp"))
    agree = [differ.bitwiseAND(F.lit(_signed(x))) == 0 for x in choices]
    first = F.coalesce(*[F.when(x, F.lit(i)) for i, x in enumerate(agree)])
    meet = (F.col("left.choice") == F.col("right.choice")) & (F.col("left.key") == F.col("right.key"))
    close = (F.col("left.fp") < F.col("right.fp")) & (F.bit_count(differ) <= most_bits) & (first == F.col("left.choice"))
    return left.join(right, meet & close).select(F.col("left.fp").alias("a"), F.col("right.fp").alias("b"))


def groups(links: DataFrame) -> DataFrame:
    """(node, root): for every node of the links (a, b), one node that stands for all it is connected with.

    In each round every node points to the neighbour, or itself, with the lowest hash in that round; links are then
    drawn between the nodes pointed at. That leaves a fraction of the nodes, so rounds grow with the logarithm of the
    longest chain. Every round is written to the shared folder.
    """
    links = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    steps: list[DataFrame] = []
    while not links.isEmpty():
        rank = lambda x: F.struct(F.xxhash64(x, F.lit(len(steps))).alias("rank"), x.alias("node"))
        best = F.least(F.min(rank(F.col("b"))), rank(F.col("a")))["node"]
        steps.append(stored(links.groupBy("a").agg(best.alias("root")).withColumnRenamed("a", "node")))
        of = lambda x: steps[-1].select(F.col("node").alias(x), F.col("root").alias(f"{x}_root"))
        moved = links.join(of("a"), "a").join(of("b"), "b").filter("a_root != b_root")
        links = stored(moved.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = steps.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found


def near_duplicates(docs: DataFrame, width: int = 3, most_bits: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) per document; component_id is the smallest doc_id that links of fingerprints reach.

    A document alone is its own component. A null doc_id counts only if its component has no other.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), width).alias("fp")))
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    members = groups(close_pairs(firsts.select("fp"), most_bits))
    linked = firsts.join(members.withColumnRenamed("node", "fp"), "fp")
    lowest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = linked.join(lowest, "root").select("fp", "component_id")
    alone = firsts.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(alone, "fp").select("doc_id", "fp", "component_id")
