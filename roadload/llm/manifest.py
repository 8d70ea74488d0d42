"""A Merkle tree over a dataset: one root hash for all rows, and for each row the hashes that prove it belongs to it.

Rows are the leaves, in order. Each run of ``fanout`` nodes has one parent: conditional aggregates spread the children
into one column for each slot, the columns end to end are hashed, and the columns but a child's own are its siblings.
Every group of rows has a tree of its own, and the groups' roots are the leaves of the tree above them.

Some levels at a time are built inside blocks of neighbouring leaves, which share a task, so a level costs no shuffle.
The blocks' tops are the leaves of the next round, a small part of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadload.llm.ordering import numbered
from roadload.llm.text import stored


def record_hash(*values: Column) -> Column:
    """SHA-256 (hexadecimal) of a row's values: ``-`` for a null, else the value's length in bytes, a colon and the value."""
    texts = [x.cast("string") for x in values]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*parts), 256)


def _in_blocks(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """(group, at, n, hash, row) with ``block``, the ``path`` of siblings inside the block, and the block's ``top``."""
    rows = nodes.withColumns({"block": F.expr(f"at div {fanout**levels}"), "top": F.col("hash")}).repartition("group", "block")
    for level in range(levels):
        rows = rows.withColumn("parent", F.expr(f"at div {fanout ** (level + 1)}"))
        family, slot = Window.partitionBy("group", "block", "parent"), F.expr(f"at div {fanout**level} % {fanout}")
        children = [F.max(F.when(slot == i, F.col("top"))).over(family).alias(f"slot{i}") for i in range(fanout)]
        rows = rows.select("*", *children)
        several = F.col("n") > fanout**level  # else the level below is a root already
        slots = [F.coalesce(F.col(f"slot{i}"), F.lit("")) for i in range(fanout)]
        left = F.concat(F.lit(""), *[F.when(slot > i, x).otherwise("") for i, x in enumerate(slots)])
        right = F.concat(F.lit(""), *[F.when(slot < i, x).otherwise("") for i, x in enumerate(slots)])
        step = F.when(several, F.struct(left.alias("left"), right.alias("right")))
        parent = F.when(several, F.sha2(F.concat(*slots), 256)).otherwise(F.col("top"))
        rows = rows.withColumns({f"step{level}": step, "top": parent}).drop(*[f"slot{i}" for i in range(fanout)])
    path = F.array_compact(F.array(*[f"step{i}" for i in range(levels)]))
    return rows.select("group", "at", "n", "row", "block", "top", path.alias("path"))


def _climb(nodes: DataFrame, fanout: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The rounds of blocks from the leaves up, and each group's root: (group, hash)."""
    rounds, size = [], fanout**levels
    while True:
        rounds.append(stored(_in_blocks(nodes, fanout, levels)))
        tops = rounds[-1].filter(f"at % {size} = 0")
        nodes = tops.select(
            "group",
            F.expr(f"at div {size}").alias("at"),
            F.expr(f"(n - 1) div {size} + 1").alias("n"),
            F.col("top").alias("hash"),
            F.lit(None).alias("row"),
        )
        if nodes.filter("n > 1").isEmpty():
            return rounds, nodes.select("group", "hash")


def _descend(rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Rows of the first round with the whole ``path``; ``roots``: (group, subroot, root, above), the path from there on."""
    found = roots.withColumn("block", F.lit(0).cast("long"))
    for rows in reversed(rounds):
        found = rows.join(found.drop("row"), ["group", "block"]).select(
            "group", F.col("at").alias("block"), "row", "subroot", "root", F.concat("path", "above").alias("above")
        )
    return found.withColumnRenamed("above", "path")


def manifest(rows: DataFrame, group: str, key: str, leaf: str, fanout: int = 2, levels: int = 8) -> DataFrame:
    """``rows`` with ``subroot`` (the root of the row's group), ``root`` (of all groups) and ``path``.

    ``leaf`` is a column with each row's hash. In a group, leaves ascend by ``key``, equal keys by hash, nulls first; the
    groups follow each other by their value's UTF-8 bytes, null first. While several nodes remain, every ``fanout`` in a
    row, or what is left of them at the end, become the hash of their hashes. ``path`` has a struct(left, right) for each
    level up to the root: the siblings on either side, end to end. Columns of ``rows`` with these names are replaced.
    An empty table gives an empty result.
    """
    own = [x for x in rows.columns if x not in ("subroot", "root", "path")]
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group")
    leaves = stored(rows.select(name, F.col(key).alias("key"), F.col(leaf).alias("hash"), F.struct(*own).alias("row")))
    rounds, subroots = _climb(numbered(leaves, "group", "key", "hash"), fanout, levels)
    crown = subroots.select(F.lit("").alias("group"), F.col("group").alias("key"), "hash", F.struct("group", "hash").alias("row"))
    upper, roots = _climb(numbered(crown, "group", "key"), fanout, levels)
    roots = roots.select("group", F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"))
    none = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    crown = _descend(upper, roots.withColumn("above", none))
    found = _descend(rounds, crown.select("row.group", F.col("row.hash").alias("subroot"), "root", F.col("path").alias("above")))
    return found.select("row.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash and its path lead to; it equals the true root only for the row that was hashed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings of a path end to end, from the leaf up."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")
