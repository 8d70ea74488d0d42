"""Rows in the order of an integer id, spread over ranges of bounded size, so that no task sees them all."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadload.llm.text import stored


def range_starts(rows: DataFrame, key: str, per_range: int) -> list[int]:
    """Ids of ``rows`` that each open a range of about ``per_range`` rows, ascending; the first is the lowest id.

    Reads only the key. The list has one number for each range; it is empty if there is no id.
    """
    n = rows.select(key).dropna().count()
    if n == 0:
        return []
    parts = -(-n // per_range)
    shares = F.array(*[F.lit(i / parts) for i in range(parts)])
    found = rows.agg(F.min(key).alias("low"), F.percentile_approx(key, shares, F.lit(max(10_000, 10 * parts))).alias("at"))
    low, at = found.first()
    return sorted({int(low), *map(int, at)})


def range_of(key: Column, starts: list[int]) -> Column:
    """struct(part, opens): the number of the range that an id lies in, and whether the id is the range's first.

    A null is in range 0 and opens it, as nulls are ordered first.
    """

    @F.arrow_udf("struct<part:int,opens:boolean>")
    def place(ids: pa.Array) -> pa.Array:
        lowest = -(1 << 63)
        values, known = ids.cast(pa.int64()).fill_null(lowest).to_numpy(), np.array(starts or [lowest], np.int64)
        part = np.maximum(np.searchsorted(known, values, "right") - 1, 0)
        opens = (known[part] == values) | (values == lowest)
        return pa.StructArray.from_arrays([pa.array(part.astype(np.int32)), pa.array(opens)], ["part", "opens"])

    return place(key)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``at``, a row's number from 0 in its group by ``order``, and ``n``, how many rows the group has.

    A group is spread over as many tasks as its size needs. Only one row for each task and group is brought together.
    """
    sorted_rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    sorted_rows = stored(sorted_rows.withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}))
    parts = sorted_rows.groupBy(group, "_part").agg(F.count("*").alias("_rows"), F.min("_id").alias("_first"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")
    parts = parts.select(group, "_part", before.alias("_before"), F.sum("_rows").over(whole).alias("n"))
    found = sorted_rows.join(parts, [group, "_part"])
    return found.select(*[F.col(x) for x in rows.columns], (F.col("_id") + F.col("_before")).alias("at"), "n")
