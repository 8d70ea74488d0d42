"""What the feeds really carry beside the schemas that their example documents imply."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KINDS = {int: "bigint", float: "double", bool: "boolean", str: "string"}


def places_of(document: str) -> Counter:
    """How many scalars that are not null a JSON text has, by (place, kind)."""
    found, rest = Counter(), [("", json.loads(document))]
    while rest:
        path, value = rest.pop()
        if isinstance(value, dict):
            rest += [(f"{path}.{name}" if path else name, x) for name, x in value.items()]
        elif isinstance(value, list):
            for kind, n in Counter(map(type, value)).items():  # long lists of numbers are counted at once
                if kind in _KINDS:
                    found[f"{path}[]", _KINDS[kind]] += n
            rest += [(f"{path}[]", x) for x in value if isinstance(x, (dict, list))]
        elif value is not None:
            found[path, _KINDS[type(value)]] += 1
    return found


def _places(documents: Column) -> Column:
    """``places_of`` each document, as a list of (field_path, kind, n)."""

    @F.arrow_udf("array<struct<field_path:string,kind:string,n:bigint>>")
    def listed(batch: pa.Array) -> pa.Array:
        # A key may hold half a character pair, which no text column can.
        found = [
            [{"field_path": path.encode(errors="replace").decode(), "kind": kind, "n": n} for (path, kind), n in places_of(x).items()]
            for x in batch.to_pylist()
        ]
        return pa.array(found, pa.list_(pa.struct([("field_path", pa.string()), ("kind", pa.string()), ("n", pa.int64())])))

    return listed(documents)


def scalars_by_place(records: DataFrame) -> DataFrame:
    """Per place and kind of scalar in the records: ``n_values``, ``n_lines``, ``first_date`` and ``last_date``.

    ``records`` are parsed lines. Each line is counted on its own, so that only short lists of places and counts are ever
    shuffled. A number with a fraction or an exponent is a ``double`` however it is valued (``1.0``), any other a
    ``bigint``.
    """
    return (
        records.where("is_record")
        .select("date", F.explode(_places(F.col("value"))).alias("p"))
        .groupBy("p.field_path", "p.kind")
        .agg(
            F.sum("p.n").alias("n_values"),
            F.count(F.lit(1)).alias("n_lines"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def feed_schema_drift(places: DataFrame, leaves: DataFrame) -> DataFrame:
    """Each place of a feed beside its example's type.

    ``places`` is ``scalars_by_place`` with ``feed``; ``leaves`` has (feed, field_path, exemplar_type). A place that the
    example lacks has a null ``exemplar_type`` and does not fit; a leaf that no line fills has a null ``kind``.
    """
    fits = (F.col("kind") == F.col("exemplar_type")) | ((F.col("kind") == "bigint") & (F.col("exemplar_type") == "double"))
    return places.join(leaves, ["feed", "field_path"], "full_outer").select(
        "feed",
        "field_path",
        "kind",
        "exemplar_type",
        F.when(F.col("kind").isNotNull(), F.coalesce(fits, F.lit(False))).alias("fits"),
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        "first_date",
        "last_date",
    )
