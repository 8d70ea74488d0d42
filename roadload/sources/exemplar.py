"""Schemas implied by example documents.

A feed's schema can be inferred from a pretty-printed example record.
``exemplar_schema_paths`` makes that implied schema visible as leaf paths and
types, so it can be compared with the declared schemas; it walks the
documents as variants on the executors, one nesting level per step.
``scan_with_exemplar`` reads a feed with the schema inferred from one example,
for feeds without a declared schema.
"""

from __future__ import annotations

from functools import reduce
from itertools import count
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadload.functions.columns import JSON_OPTIONS, once
from roadload.plans.storage import require_checkpoint_dir


def _kind(t: Column) -> Column:
    """Kind of a variant value from its type text."""
    return (
        F.when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "int")
        .when(t.rlike(r"^DECIMAL\(\d+,0\)$"), "int")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "frac")
        .when(t == "BOOLEAN", "bool")
        .when(t == "VOID", "null")
        .otherwise("string")
    )


def _child(path: Column, name: Column | str) -> Column:
    n = F.lit(name) if isinstance(name, str) else name
    return F.when(path == "", n).otherwise(F.concat(path, F.lit("."), n))


def _json_path(jpath: Column, key: Column) -> Column:
    """``jpath['key']``: a concrete JSON path one object field deeper."""
    return F.concat(jpath, F.lit("['"), F.replace(key, F.lit("'"), F.lit("\\'")), F.lit("']"))


def exemplar_schema_paths(exemplars: DataFrame) -> DataFrame:
    """One row per leaf of the schema each example document implies.

    Paths join field names with ``.`` and mark array levels with ``[]``; an
    array of scalars (or an array that is always empty) is a leaf ending in
    ``[]``. Objects at one place contribute the union of their fields. Types:
    ``bigint`` for integer literals only, ``double`` once a fraction or
    exponent appears, ``boolean``, and ``string`` for text and for places that
    only ever hold nulls or empty arrays.

    Each step explodes the children of the current level in one generator
    (object fields or array elements), so the plan grows linearly with the
    nesting depth. Elements of an array sit at the array's ``[]`` path, so a
    non-empty array needs no marker of its own. Variants store ``1.0`` as an
    integral decimal, so a number that looks integral is checked against its
    literal text in the document (through its concrete JSON path).
    """
    level = exemplars.select(
        "schema_type", "document", F.lit("").alias("path"), F.lit("$").alias("jpath"), F.parse_json("document").alias("v")
    )
    found = []
    require_checkpoint_dir(exemplars.sparkSession)
    for depth in count(1):  # one step for each level of nesting, until none is left
        if depth % 8 == 0:  # keeps the plan short, however deep a document is
            level = level.checkpoint()
        typed = level.select(
            "schema_type", "document", "path", "jpath", "v", _kind(F.schema_of_variant("v")).alias("kind")
        )
        literal = F.call_function("get_json_object", F.col("document"), F.col("jpath"))
        kind = F.when((F.col("kind") == "int") & literal.rlike("[.eE]"), "frac").otherwise(F.col("kind"))
        items = F.try_variant_get("v", "$", "array<variant>")
        fields = F.map_entries(F.try_variant_get("v", "$", "map<string,variant>"))
        found.append(
            typed.select(
                "schema_type",
                F.when(F.col("kind") == "array", F.concat("path", F.lit("[]"))).otherwise(F.col("path")).alias("path"),
                F.when(F.col("kind") == "object", "composite")
                .when((F.col("kind") == "array") & (F.size(items) == 0), "empty")
                .when(F.col("kind") != "array", kind)
                .alias("kind"),
            ).where(F.col("kind").isNotNull())
        )
        children = (
            F.when(
                F.col("kind") == "object",
                F.transform(
                    fields,
                    lambda e: F.struct(
                        _child(F.col("path"), e["key"]).alias("path"),
                        _json_path(F.col("jpath"), e["key"]).alias("jpath"),
                        e["value"].alias("v"),
                    ),
                ),
            )
            .when(
                F.col("kind") == "array",
                F.transform(
                    items,
                    lambda x, i: F.struct(
                        F.concat(F.col("path"), F.lit("[]")).alias("path"),
                        F.concat(F.col("jpath"), F.lit("["), i.cast("string"), F.lit("]")).alias("jpath"),
                        x.alias("v"),
                    ),
                ),
            )
        )
        level = typed.select("schema_type", "document", F.explode(children).alias("c")).select(
            "schema_type", "document", "c.path", "c.jpath", "c.v"
        )
        if level.isEmpty():
            break
    leaves = found[0]
    for f in found[1:]:
        leaves = leaves.unionByName(f)
    kinds = leaves.groupBy("schema_type", "path").agg(F.collect_set("kind").alias("k"))

    def has(k: str) -> Column:
        return F.array_contains("k", k)

    typ = (
        F.when(has("string") | (has("bool") & (has("int") | has("frac"))), "string")
        .when(has("frac"), "double")
        .when(has("int"), "bigint")
        .when(has("bool"), "boolean")
        .otherwise("string")
    )
    return kinds.where(~has("composite") & (F.col("path") != "")).select("schema_type", "path", typ.alias("type"))


def infer_exemplar_ddl(exemplars: DataFrame, schema_type: str) -> str:
    """The DDL schema Spark infers from one example document (a bounded, one-row lookup)."""
    doc = exemplars.where(F.col("schema_type") == schema_type).select("document").first()
    if doc is None:
        raise ValueError(f"no exemplar named {schema_type!r}")
    return exemplars.sparkSession.range(1).select(F.schema_of_json(F.lit(doc[0]))).first()[0]


def scan_with_exemplar(lines: DataFrame, exemplars: DataFrame, schema_type: str) -> DataFrame:
    """Parse feed lines with the schema inferred from an example document, fields expanded."""
    ddl = infer_exemplar_ddl(exemplars, schema_type)
    return lines.select("path", "line", F.from_json("value", ddl, JSON_OPTIONS).alias("r")).select(
        "path", "line", "r.*"
    )


def read_values(records: DataFrame, exemplars: DataFrame, schema_type: str) -> DataFrame:
    """What the schema of an example document reads from each line: (path, line, date, is_record, record, n_values).

    ``records`` are parsed lines. ``record`` is JSON text and ``n_values`` the number of scalars in it; both are null
    for a line that is no record. Text fields take only text, so a number or object there reads as null.
    """
    ddl = infer_exemplar_ddl(exemplars, schema_type)
    schema = T.StructType.fromDDL(ddl.removeprefix("STRUCT<").removesuffix(">")) if ddl.startswith("STRUCT<") else None
    if schema is None:
        raise ValueError(f"the exemplar {schema_type!r} is no JSON object")
    value = F.when(F.col("is_record"), F.try_parse_json("value"))
    # A one-element generator keeps the reading from being repeated for each of its uses.
    read = records.select("path", "line", "date", "is_record", F.explode(F.array(_read_as(value, schema))).alias("read"))
    return read.select(
        "path", "line", "date", "is_record", F.when(F.col("is_record"), F.to_json("read")).alias("record"),
        F.when(F.col("is_record"), _scalars(F.col("read"), schema)).cast("long").alias("n_values"),
    )


def _read_as(value: Column, kind: T.DataType) -> Column:
    """A variant as the given type; a value of another kind is null."""
    if isinstance(kind, T.StructType):
        def read(found: Column) -> Column:
            return F.when(found.isNotNull(), F.struct(*[_read_as(found[x.name], x.dataType).alias(x.name) for x in kind]))

        return once(F.try_variant_get(value, "$", "map<string,variant>"), read)
    if isinstance(kind, T.ArrayType):
        return F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda x: _read_as(x, kind.elementType))
    name = kind.simpleString()

    def fitting(value: Column) -> Column:
        found = F.schema_of_variant(value)
        number = found.startswith("DECIMAL") | found.isin("BIGINT", "DOUBLE", "FLOAT")
        fits = {"string": found == "STRING", "boolean": found == "BOOLEAN", "bigint": found == "BIGINT"}
        return F.when(fits.get(name, number), F.try_variant_get(value, "$", name))

    return once(value, fitting)


def _scalars(value: Column, kind: T.DataType) -> Column:
    """How many scalars that are not null a value holds at any depth."""
    if isinstance(kind, T.StructType):
        counts = [_scalars(value.getField(x.name), x.dataType) for x in kind]
        return reduce(add, counts, F.lit(0))
    if isinstance(kind, T.ArrayType):
        total = F.aggregate(value, F.lit(0), lambda n, x: n + _scalars(x, kind.elementType))
        return F.coalesce(total, F.lit(0))
    return value.isNotNull().cast("int")
