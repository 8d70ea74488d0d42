"""Parsing raw feed lines with declared schemas.

Input is a frame of feed lines ``(path, line, value)``; the day of a line is
the ``yyyy-mm-dd`` folder in its path, never a timestamp inside the record.
Parsing is a narrow, per-row projection: no shuffle, and the JSON reader only
materialises the fields of the schema it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadload.functions.columns import (
    digest,
    folder_day,
    is_blank,
    is_json_object,
    non_null_count,
    parse_failed,
    parse_json,
    size_or_null,
)
from roadload.sources.schemas import FEED_SCHEMAS


# The single day all lines are dated with when folders are pooled.
POOLED_DAY = "1970-01-01"


def parse_feed(lines: DataFrame, ddl: str, *, with_digest: bool = False, pool_days: bool = False) -> DataFrame:
    """Add ``date``, ``is_blank``, ``is_record``, ``well_formed`` and the record ``r``.

    ``r`` is null for lines that are not one JSON object. For records, a field
    that does not fit its declared type is null while the others stand, and
    ``well_formed`` is false. With ``with_digest`` a content digest of the line
    is kept, so identical lines can later be counted once. With ``pool_days``
    every line gets the same ``date``, as if all sat in one folder.
    """
    parsed = parse_json("value", ddl)
    day = F.lit(POOLED_DAY).cast("date") if pool_days else folder_day("path")
    cols = [
        "path",
        "line",
        "value",
        day.alias("date"),
        # Parsed inside a one-element generator: predicates on the record
        # cannot be pushed below it, so each line is parsed exactly once.
        F.explode_outer(F.array(parsed)).alias("_p"),
    ]
    if with_digest:
        cols.append(digest("value").alias("line_digest"))
    df = lines.select(*cols)
    # Generated for the same reason: every field of ``r`` depends on it, and it reads the line's text again.
    df = df.select("*", F.explode(F.array(is_json_object("value", "_p"))).alias("is_record"))
    return df.select(
        *[c for c in df.columns if c not in ("_p", "is_record")],
        is_blank("value").alias("is_blank"),
        "is_record",
        (F.col("is_record") & ~parse_failed("_p")).alias("well_formed"),
        F.when(F.col("is_record"), F.col("_p")).alias("r"),
    )


def parse_vehicle_records(lines: DataFrame) -> DataFrame:
    """One row per vehicle line: its day, whether it is a usable record, and key fields."""
    p = parse_feed(lines, FEED_SCHEMAS["vehicle"])
    return p.select(
        "path",
        "line",
        "date",
        "is_record",
        "well_formed",
        F.col("r.bvrId").alias("bvrId"),
        F.col("r.axleCount").alias("axleCount"),
        F.col("r.startTime").alias("startTime"),
        F.col("r.metrologicalId").alias("metrologicalId"),
        F.col("r.laneId").alias("laneId"),
        F.col("r.weight.value").alias("weight"),
        F.col("r.speed.value").alias("speed"),
        size_or_null("r.axles").alias("n_axles"),
        size_or_null("r.temperatureRecordIds").alias("n_temperature_sensors"),
    )


def parse_sensor_records(lines: DataFrame) -> DataFrame:
    """One row per sensor line, with the sizes of its nested contents.

    ``n_waveforms`` counts deflection channels over all axles, wheels and
    clusters and ``n_samples`` their non-null samples; null inner lists count
    as empty, and both are null when ``vehicleAxles`` is missing.
    """
    p = parse_feed(lines, FEED_SCHEMAS["sensor"])
    channels = F.flatten(
        F.transform(
            F.coalesce(F.flatten(F.transform(
                "r.vehicleAxles",
                lambda a: F.coalesce(a["wheels"], F.array()),
            )), F.array()),
            lambda w: F.coalesce(
                F.flatten(F.transform(
                    F.coalesce(w["patchClusters"], F.array()),
                    lambda c: F.coalesce(c["deflectionResult"]["cummulativeDeflection"], F.array()),
                )),
                F.array(),
            ),
        )
    )
    axles = F.col("r.vehicleAxles")
    return p.select(
        "path",
        "line",
        "date",
        "is_record",
        "well_formed",
        F.col("r.bvrId").alias("bvrId"),
        F.col("r.id").alias("id"),
        F.col("r.metrologicalId").alias("metrologicalId"),
        F.col("r.startTime").alias("startTime"),
        size_or_null("r.notifications").alias("n_notifications"),
        size_or_null(axles).alias("n_axles"),
        F.when(axles.isNotNull(), F.size(channels).cast("bigint")).alias("n_waveforms"),
        F.when(
            axles.isNotNull(),
            F.aggregate(
                channels,
                F.lit(0).cast("bigint"),
                lambda acc, ch: acc + non_null_count(ch["data"]).cast("bigint"),
            ),
        ).alias("n_samples"),
    )


def line_reason() -> "F.Column":
    """Why a parsed line is unusable, or null when it is a well-formed record.

    ``blank`` (empty or white space), ``malformed`` (not valid JSON, such as a
    cut-short line), ``not_object`` (valid JSON but not an object) or
    ``type_mismatch`` (an object with a field that does not fit the declared
    schema). An empty object is well formed.
    """
    return (
        F.when(F.col("is_blank"), "blank")
        .when(F.col("well_formed"), F.lit(None).cast("string"))
        .when(F.col("is_record"), "type_mismatch")
        .when(F.try_parse_json("value").isNull(), "malformed")
        .otherwise("not_object")
    )


def classify_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Each line of a feed with the reason it is unusable (null if well formed)."""
    p = parse_feed(lines, FEED_SCHEMAS[feed])
    return p.select(
        F.lit(feed).alias("feed"), "path", "line", "date", line_reason().alias("reason"), "value",
        "is_record", "well_formed",
    )


def quarantine_bad_lines(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every line of the given feeds that is not a well-formed record, with its reason."""
    out = None
    for feed, lines in feeds.items():
        bad = classify_lines(lines, feed).where(F.col("reason").isNotNull()).select(
            "feed", "path", "line", "date", "reason", "value"
        )
        out = bad if out is None else out.unionByName(bad)
    return out
