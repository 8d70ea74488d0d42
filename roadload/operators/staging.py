"""Staging: raw feed lines to the deduplicated staged tables.

Deduplication keeps, per key, the row lowest in (list positions, remaining
columns in table order, nulls first). It is written as a grouped
``min(struct(...))``: Spark aggregates partially before the shuffle, so
repeated lines and a hot key collapse map-side instead of landing whole in
one task, and the kept row does not depend on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadload.operators.flatten import (
    flatten_force_records,
    flatten_sensor_clusters,
    flatten_sensor_deflections,
    flatten_vehicle_patches,
)
from roadload.operators.parse import parse_feed
from roadload.sources.schemas import (
    FEED_SCHEMAS,
    SENSOR_STAGE_DDL,
    STAGED_SENSOR_COLUMNS,
    STAGED_VEHICLE_COLUMNS,
    VEHICLE_STAGE_DDL,
)

VEHICLE_KEY = ("date", "bvrId", "axleCount", "patch_weight")
VEHICLE_POSITIONS = ("temp_pos", "axle_pos", "wheel_pos", "patch_pos")
SENSOR_KEY = ("date", "bvrId", "num_axles", "serialNumber", "defData")
SENSOR_POSITIONS = ("notification_pos", "axle_pos", "wheel_pos", "cluster_pos", "channel_pos")


def keep_lowest(df: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``key`` (nulls equal): the row lowest in ``order``, nulls first.

    ``columns`` is the output column list; columns not in ``key`` or ``order``
    are taken from the kept row too.
    """
    payload = [c for c in columns if c not in key and c not in order]
    best = F.min(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *payload)).alias("_best")
    kept = df.groupBy(*key).agg(best)
    order_names = {c: f"o{i}" for i, c in enumerate(order)}
    out = []
    for c in columns:
        if c in key:
            out.append(F.col(c))
        elif c in order_names:
            out.append(F.col(f"_best.{order_names[c]}").alias(c))
        else:
            out.append(F.col(f"_best.{c}").alias(c))
    return kept.select(*out)


def _remaining(columns: Sequence[str], key: Sequence[str]) -> list[str]:
    return [c for c in columns if c not in key]


def dedup_vehicle_patches(flat: DataFrame, key: Sequence[str] = VEHICLE_KEY) -> DataFrame:
    """Staged vehicle rows: one per ``(date, bvrId, axleCount, patch_weight)``.

    Two real patches of equal weight on one vehicle merge under the default
    key, which later fails the vehicle's completeness check; pass another key
    (for example with ``axle_index`` and ``wheelPosition``) to keep both.
    """
    order = [*VEHICLE_POSITIONS, *_remaining(STAGED_VEHICLE_COLUMNS, key)]
    return keep_lowest(flat, key, order, STAGED_VEHICLE_COLUMNS)


def dedup_sensor_waveforms(flat: DataFrame, key: Sequence[str] = SENSOR_KEY) -> DataFrame:
    """Staged sensor rows: one per ``(date, bvrId, num_axles, serialNumber, defData)``.

    The channel is not part of the key: equal waveforms of one serial on one
    vehicle collapse to the lowest position.
    """
    order = [*SENSOR_POSITIONS, *_remaining(STAGED_SENSOR_COLUMNS, key)]
    return keep_lowest(flat, key, order, STAGED_SENSOR_COLUMNS)


def stage_vehicle_records(records: DataFrame, *, key: Sequence[str] = VEHICLE_KEY, keep_empty: bool = False) -> DataFrame:
    """Parsed vehicle records (``parse_feed`` with ``VEHICLE_STAGE_DDL``) to staged rows.

    Only the first temperature sensor is exploded: the kept row always comes
    from the lowest sensor position, so the full sensor cross product would be
    thrown away by the deduplication. A ``key`` with a temperature column keeps
    every sensor.
    """
    first_only = not {"temperatureRecordIds_sn", "stripesTemperature"} & {*key}
    flat = flatten_vehicle_patches(records, first_sensor_only=first_only, keep_empty=keep_empty)
    return dedup_vehicle_patches(flat, key)


def stage_vehicles(
    lines: DataFrame, *, key: Sequence[str] = VEHICLE_KEY, keep_empty: bool = False, pool_days: bool = False
) -> DataFrame:
    """Raw vehicle lines to staged tyre-patch rows, per day folder (``pool_days`` ignores the folders)."""
    records = parse_feed(lines, VEHICLE_STAGE_DDL, pool_days=pool_days)
    return stage_vehicle_records(records, key=key, keep_empty=keep_empty)


def stage_sensor_records(
    records: DataFrame, *, key: Sequence[str] = SENSOR_KEY, keep_empty: bool = False, only: Column | None = None
) -> DataFrame:
    """Parsed sensor records (``parse_feed`` with ``SENSOR_STAGE_DDL``) to staged waveform rows.

    Only the first notification is exploded, for the same reason as the first
    temperature sensor in vehicle staging, unless ``key`` has a notification
    column.

    ``only`` keeps the waveforms that pass a condition, before they are
    shuffled. It may use key columns, ``def_pos`` and ``def_neg``: equal
    waveforms agree in them, so the result is that of filtering afterwards.
    """
    first_only = not {"notificationType", "title", "message"} & {*key}
    flat = flatten_sensor_deflections(records, first_notification_only=first_only, keep_empty=keep_empty)
    if only is not None:
        flat = flat.where(only)
    return dedup_sensor_waveforms(flat, key)


def stage_sensors(
    lines: DataFrame,
    *,
    key: Sequence[str] = SENSOR_KEY,
    keep_empty: bool = False,
    pool_days: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """Raw sensor lines to staged waveform rows with extrema, per day folder (``only``: see ``stage_sensor_records``)."""
    records = parse_feed(lines, SENSOR_STAGE_DDL, pool_days=pool_days)
    return stage_sensor_records(records, key=key, keep_empty=keep_empty, only=only)


def distinct_line_rows(rows: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Rows of identical lines of one day counted once.

    ``rows`` carries ``date`` and ``line_digest``; identical lines give
    identical rows at identical positions, so one row per
    ``(date, line_digest, *row_key)`` is kept. Partial aggregation removes the
    copies before the shuffle.
    """
    return rows.dropDuplicates(["date", "line_digest", *row_key])


def stage_force_records(lines: DataFrame) -> DataFrame:
    """Raw force lines to one row per contact-area record, keyed by the vehicle id."""
    records = parse_feed(lines, FEED_SCHEMAS["force"], with_digest=True)
    flat = flatten_force_records(records, extra=("line_digest",))
    flat = distinct_line_rows(flat, ("axle_pos", "wheel_pos", "cluster_pos", "record_pos"))
    return flat.select(
        "date", "bvrId", "axle_pos", "wheel_pos", "cluster_pos", "record_pos", "area", "serialNumber_bvr"
    )


def stage_sensor_clusters(lines: DataFrame) -> DataFrame:
    """Raw sensor lines to one row per patch cluster, without notifications."""
    records = parse_feed(lines, SENSOR_STAGE_DDL, with_digest=True)
    flat = flatten_sensor_clusters(records, extra=("line_digest",))
    flat = distinct_line_rows(flat, ("axle_pos", "wheel_pos", "cluster_pos"))
    return flat.select(
        "date", "bvrId", "axle_pos", "wheel_pos", "cluster_pos", "num_axles", "num_patch_clusters",
        "serialNumbers", "channelNumbers", "def_pos", "def_neg", "n_samples",
    )
