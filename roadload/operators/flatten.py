"""Unnesting the feeds: temperature sensors, notifications, patch and waveform trees.

All flattening is ``posexplode`` over the declared arrays, so a null or empty
list at any level removes that branch (``keep_empty`` switches the sibling
lists -- temperatures, notifications -- to the outer form). Positions are
0-based list positions, used later to pick one row repeatably.

Two sibling lists of a record (temperature sensors and axles; notifications
and axles) are exploded as a cross product, which is how the flat tables are defined.
Staging only ever keeps the row from the first sibling position, so the
staging entry points explode just that first element: the same result without
materialising the cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadload.functions.columns import non_null_count, size_or_null


def _explode(df: DataFrame, arr: Column, pos: str, val: str, outer: bool = False) -> DataFrame:
    gen = F.posexplode_outer(arr) if outer else F.posexplode(arr)
    return df.select("*", gen.alias(pos, val))


def explode_temperatures(records: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """One row per temperature sensor of each vehicle record.

    ``records`` is the output of ``parse_feed`` with the vehicle schema.
    """
    df = records.where("is_record").select(
        "path", "line", "date", F.col("r.bvrId").alias("bvrId"), F.col("r.temperatureRecordIds").alias("_t")
    )
    df = _explode(df, F.col("_t"), "sensor_pos", "_s", keep_empty)
    return df.select(
        "path",
        "line",
        "date",
        "bvrId",
        "sensor_pos",
        F.col("_s.serialNumber").alias("temperatureRecordIds_sn"),
        F.col("_s.stripesTemperature").alias("stripesTemperature"),
    )


def explode_notifications(records: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """One row per notification of each sensor record, fields exactly as sent."""
    df = records.where("is_record").select(
        "path", "line", "date", F.col("r.bvrId").alias("bvrId"), F.col("r.notifications").alias("_n")
    )
    df = _explode(df, F.col("_n"), "notification_pos", "_m", keep_empty)
    return df.select(
        "path",
        "line",
        "date",
        "bvrId",
        "notification_pos",
        F.col("_m.notificationType").alias("notificationType"),
        F.col("_m.title").alias("title"),
        F.col("_m.message").alias("message"),
    )


FLAT_VEHICLE_COLUMNS = [
    "path", "line", "date", "temp_pos", "axle_pos", "wheel_pos", "patch_pos",
    "bvrId", "laneId", "speed", "startTime", "vdrId", "weight",
    "temperatureRecordIds_sn", "stripesTemperature", "wheelPosition",
    "patch_weight", "patch_length", "patch_width", "axleCount", "axle_index",
]


def flatten_vehicle_patches(
    records: DataFrame, *, first_sensor_only: bool = False, keep_empty: bool = False, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Temperature sensors crossed with every axle, wheel and patch of each vehicle record.

    ``first_sensor_only`` explodes only the first temperature sensor; staging
    uses it because deduplication keeps the lowest sensor position anyway.
    ``extra`` carries further columns of ``records`` (such as a line digest).
    """
    temps = F.col("r.temperatureRecordIds")
    if first_sensor_only:
        temps = F.slice(temps, 1, 1)
    df = records.where("is_record").select(
        "path",
        "line",
        "date",
        *extra,
        F.col("r.bvrId").alias("bvrId"),
        F.col("r.laneId").alias("laneId"),
        F.col("r.speed.value").alias("speed"),
        F.col("r.startTime").alias("startTime"),
        F.col("r.vdrId").alias("vdrId"),
        F.col("r.weight.value").alias("weight"),
        F.col("r.axleCount").alias("axleCount"),
        temps.alias("_temps"),
        F.col("r.axles").alias("_axles"),
    )
    df = _explode(df, F.col("_temps"), "temp_pos", "_t", keep_empty)
    df = _explode(df, F.col("_axles"), "axle_pos", "_a")
    df = _explode(df, F.col("_a.wheels"), "wheel_pos", "_w")
    df = _explode(df, F.col("_w.patches"), "patch_pos", "_p")
    return df.select(
        "path",
        "line",
        "date",
        "temp_pos",
        "axle_pos",
        "wheel_pos",
        "patch_pos",
        "bvrId",
        "laneId",
        "speed",
        "startTime",
        "vdrId",
        "weight",
        F.col("_t.serialNumber").alias("temperatureRecordIds_sn"),
        F.col("_t.stripesTemperature").alias("stripesTemperature"),
        F.col("_w.wheelPosition").alias("wheelPosition"),
        F.col("_p.weight.value").alias("patch_weight"),
        F.col("_p.length.value").alias("patch_length"),
        F.col("_p.width.value").alias("patch_width"),
        "axleCount",
        F.col("_a.index").alias("axle_index"),
        *extra,
    )


FLAT_SENSOR_COLUMNS = [
    "path", "line", "date", "notification_pos", "axle_pos", "wheel_pos", "cluster_pos", "channel_pos",
    "bvrId", "num_patch_clusters", "channelNumber", "def_pos", "def_neg", "defData",
    "notificationType", "title", "message", "num_axles", "serialNumber",
]


def waveform_text(data: Column | str) -> Column:
    """The waveform as text; distinct sample lists give distinct texts (-0.0 is kept)."""
    d = F.col(data) if isinstance(data, str) else data
    return d.cast("string")


def channel_rows(records: DataFrame, head: list, extra: tuple[str, ...] = ()) -> DataFrame:
    """Explode axles, wheels, clusters and deflection channels below ``head`` columns."""
    df = records.select(*head, *extra, F.col("r.bvrId").alias("bvrId"), F.col("r.vehicleAxles").alias("_axles"))
    df = _explode(df, F.col("_axles"), "axle_pos", "_a")
    df = _explode(df, F.col("_a.wheels"), "wheel_pos", "_w")
    df = _explode(df, F.col("_w.patchClusters"), "cluster_pos", "_c")
    df = _explode(df, F.col("_c.deflectionResult.cummulativeDeflection"), "channel_pos", "_h")
    return df


def flatten_sensor_deflections(
    records: DataFrame,
    *,
    first_notification_only: bool = False,
    keep_empty: bool = False,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Notifications crossed with every axle, wheel, cluster and channel of each sensor record.

    ``num_axles`` is the number of wheels on the row's axle and
    ``num_patch_clusters`` the number of clusters on its wheel, as the staged
    table has always named them. ``def_pos`` / ``def_neg`` are the largest and
    smallest non-null samples (null if none).
    """
    notes = F.col("r.notifications")
    if first_notification_only:
        notes = F.slice(notes, 1, 1)
    df = channel_rows(
        records.where("is_record"), ["path", "line", "date", notes.alias("_notes")], extra
    )
    df = _explode(df, F.col("_notes"), "notification_pos", "_m", keep_empty)
    data = F.col("_h.data")
    return df.select(
        "path",
        "line",
        "date",
        "notification_pos",
        "axle_pos",
        "wheel_pos",
        "cluster_pos",
        "channel_pos",
        "bvrId",
        size_or_null("_w.patchClusters").alias("num_patch_clusters"),
        F.col("_h.channelNr").alias("channelNumber"),
        F.array_max(data).alias("def_pos"),
        F.array_min(data).alias("def_neg"),
        waveform_text(data).alias("defData"),
        F.col("_m.notificationType").alias("notificationType"),
        F.col("_m.title").alias("title"),
        F.col("_m.message").alias("message"),
        size_or_null("_a.wheels").alias("num_axles"),
        F.col("_h.serialNr").alias("serialNumber"),
        *extra,
    )


def waveform_extrema(records: DataFrame, *, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per recorded waveform with its extrema and sample counts.

    No notification cross product: each deflection channel appears once per
    record line.
    """
    df = channel_rows(records.where("is_record"), ["path", "line", "date"], extra)
    data = F.col("_h.data")
    return df.select(
        "path",
        "line",
        "date",
        "bvrId",
        "axle_pos",
        "wheel_pos",
        "cluster_pos",
        "channel_pos",
        size_or_null("_a.wheels").alias("num_axles"),
        size_or_null("_w.patchClusters").alias("num_patch_clusters"),
        F.col("_h.serialNr").alias("serialNumber"),
        F.col("_h.channelNr").alias("channelNumber"),
        F.array_max(data).alias("def_pos"),
        F.array_min(data).alias("def_neg"),
        size_or_null(data).alias("n_samples"),
        non_null_count(data).alias("n_valid"),
        *extra,
    )


def flatten_sensor_clusters(records: DataFrame, *, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per patch cluster: its channels' serials and numbers, extrema over all channels.

    The coarser sensor layout: no notifications, and one row per cluster
    rather than per channel. Null samples, null channels and null waveforms
    are skipped by the extrema; ``n_samples`` counts the non-null samples.
    """
    df = records.where("is_record").select(
        "path", "line", "date", *extra, F.col("r.bvrId").alias("bvrId"), F.col("r.vehicleAxles").alias("_axles")
    )
    df = _explode(df, F.col("_axles"), "axle_pos", "_a")
    df = _explode(df, F.col("_a.wheels"), "wheel_pos", "_w")
    df = _explode(df, F.col("_w.patchClusters"), "cluster_pos", "_c")
    chans = F.coalesce(F.col("_c.deflectionResult.cummulativeDeflection"), F.array())
    samples = F.flatten(
        F.transform(chans, lambda h: F.coalesce(F.filter(h["data"], lambda x: x.isNotNull()), F.array()))
    )
    return df.select(
        "path",
        "line",
        "date",
        "bvrId",
        "axle_pos",
        "wheel_pos",
        "cluster_pos",
        size_or_null("_a.wheels").alias("num_axles"),
        size_or_null("_w.patchClusters").alias("num_patch_clusters"),
        F.transform(chans, lambda h: h["serialNr"]).alias("serialNumbers"),
        F.transform(chans, lambda h: h["channelNr"]).alias("channelNumbers"),
        F.array_max(samples).alias("def_pos"),
        F.array_min(samples).alias("def_neg"),
        F.size(samples).cast("bigint").alias("n_samples"),
        *extra,
    )


def flatten_force_records(records: DataFrame, *, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per force record under axles, wheels and clusters; ``bvrId`` is the line's ``id``."""
    df = records.where("is_record").select(
        "path", "line", "date", *extra, F.col("r.id").alias("bvrId"), F.col("r.vehicleAxles").alias("_axles")
    )
    df = _explode(df, F.col("_axles"), "axle_pos", "_a")
    df = _explode(df, F.col("_a.wheels"), "wheel_pos", "_w")
    df = _explode(df, F.col("_w.patchClusters"), "cluster_pos", "_c")
    df = _explode(df, F.col("_c.forceRecords"), "record_pos", "_f")
    return df.select(
        "path",
        "line",
        "date",
        "bvrId",
        "axle_pos",
        "wheel_pos",
        "cluster_pos",
        "record_pos",
        F.col("_f.area").alias("area"),
        F.col("_f.serialNumber").alias("serialNumber_bvr"),
        *extra,
    )


# One row per notification of every sensor record line, in SQL over the feed table.
SENSOR_NOTIFICATIONS_SQL = """
WITH rec AS (
  SELECT path, line, value FROM sensor_feed
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), n AS (
  SELECT path, line, value,
         unnest(range(CAST(json_array_length(value, '$.notifications') AS BIGINT))) AS i
  FROM rec WHERE json_type(value, '$.notifications') = 'ARRAY'
)
SELECT path, line,
  TRY_CAST(NULLIF(regexp_extract(path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2), '') AS DATE) AS date,
  json_extract_string(value, '$.bvrId') AS bvrId,
  CAST(i AS INTEGER) AS notification_pos,
  json_extract_string(value, '$.notifications[' || i || '].notificationType') AS notificationType,
  json_extract_string(value, '$.notifications[' || i || '].title') AS title,
  json_extract_string(value, '$.notifications[' || i || '].message') AS message
FROM n
"""

# One row per temperature sensor of every vehicle record line, in SQL over the feed table.
VEHICLE_TEMPERATURES_SQL = """
WITH rec AS (
  SELECT path, line, value FROM vehicle_feed
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), t AS (
  SELECT path, line, value,
         unnest(range(CAST(json_array_length(value, '$.temperatureRecordIds') AS BIGINT))) AS i
  FROM rec WHERE json_type(value, '$.temperatureRecordIds') = 'ARRAY'
)
SELECT path, line,
  TRY_CAST(NULLIF(regexp_extract(path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2), '') AS DATE) AS date,
  json_extract_string(value, '$.bvrId') AS bvrId,
  CAST(i AS INTEGER) AS sensor_pos,
  json_extract_string(value, '$.temperatureRecordIds[' || i || '].serialNumber') AS temperatureRecordIds_sn,
  CAST(json_extract(value, '$.temperatureRecordIds[' || i || '].stripesTemperature') AS DOUBLE[]) AS stripesTemperature
FROM t
"""
