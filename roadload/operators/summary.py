"""Joining the two feeds into one row per vehicle and day.

Defined literally, the summary joins every valid patch row with every valid
waveform row of a vehicle (patches x waveforms rows) and then averages.
Every filter and average reads one side only, so here each side is filtered
and aggregated on its own -- partial aggregation shrinks it to one row per
vehicle before any shuffle -- and the two per-vehicle rows are joined 1:1. The results are the
same up to floating-point summation order, and the join no longer grows with
the product of the two sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadload.functions.columns import iso_utc_date, kmh, round_half_up
from roadload.sources.schemas import METRIC_COLUMNS, SUMMARY_COLUMNS

VEHICLE_KEY = ("date", "bvrId")

# The vehicle row that supplies start time, axle count and temperature profile.
FIRST_ROW_ORDER = ("axle_index", "wheelPosition", "patch_weight", "axleCount")


def vehicle_side(valid_vehicles: DataFrame, key: Sequence[str] = VEHICLE_KEY) -> DataFrame:
    """Per vehicle: mean speed, mean gross weight, mean patch weight and the first row's fields.

    Only rows with speed, weight and a temperature list (NaN and empty lists
    pass) count; null ids never match.
    """
    rows = valid_vehicles.where(
        F.col("bvrId").isNotNull()
        & F.col("speed").isNotNull()
        & F.col("weight").isNotNull()
        & F.col("stripesTemperature").isNotNull()
    )
    first = F.min(
        F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(FIRST_ROW_ORDER)], "startTime", "stripesTemperature")
    )
    return rows.groupBy(*key).agg(
        F.avg("speed").alias("_speed"),
        F.avg("weight").alias("_weight"),
        F.avg("patch_weight").alias("_patch_weight"),
        first.alias("_first"),
    )


def sensor_side(valid_sensors: DataFrame, key: Sequence[str] = VEHICLE_KEY) -> DataFrame:
    """Per vehicle: mean, minimum and maximum of the waveform minima with both extrema present."""
    rows = valid_sensors.where(
        F.col("bvrId").isNotNull() & F.col("def_neg").isNotNull() & F.col("def_pos").isNotNull()
    )
    return rows.groupBy(*key).agg(
        F.avg("def_neg").alias("_def_mean"),
        F.min("def_neg").alias("_def_min"),
        F.max("def_neg").alias("_def_max"),
    )


def _joined(valid_vehicles: DataFrame, valid_sensors: DataFrame, key: Sequence[str]) -> DataFrame:
    return vehicle_side(valid_vehicles, key).join(sensor_side(valid_sensors, key), list(key), "inner")


def summarize_vehicles(valid_vehicles: DataFrame, valid_sensors: DataFrame) -> DataFrame:
    """The per-vehicle summary: speed (km/h), gross weight, mean deflection, temperature profile.

    ``average_wheel_weight`` is the mean *gross* weight, as the summary has
    always defined it; ``vehicle_metrics`` carries the true wheel weight.
    ``average_stripes_temperature`` is the first row's stripe list, not a mean.
    """
    j = _joined(valid_vehicles, valid_sensors, VEHICLE_KEY)
    return j.select(
        "date",
        "bvrId",
        F.col("_first.startTime").alias("record_time"),
        F.col("_first.o3").alias("axleCount"),
        round_half_up(kmh("_speed"), 1).alias("average_speed"),
        round_half_up("_weight", 2).alias("average_wheel_weight"),
        F.col("_def_mean").alias("deflection"),
        F.col("_first.stripesTemperature").alias("average_stripes_temperature"),
    ).select(*SUMMARY_COLUMNS)


def summarize_by_bvr(valid_vehicles: DataFrame, valid_sensors: DataFrame) -> DataFrame:
    """The summary keyed by vehicle id alone, dated by the measurement's UTC day."""
    j = _joined(valid_vehicles, valid_sensors, ("bvrId",))
    return j.select(
        "bvrId",
        iso_utc_date(F.col("_first.startTime")).alias("event_date"),
        F.col("_first.startTime").alias("record_time"),
        F.col("_first.o3").alias("axleCount"),
        round_half_up(kmh("_speed"), 1).alias("average_speed"),
        round_half_up("_weight", 2).alias("average_wheel_weight"),
        F.col("_def_mean").alias("deflection"),
        F.col("_first.stripesTemperature").alias("average_stripes_temperature"),
    )


def vehicle_metrics(valid_vehicles: DataFrame, valid_sensors: DataFrame) -> DataFrame:
    """The dashboard's per-vehicle metrics over the same two sides as the summary.

    ``average_GVW`` is the gross weight, ``average_wheel_weight`` the mean
    patch (tyre) load, and ``deflection_min`` / ``deflection_max`` the deepest
    and the shallowest waveform minimum.
    """
    j = _joined(valid_vehicles, valid_sensors, VEHICLE_KEY)
    return j.select(
        "date",
        "bvrId",
        F.col("_first.o3").alias("axleCount"),
        round_half_up("_weight", 2).alias("average_GVW"),
        round_half_up(kmh("_speed"), 1).alias("average_speed"),
        round_half_up("_patch_weight", 2).alias("average_wheel_weight"),
        F.col("_def_mean").alias("deflection_mean"),
        F.col("_def_min").alias("deflection_min"),
        F.col("_def_max").alias("deflection_max"),
    ).select(*METRIC_COLUMNS)


def patch_waveform_pairs(valid_vehicles: DataFrame, valid_sensors: DataFrame) -> DataFrame:
    """The raw many-to-many join of valid patch rows and valid waveform rows.

    Kept for audits and for the daily row counts; its size is
    patches x waveforms per vehicle, so summaries never go through it.
    """
    v = valid_vehicles.where(F.col("bvrId").isNotNull()).select(
        "date", "bvrId", "startTime", "axleCount", "speed", "stripesTemperature", "weight"
    )
    s = valid_sensors.where(F.col("bvrId").isNotNull()).select("date", "bvrId", "def_pos", "def_neg")
    return v.join(s, ["date", "bvrId"], "inner").select(
        "date", "bvrId", "startTime", "axleCount", "speed", "stripesTemperature", "weight", "def_pos", "def_neg"
    )
