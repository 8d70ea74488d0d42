"""Data-quality rules: complete vehicles, real dips, and consistency reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadload.operators.staging import stage_sensors
from roadload.sources.schemas import STAGED_SENSOR_COLUMNS, STAGED_VEHICLE_COLUMNS

# Defaults of the daily checks: axle classes 1 to 6 are judged, a
# complete axle has two wheels with two patches (four staged rows), and a real
# dip goes strictly below -0.02 on axles reporting one or two wheels.
AXLE_COUNTS = (1, 2, 3, 4, 5, 6)
RECORDS_PER_AXLE = 4
DEFLECTION_THRESHOLD = -0.02
WHEEL_COUNTS = (1, 2)

GROUP = ("date", "bvrId", "axleCount")


def vehicle_completeness(
    staged: DataFrame,
    *,
    axle_counts: Sequence[int] = AXLE_COUNTS,
    records_per_axle: int = RECORDS_PER_AXLE,
) -> DataFrame:
    """Expected against actual staged rows per ``(date, bvrId, axleCount)``.

    Null ids are left out; a null axle count forms its own group and is never
    valid. All axle classes are judged in one pass.
    """
    counts = staged.where(F.col("bvrId").isNotNull()).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("actual_records"))
    expected = (F.col("axleCount") * F.lit(records_per_axle)).cast("int")
    return counts.select(
        *GROUP,
        expected.alias("expected_records"),
        "actual_records",
        F.coalesce(
            F.col("axleCount").isin(list(axle_counts)) & (F.col("actual_records") == expected),
            F.lit(False),
        ).alias("valid_vehicle_record"),
    )


def validate_vehicles(
    staged: DataFrame,
    *,
    axle_counts: Sequence[int] = AXLE_COUNTS,
    records_per_axle: int = RECORDS_PER_AXLE,
    by: str = "window",
) -> DataFrame:
    """Keep the staged rows of fully measured vehicles, columns unchanged.

    A vehicle-day-class is kept whole when it has exactly
    ``records_per_axle * axleCount`` rows; all classes are judged in one
    pass, and rows without an id or outside the judged classes are dropped
    first. Two plans give the same rows:

    * ``by="window"`` (default): a window count over ``(date, bvrId,
      axleCount)``. The staged rows are read once and shuffled once, which
      matters when they are computed from raw lines (a second read would parse
      the feed again). A window group is one vehicle's rows of one day.
    * ``by="join"``: counts aggregated partially before their shuffle, then a
      semi-join of the rows with the complete groups. Adaptive execution can
      split a hot key on the row side, so no group lands whole in one task;
      it reads the rows twice, which is cheap when they are a stored table.
    """
    candidates = staged.where(F.col("bvrId").isNotNull() & F.col("axleCount").isin(list(axle_counts)))
    expected = F.col("axleCount") * F.lit(records_per_axle)
    if by == "window":
        n = F.count(F.lit(1)).over(Window.partitionBy(*GROUP))
        return candidates.withColumn("_n", n).where(F.col("_n") == expected).select(*STAGED_VEHICLE_COLUMNS)
    if by != "join":
        raise ValueError("by must be 'window' or 'join'")
    complete = (
        candidates.groupBy(*GROUP)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == expected)
        .select(*GROUP)
    )
    return candidates.join(complete, list(GROUP), "left_semi").select(*STAGED_VEHICLE_COLUMNS)


def dip_passes(
    threshold: float = DEFLECTION_THRESHOLD,
    wheel_counts: Sequence[int] = WHEEL_COUNTS,
    def_neg: Column | str = "def_neg",
    num_axles: Column | str = "num_axles",
) -> Column:
    """The sensor validation predicate; a null minimum fails."""
    low, wheels = (F.col(x) if isinstance(x, str) else x for x in (def_neg, num_axles))
    return F.coalesce((low < F.lit(threshold)) & wheels.isin(list(wheel_counts)), F.lit(False))


def validate_sensors(
    staged: DataFrame,
    *,
    threshold: float = DEFLECTION_THRESHOLD,
    wheel_counts: Sequence[int] = WHEEL_COUNTS,
) -> DataFrame:
    """Keep waveforms with a real dip on axles reporting one or two wheels."""
    return staged.where(dip_passes(threshold, wheel_counts)).select(*STAGED_SENSOR_COLUMNS)


def valid_sensors_of(lines: DataFrame, *, pool_days: bool = False) -> DataFrame:
    """Raw sensor lines to valid waveforms; those without a real dip are dropped before anything is shuffled."""
    return validate_sensors(stage_sensors(lines, pool_days=pool_days, only=dip_passes()))


def sensor_rejections(
    staged: DataFrame,
    *,
    threshold: float = DEFLECTION_THRESHOLD,
    wheel_counts: Sequence[int] = WHEEL_COUNTS,
) -> DataFrame:
    """The staged waveforms sensor validation drops, with the first failing reason."""
    reason = (
        F.when(~F.coalesce(F.col("num_axles").isin(list(wheel_counts)), F.lit(False)), "wheel_count")
        .when(F.col("def_neg").isNull(), "no_samples")
        .otherwise("shallow")
    )
    return staged.where(~dip_passes(threshold, wheel_counts)).select(*STAGED_SENSOR_COLUMNS, reason.alias("reason"))


def _close(a: Column, b: Column, tol: float = 1e-6) -> Column:
    """Equal within ``tol`` of the larger absolute value; false when either side is null."""
    return F.coalesce(F.abs(a - b) <= F.lit(tol) * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def _every(arr: Column, pred) -> Column:
    """True when ``arr`` is non-empty and ``pred`` holds (not null) for every element."""
    return F.coalesce(
        (F.size(arr) > 0) & F.forall(arr, lambda x: F.coalesce(pred(x), F.lit(False))), F.lit(False)
    )


def vehicle_record_checks(records: DataFrame) -> DataFrame:
    """Internal consistency of each well-formed vehicle record.

    ``records`` is ``parse_feed`` output with the full vehicle schema. Weight
    sums are compared within 1e-6 of the larger magnitude; a check whose
    inputs are missing is false, and so is any per-axle check over an empty
    or missing axle list.
    """
    axles = F.col("r.axles")

    def wheel_sum(a):
        return F.aggregate(a["wheels"], F.lit(0.0), lambda acc, w: acc + w["weight"]["value"])

    def patch_mean(w):
        return F.aggregate(w["patches"], F.lit(0.0), lambda acc, p: acc + p["weight"]["value"]) / F.size(w["patches"])

    axle_sum = F.aggregate(axles, F.lit(0.0), lambda acc, a: acc + a["weight"]["value"])
    return records.where("well_formed").select(
        "path",
        "line",
        "date",
        F.col("r.bvrId").alias("bvrId"),
        F.coalesce(F.col("r.axleCount") == F.size(axles), F.lit(False)).alias("axle_count_ok"),
        F.coalesce(F.when(F.size(axles) > 0, _close(F.col("r.weight.value"), axle_sum)), F.lit(False)).alias("gvw_ok"),
        _every(axles, lambda a: F.when(F.size(a["wheels"]) > 0, _close(a["weight"]["value"], wheel_sum(a)))).alias("axles_ok"),
        _every(
            axles,
            lambda a: (F.size(a["wheels"]) > 0)
            & F.forall(
                a["wheels"],
                lambda w: F.coalesce(
                    F.when(F.size(w["patches"]) > 0, _close(w["weight"]["value"], patch_mean(w))), F.lit(False)
                ),
            ),
        ).alias("wheels_ok"),
        _every(
            axles,
            lambda a: (F.size(a["wheels"]) == 2)
            & F.forall(a["wheels"], lambda w: F.coalesce(F.size(w["patches"]) == 2, F.lit(False))),
        ).alias("complete"),
        F.col("r.speed.value").isNotNull().alias("has_speed"),
        F.coalesce(F.size("r.temperatureRecordIds") > 0, F.lit(False)).alias("has_temperatures"),
    )
