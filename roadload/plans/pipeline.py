"""The daily run, backfills and the merged summary table.

A run stages both feeds of its days, validates the staged tables, and joins
them into the summary and the dashboard metrics, writing every table under
its day. All days of a run go through each step together -- ``date`` is part
of every key, so days stay independent -- and each stored table has its days
replaced whole, so rerunning a day (with the same or changed files) leaves
exactly the latest result and never touches other days. Each step reads the
previous step's stored table back, which keeps lineage short and lets a
failed run resume from the last written step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadload.functions.columns import digest, folder_day
from roadload.operators import monitoring, parse, quality, staging, summary
from roadload.operators.flatten import flatten_force_records
from roadload.plans.storage import read_days, replace_days
from roadload.sources.schemas import (
    FEED_SCHEMAS,
    METRICS,
    STAGED_FORCES,
    STAGED_SENSORS,
    STAGED_VEHICLES,
    SUMMARY,
)

QUARANTINE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("feed", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("line", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

STAGE_COUNTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("stage", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)

# The steps of a run; each stores the row counts of what it read and wrote.
STEPS = ("vehicle_staging", "sensor_staging", "vehicle_validation", "sensor_validation", "summary")

# Stored tables: schema and partition columns below the day.
TABLES = {
    "staged_vehicles": (STAGED_VEHICLES, ("axleCount", "axle_index")),
    "staged_sensors": (STAGED_SENSORS, ("num_axles", "serialNumber")),
    "valid_vehicles": (STAGED_VEHICLES, ("axleCount", "axle_index")),
    "valid_sensors": (STAGED_SENSORS, ("num_axles", "serialNumber")),
    "summary": (SUMMARY, ()),
    "latest_summary": (SUMMARY, ()),
    "vehicle_metrics": (METRICS, ()),
    **{f"{step}_counts": (STAGE_COUNTS, ()) for step in STEPS},
    "staged_forces": (STAGED_FORCES, ()),
    "quarantine": (QUARANTINE, ("feed",)),
}


def day_range(start: str, end: str) -> list[str]:
    """Every calendar day from ``start`` to ``end`` inclusive."""
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def select_days(lines: DataFrame, feed: str, days: Iterable[str]) -> DataFrame:
    """The lines of ``feed`` filed in the given day folders (``raw/<feed>/<day>/``, prefixes that reach the scan)."""
    folders = [F.col("path").startswith(f"raw/{feed}/{day}/") for day in days]
    return lines.where(reduce(or_, folders, F.lit(False)))


class Warehouse:
    """The stored tables of one deployment, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._listed: dict[tuple[str, ...], DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, days: Iterable[str] | None = None) -> DataFrame:
        schema, _ = TABLES[table]
        return read_days(self.spark, self.path(table), schema, days)

    def stored(self, table: str, days: Iterable[str]) -> DataFrame:
        """``read`` for the steps of one run: the table's many folders are listed once for all steps, until it is replaced here."""
        key = (table, *days)
        if key not in self._listed:
            self._listed[key] = self.read(table, days)
        return self._listed[key]

    def replace(self, table: str, df: DataFrame, days: Iterable[str]) -> None:
        schema, parts = TABLES[table]
        order = ("bvrId",) if "bvrId" in schema.fieldNames() else ()
        replace_days(df.select(*schema.fieldNames()), self.path(table), days, parts, order)
        self._listed = {key: rows for key, rows in self._listed.items() if key[0] != table}

    def count(self, step: str, days: Iterable[str], **counts: DataFrame) -> None:
        """Store the step's row counts; each of ``counts`` is (date, n), and days without rows count 0."""
        day_rows = self.spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "date DATE")
        self.replace(f"{step}_counts", monitoring.stage_row_counts(counts, day_rows), days)

    def row_counts(self, days: Iterable[str] | None = None) -> DataFrame:
        """The stored row counts of all steps: (date, stage, n_rows)."""
        return reduce(DataFrame.unionByName, (self.read(f"{step}_counts", days) for step in STEPS))


def run_days(
    spark: SparkSession,
    vehicle_lines: DataFrame,
    sensor_lines: DataFrame,
    days: Iterable[str],
    warehouse: Warehouse,
    force_lines: DataFrame | None = None,
) -> DataFrame:
    """Stage, validate and summarize the given days from their own folders; return their summary.

    Each feed's lines of those days are parsed once, with the full declared
    schema, and kept (memory, then disk) for the steps that read them:
    staging, the quarantine of unusable lines and the row counts. Lines that
    are not well formed are written to ``quarantine`` with their reason;
    records with one mistyped field are still staged with that field null.
    Each step stores its row counts per day as it ends.
    """
    days = sorted({str(d) for d in days})
    feeds = {"vehicle": vehicle_lines, "sensor": sensor_lines}
    if force_lines is not None:
        feeds["force"] = force_lines
    records = {
        feed: parse.parse_feed(select_days(lines, feed, days), FEED_SCHEMAS[feed]).persist(StorageLevel.MEMORY_AND_DISK)
        for feed, lines in feeds.items()
    }
    try:
        _run_steps(spark, records, days, warehouse)
    finally:
        for rec in records.values():
            rec.unpersist()
    return warehouse.read("summary", days)


def _run_steps(spark: SparkSession, records: dict[str, DataFrame], days: list[str], warehouse: Warehouse) -> None:
    """Write every table of the days, each step from the stored tables of the one before."""
    bad = None
    for feed, rec in records.items():
        part = rec.select("date", F.lit(feed).alias("feed"), "path", "line", parse.line_reason().alias("reason"), "value")
        bad = part if bad is None else bad.unionByName(part)
    warehouse.replace("quarantine", bad.where(F.col("reason").isNotNull()), days)
    store_staged_vehicles(records["vehicle"], days, warehouse)
    store_staged_sensors(records["sensor"], days, warehouse)
    if "force" in records:
        forces = staging.distinct_line_rows(
            flatten_force_records(records["force"].withColumn("line_digest", digest("value")), extra=("line_digest",)),
            ("axle_pos", "wheel_pos", "cluster_pos", "record_pos"),
        )
        warehouse.replace("staged_forces", forces, days)
    store_valid_vehicles(days, warehouse)
    store_valid_sensors(days, warehouse)
    store_summary(days, warehouse)
    store_metrics(days, warehouse)


def store_staged_vehicles(records: DataFrame, days: list[str], warehouse: Warehouse) -> None:
    """Stage the parsed vehicle records of the days, and count lines, flat rows and staged rows."""
    warehouse.replace("staged_vehicles", staging.stage_vehicle_records(records), days)
    warehouse.count(
        "vehicle_staging",
        days,
        vehicle_lines=monitoring.count_by_day(records),
        vehicle_flat=monitoring.flat_vehicle_count(records),
        vehicle_staged=monitoring.count_by_day(warehouse.stored("staged_vehicles", days)),
    )


def store_staged_sensors(records: DataFrame, days: list[str], warehouse: Warehouse) -> None:
    """Stage the parsed sensor records of the days, and count lines, flat rows and staged rows."""
    warehouse.replace("staged_sensors", staging.stage_sensor_records(records), days)
    warehouse.count(
        "sensor_staging",
        days,
        sensor_lines=monitoring.count_by_day(records),
        sensor_flat=monitoring.flat_sensor_count(records),
        sensor_staged=monitoring.count_by_day(warehouse.stored("staged_sensors", days)),
    )


def store_valid_vehicles(days: list[str], warehouse: Warehouse) -> None:
    """Keep the fully measured vehicles of the stored staged days."""
    # Reading stored rows twice is cheap, so the skew-proof count-and-semi-join plan is used.
    valid = quality.validate_vehicles(warehouse.stored("staged_vehicles", days), by="join")
    warehouse.replace("valid_vehicles", valid, days)
    warehouse.count("vehicle_validation", days, vehicle_valid=monitoring.count_by_day(warehouse.stored("valid_vehicles", days)))


def store_valid_sensors(days: list[str], warehouse: Warehouse) -> None:
    """Keep the waveforms with a real dip of the stored staged days."""
    warehouse.replace("valid_sensors", quality.validate_sensors(warehouse.stored("staged_sensors", days)), days)
    warehouse.count("sensor_validation", days, sensor_valid=monitoring.count_by_day(warehouse.stored("valid_sensors", days)))


def store_summary(days: list[str], warehouse: Warehouse) -> None:
    """Join the stored valid tables of the days into one row per vehicle."""
    valid_v, valid_s = (warehouse.stored(x, days) for x in ("valid_vehicles", "valid_sensors"))
    warehouse.replace("summary", summary.summarize_vehicles(valid_v, valid_s), days)
    summaries = monitoring.count_by_day(warehouse.read("summary", days))
    warehouse.count("summary", days, joined=monitoring.joined_count(valid_v, valid_s), summary=summaries)


def store_metrics(days: list[str], warehouse: Warehouse) -> None:
    """Work out the dashboard's metrics from the stored valid tables of the days."""
    valid_v, valid_s = (warehouse.stored(x, days) for x in ("valid_vehicles", "valid_sensors"))
    warehouse.replace("vehicle_metrics", summary.vehicle_metrics(valid_v, valid_s), days)


def folder_days(*feeds: DataFrame) -> list[str]:
    """The day folders that hold lines of any of the feeds (one small distinct query)."""
    days = None
    for lines in feeds:
        d = lines.select(folder_day("path").alias("date")).where(F.col("date").isNotNull()).distinct()
        days = d if days is None else days.union(d)
    return sorted({r["date"].isoformat() for r in days.distinct().collect()})


def daily_vehicle_summary(
    spark: SparkSession, vehicle_lines: DataFrame, sensor_lines: DataFrame, day: str, warehouse: Warehouse
) -> DataFrame:
    """Run one day from both raw feeds through staging, validation and summary."""
    return run_days(spark, vehicle_lines, sensor_lines, [day], warehouse)


def backfill_days(
    spark: SparkSession,
    vehicle_lines: DataFrame,
    sensor_lines: DataFrame,
    start: str,
    end: str,
    warehouse: Warehouse,
    force_lines: DataFrame | None = None,
    days_at_once: int = 7,
) -> DataFrame:
    """Reprocess every day from ``start`` to ``end`` inclusive, each from its own folders.

    Days outside the range are untouched; days in range without files end up
    with empty tables. Running the same backfill twice stores the same state.
    ``days_at_once`` days go through the steps together, so what a run keeps in
    the cluster's memory does not grow with the range.
    """
    days = day_range(start, end)
    run_day_groups(spark, vehicle_lines, sensor_lines, days, warehouse, force_lines, days_at_once)
    return warehouse.read("summary", days)


def run_day_groups(
    spark: SparkSession,
    vehicle_lines: DataFrame,
    sensor_lines: DataFrame,
    days: list[str],
    warehouse: Warehouse,
    force_lines: DataFrame | None = None,
    days_at_once: int = 7,
) -> None:
    """``run_days`` over any number of days, ``days_at_once`` at a time."""
    for i in range(0, len(days), days_at_once):
        run_days(spark, vehicle_lines, sensor_lines, days[i : i + days_at_once], warehouse, force_lines)


def merge_summary_days(warehouse: Warehouse, new_rows: DataFrame, days: Iterable[str]) -> list:
    """Merge the latest run of some days into the multi-day summary table by ``(date, bvrId)``.

    The run holds every vehicle of its days, so the merge inserts new
    vehicles, replaces changed ones and deletes those no longer present; it
    is applied as a whole-day swap, so readers never see a half-merged day.
    Returns the merge's counts per day (one small row per day) of inserted,
    updated, deleted and unchanged rows, computed before the swap.
    """
    days = sorted({str(d) for d in days})
    cols = SUMMARY.fieldNames()
    # Stored first, so that the comparison and the merge both read it instead of computing it twice.
    warehouse.replace("latest_summary", new_rows, days)
    new_rows = warehouse.read("latest_summary", days)
    old = warehouse.read("summary", days).select("date", "bvrId", F.struct(*cols).alias("_old"))
    new = new_rows.select("date", "bvrId", F.struct(*cols).alias("_new"))
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    same = F.col("_old").eqNullSafe(F.col("_new"))
    stats = (
        old.join(new, ["date", "bvrId"], "full_outer")
        .groupBy("date")
        .agg(
            F.count(F.when(F.col("_old").isNull(), 1)).alias("inserted"),
            F.count(F.when(both & ~same, 1)).alias("updated"),
            F.count(F.when(F.col("_new").isNull(), 1)).alias("deleted"),
            F.count(F.when(both & same, 1)).alias("unchanged"),
        )
        .orderBy("date")
        .collect()
    )
    warehouse.replace("summary", new_rows, days)
    return stats


def upsert_vehicle_summary(
    spark: SparkSession,
    vehicle_lines: DataFrame,
    sensor_lines: DataFrame,
    days: Iterable[str],
    warehouse: Warehouse,
) -> list:
    """Rerun the given days from their folders and merge their summaries into the summary table."""
    days = sorted({str(d) for d in days})
    return merge_summary_days(warehouse, summaries_of(vehicle_lines, sensor_lines, days), days)


def summaries_of(vehicle_lines: DataFrame, sensor_lines: DataFrame, days: Iterable[str]) -> DataFrame:
    """The vehicle summaries of the given days, computed from the lines in their folders."""
    days = list(days)
    valid_v = quality.validate_vehicles(staging.stage_vehicles(select_days(vehicle_lines, "vehicle", days)))
    return summary.summarize_vehicles(valid_v, quality.valid_sensors_of(select_days(sensor_lines, "sensor", days)))


def late_files(files: DataFrame, run_hour: int = 7) -> DataFrame:
    """``path`` and day (``date``) of vehicle and sensor files that landed after their day's run.

    The run of a day starts at ``run_hour`` UTC on the day after it.
    """
    listed = files.where(F.col("feed").isin("vehicle", "sensor")).select("path", folder_day("path").alias("date"), "landed_at")
    run_at = (F.unix_date("date").cast("bigint") * 24 + 24 + run_hour) * 3_600_000_000
    return listed.where(F.unix_micros("landed_at") > run_at).select("path", "date")


def restate_late_days(
    vehicle_lines: DataFrame, sensor_lines: DataFrame, late: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Rerun the days of the ``late`` files, replace their stored summaries and return every vehicle that differs.

    ``late`` comes from ``late_files``. Days without a late file are neither computed nor written. One row per vehicle
    and day whose summary was ``added``, ``removed`` or ``changed``; numbers within 1e-9 of each other are equal.
    """
    days = [str(r["date"]) for r in late.select("date").distinct().collect()]  # at most one row per calendar day
    before = warehouse.read("summary", days)  # names the files of the version that is current now
    warehouse.replace("summary", summaries_of(vehicle_lines, sensor_lines, days), days)
    key, rest = ["date", "bvrId"], [f for f in SUMMARY if f.name not in ("date", "bvrId")]
    old = before.select(*key, F.struct(*[f.name for f in rest]).alias("old"))
    new = warehouse.read("summary", days).select(*key, F.struct(*[f.name for f in rest]).alias("new"))
    differs = reduce(or_, (_differs(F.col("old")[f.name], F.col("new")[f.name], f.dataType) for f in rest))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed")
    shown = [F.col(f"{x}.{c}").alias(f"{x}_{c}") for c in ("average_wheel_weight", "deflection") for x in ("old", "new")]
    return old.join(new, key, "full_outer").select(*key, change.alias("change"), *shown).where(F.col("change").isNotNull())


def _differs(a: Column, b: Column, kind: T.DataType) -> Column:
    """Whether two values differ; nulls are equal, and so are numbers within 1e-9 of the larger one."""
    if isinstance(kind, T.ArrayType):
        pairs = F.zip_with(a, b, lambda x, y: _differs(x, y, kind.elementType))
        return ~a.eqNullSafe(b) & F.coalesce((F.size(a) != F.size(b)) | F.exists(pairs, lambda x: x), F.lit(True))
    if isinstance(kind, T.DoubleType):
        return ~a.eqNullSafe(b) & F.coalesce(F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(True))
    return ~a.eqNullSafe(b)
