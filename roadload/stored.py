"""The staging, validation and summary jobs as steps that store their table.

Each function takes a ``SparkSession`` and the folder of feed tables and writes below a fresh run folder in the shared
checkpoint folder. Staging parses the raw lines and stores its table and row counts; validation reads the stored staged
table, and the summary reads stored valid tables. So a lost executor never costs an earlier step.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadload import jobs
from roadload.operators import sketches
from roadload.operators.parse import parse_feed
from roadload.plans import pipeline
from roadload.plans.pipeline import Warehouse, folder_days, run_day_groups
from roadload.plans.storage import new_run_root, read_days, replace_days
from roadload.sources.feeds import read_feed_table
from roadload.sources.schemas import SENSOR_STAGE_DDL, VEHICLE_STAGE_DDL

_STAGING = {
    "vehicle": (VEHICLE_STAGE_DDL, pipeline.store_staged_vehicles),
    "sensor": (SENSOR_STAGE_DDL, pipeline.store_staged_sensors),
}


def _store(spark: SparkSession, tables_dir: str, table: str, rows: DataFrame, feeds: Iterable[str]) -> DataFrame:
    warehouse = Warehouse(spark, new_run_root(spark, table))
    warehouse.replace(table, rows, folder_days(*(read_feed_table(spark, tables_dir, x) for x in feeds)))
    return warehouse.read(table).select(*rows.columns)


def _staged(spark: SparkSession, tables_dir: str, *feeds: str) -> tuple[Warehouse, list[str]]:
    """A warehouse with the staged tables of every day of the feeds, and those days."""
    warehouse = Warehouse(spark, new_run_root(spark, "-".join(feeds)))
    lines = {x: read_feed_table(spark, tables_dir, x) for x in feeds}
    days = folder_days(*lines.values())
    for feed in feeds:
        ddl, stage = _STAGING[feed]
        records = parse_feed(lines[feed], ddl).drop("value").persist(StorageLevel.MEMORY_AND_DISK)  # staged, then counted
        try:
            stage(records, days, warehouse)
        finally:
            records.unpersist()
    return warehouse, days


def _validated(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, list[str]]:
    """A warehouse with the valid tables of every day, one folder a day, and those days."""
    warehouse = Warehouse(spark, new_run_root(spark, "valid"))
    days = folder_days(*(read_feed_table(spark, tables_dir, x) for x in ("vehicle", "sensor")))
    for table, valid in (("valid_vehicles", jobs.validate_vehicles), ("valid_sensors", jobs.validate_sensors)):
        replace_days(valid(spark, tables_dir), warehouse.path(table), days, sort_by=["bvrId"])
    return warehouse, days


def stage_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the deduplicated tyre-patch rows of every day, with the row counts on the way."""
    return _staged(spark, tables_dir, "vehicle")[0].read("staged_vehicles")


def stage_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the deduplicated waveform rows of every day, with the row counts on the way."""
    return _staged(spark, tables_dir, "sensor")[0].read("staged_sensors")


def stage_force_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the contact-area records of every day."""
    return _store(spark, tables_dir, "staged_forces", jobs.stage_force_records(spark, tables_dir), ["force"])


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the lines of all feeds that are no well-formed record, with the reason."""
    rows = jobs.quarantine_bad_lines(spark, tables_dir)
    return _store(spark, tables_dir, "quarantine", rows, ["vehicle", "sensor", "force"])


def validate_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the staged rows of fully measured vehicles."""
    warehouse, days = _staged(spark, tables_dir, "vehicle")
    pipeline.store_valid_vehicles(days, warehouse)
    return warehouse.read("valid_vehicles")


def validate_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the staged waveforms with a real dip."""
    warehouse, days = _staged(spark, tables_dir, "sensor")
    pipeline.store_valid_sensors(days, warehouse)
    return warehouse.read("valid_sensors")


def summarize_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one row per valid, matched vehicle and day."""
    warehouse, days = _validated(spark, tables_dir)
    pipeline.store_summary(days, warehouse)
    return warehouse.read("summary")


def vehicle_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the dashboard's metrics of each vehicle and day."""
    warehouse, days = _validated(spark, tables_dir)
    pipeline.store_metrics(days, warehouse)
    return warehouse.read("vehicle_metrics")


def monthly_metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a small summary of each day's vehicle metrics, and return the months' quartiles from those alone.

    A day that is run again replaces its own summary, so months stay right without reading their vehicles again.
    """
    table = f"{new_run_root(spark, 'metric_sketches')}/metric_sketches"
    days = folder_days(*(read_feed_table(spark, tables_dir, x) for x in ("vehicle", "sensor")))
    replace_days(sketches.daily_sketches(jobs.vehicle_metrics(spark, tables_dir)), table, days)
    schema = StructType.fromDDL(sketches.SKETCH_SCHEMA)
    return sketches.period_quantiles(read_days(spark, table, schema), "month")


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every day and return the row counts that the runs stored as their steps ended."""
    warehouse = Warehouse(spark, new_run_root(spark, "row_counts"))
    vehicles, sensors = (read_feed_table(spark, tables_dir, x) for x in ("vehicle", "sensor"))
    days = folder_days(vehicles, sensors)
    run_day_groups(spark, vehicles, sensors, days, warehouse)
    return warehouse.row_counts(days)
