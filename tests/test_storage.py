"""Stored tables: day replacement, typed reads, daily runs, backfills and merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadload.plans import pipeline
from roadload.plans.storage import read_days, replace_days
from roadload.sources.schemas import STAGED_SENSORS
from tests.conftest import lines_df, sensor, vehicle

TWO_AXLES = [[[500.0, 501.0], [502.0, 503.0]], [[504.0, 505.0], [506.0, 507.0]]]
DIP = [0.01, -0.05]


def staged_sensor_rows(spark, day, serials):
    rows = [
        (dt.date.fromisoformat(day), f"v{i}", 1, 0, 0.01, -0.05, "[0.01, -0.05]", "info", "t", "m", 2, s)
        for i, s in enumerate(serials)
    ]
    return spark.createDataFrame(rows, STAGED_SENSORS)


def test_serial_text_survives_round_trip(spark, scratch):
    table = f"{scratch}/staged_sensors"
    replace_days(staged_sensor_rows(spark, "2031-05-05", ["007", "008"]), table, ["2031-05-05"], ["num_axles", "serialNumber"])
    got = read_days(spark, table, STAGED_SENSORS).collect()
    assert sorted(r.serialNumber for r in got) == ["007", "008"]
    assert read_days(spark, table, STAGED_SENSORS).schema == STAGED_SENSORS


def test_rerun_replaces_whole_day_and_leaves_others(spark, scratch):
    table = f"{scratch}/t"
    parts = ["num_axles", "serialNumber"]
    replace_days(staged_sensor_rows(spark, "2031-05-05", ["007", "008"]), table, ["2031-05-05"], parts)
    replace_days(staged_sensor_rows(spark, "2031-05-06", ["009"]), table, ["2031-05-06"], parts)
    # The second run of the day has fewer partitions: the stale one must not survive.
    replace_days(staged_sensor_rows(spark, "2031-05-05", ["008"]), table, ["2031-05-05"], parts)
    got = sorted((str(r.date), r.serialNumber) for r in read_days(spark, table, STAGED_SENSORS).collect())
    assert got == [("2031-05-05", "008"), ("2031-05-06", "009")]
    # A day replaced with nothing reads back empty, with the declared schema.
    replace_days(staged_sensor_rows(spark, "2031-05-06", []), table, ["2031-05-06"], parts)
    assert read_days(spark, table, STAGED_SENSORS, ["2031-05-06"]).count() == 0


def test_daily_run_rerun_and_backfill(spark, scratch):
    v_rows = [
        ("raw/vehicle/2031-05-05/a.json", 1, vehicle("A", TWO_AXLES)),
        ("raw/vehicle/2031-05-05/a.json", 2, vehicle("B", TWO_AXLES)),
        ("raw/vehicle/2031-05-06/b.json", 1, vehicle("C", TWO_AXLES, day="2031-05-06")),
    ]
    s_rows = [
        ("raw/sensor/2031-05-05/a.json", 1, sensor("A", [[[DIP], [DIP]]])),
        ("raw/sensor/2031-05-05/a.json", 2, sensor("B", [[[DIP], [DIP]]])),
        ("raw/sensor/2031-05-06/b.json", 1, sensor("C", [[[DIP], [DIP]]])),
    ]
    wh = pipeline.Warehouse(spark, scratch)
    # A cut-short line (made up for the test) goes to quarantine and stages nothing.
    v, s = lines_df(spark, v_rows + [("raw/vehicle/2031-05-05/a.json", 3, '{"bvrId": "Z", "ax')]), lines_df(spark, s_rows)
    first = pipeline.daily_vehicle_summary(spark, v, s, "2031-05-05", wh)
    assert sorted(r.bvrId for r in first.collect()) == ["A", "B"]
    assert [(r.feed, r.line, r.reason) for r in wh.read("quarantine").collect()] == [("vehicle", 3, "malformed")]
    counts = {r.stage: r.n_rows for r in wh.row_counts().collect()}
    assert counts["vehicle_lines"] == 3 and counts["vehicle_flat"] == 32 and counts["vehicle_staged"] == 16
    # Both waveforms of a vehicle are equal on one serial, so one staged waveform each.
    assert counts["sensor_flat"] == 8 and counts["sensor_staged"] == 2 and counts["joined"] == 16 and counts["summary"] == 2
    # Rerun the day with one vehicle's lines gone: only the latest result remains.
    pipeline.daily_vehicle_summary(spark, lines_df(spark, v_rows[:1] + v_rows[2:]), s, "2031-05-05", wh)
    assert sorted(r.bvrId for r in wh.read("summary").collect()) == ["A"]
    # A backfill over both days stores both, and a repeat stores the same state.
    pipeline.backfill_days(spark, v, s, "2031-05-05", "2031-05-07", wh)
    once = sorted(wh.read("summary").collect())
    pipeline.backfill_days(spark, v, s, "2031-05-05", "2031-05-07", wh)
    assert sorted(wh.read("summary").collect()) == once
    assert sorted((str(r.date), r.bvrId) for r in once) == [("2031-05-05", "A"), ("2031-05-05", "B"), ("2031-05-06", "C")]
    assert wh.read("staged_vehicles", ["2031-05-07"]).count() == 0


def test_merge_inserts_updates_and_deletes(spark, scratch):
    wh = pipeline.Warehouse(spark, scratch)
    v_all = [
        ("raw/vehicle/2031-05-05/a.json", 1, vehicle("A", TWO_AXLES)),
        ("raw/vehicle/2031-05-05/a.json", 2, vehicle("B", TWO_AXLES)),
    ]
    s_all = [
        ("raw/sensor/2031-05-05/a.json", 1, sensor("A", [[[DIP], [DIP]]])),
        ("raw/sensor/2031-05-05/a.json", 2, sensor("B", [[[DIP], [DIP]]])),
    ]
    # A first run that saw only vehicle A, then a full run, then one where B changed and A vanished.
    stats = pipeline.upsert_vehicle_summary(spark, lines_df(spark, v_all[:1]), lines_df(spark, s_all), ["2031-05-05"], wh)
    assert (stats[0].inserted, stats[0].deleted) == (1, 0)
    stats = pipeline.upsert_vehicle_summary(spark, lines_df(spark, v_all), lines_df(spark, s_all), ["2031-05-05"], wh)
    assert (stats[0].inserted, stats[0].unchanged) == (1, 1)
    changed = [("raw/vehicle/2031-05-05/a.json", 2, vehicle("B", TWO_AXLES, speed=30.0))]
    stats = pipeline.upsert_vehicle_summary(spark, lines_df(spark, changed), lines_df(spark, s_all), ["2031-05-05"], wh)
    assert (stats[0].updated, stats[0].deleted, stats[0].inserted) == (1, 1, 0)
    got = wh.read("summary").collect()
    assert [(r.bvrId, r.average_speed) for r in got] == [("B", 108.0)]


def test_sql_over_views_binds_parameters(spark):
    from roadload.plans.sql import sql_over_views

    df = staged_sensor_rows(spark, "2031-05-05", ["007", "008"])
    out = sql_over_views(spark, {"staged": df}, "SELECT serialNumber FROM staged WHERE def_neg < :t AND serialNumber = :s",
                         t=-0.02, s="008")
    assert [r.serialNumber for r in out.collect()] == ["008"]


def test_append_adds_rows(spark, scratch):
    from roadload.plans.storage import append_rows

    table = f"{scratch}/log"
    append_rows(staged_sensor_rows(spark, "2031-05-05", ["007"]), table, ["date"])
    append_rows(staged_sensor_rows(spark, "2031-05-05", ["007"]), table, ["date"])
    assert read_days(spark, table, STAGED_SENSORS).count() == 2


def test_stored_backfill_equals_summary(spark, data_dir):
    import os

    from roadload import jobs

    import pytest

    def norm(rows):
        # Means may differ in the last bit with summation order.
        return sorted((r.date, r.bvrId, r.record_time, r.axleCount, r.average_speed, r.average_wheel_weight,
                       pytest.approx(r.deflection, rel=1e-12), r.average_stripes_temperature) for r in rows)

    folder = os.path.join(data_dir, "sf0.001")
    stored = norm(jobs.backfill_days(spark, folder).collect())
    assert stored == norm(jobs.summarize_vehicles(spark, folder).collect())
    one_day = norm(jobs.daily_vehicle_summary(spark, folder, "2031-05-06").collect())
    assert one_day == [r for r in stored if str(r[0]) == "2031-05-06"]


def serials(spark, table):
    return sorted(r.serialNumber for r in read_days(spark, table, STAGED_SENSORS).collect())


def test_a_version_counts_only_once_its_pointer_is_written(spark, scratch, monkeypatch):
    from roadload.plans import storage

    table, parts, publish = f"{scratch}/t", ["num_axles", "serialNumber"], storage._publish
    replace_days(staged_sensor_rows(spark, "2031-05-05", ["007"]), table, ["2031-05-05"], parts)
    seen = []

    def stop(*args):
        seen.append(serials(spark, table))  # a reader in the middle of the replacement
        raise RuntimeError("stopped")

    monkeypatch.setattr(storage, "_publish", stop)
    for new in (["008"], ["009"]):
        with pytest.raises(RuntimeError):
            replace_days(staged_sensor_rows(spark, "2031-05-05", new), table, ["2031-05-05"], parts)
    assert seen == [["007"], ["007"]] and serials(spark, table) == ["007"]
    monkeypatch.setattr(storage, "_publish", publish)
    replace_days(staged_sensor_rows(spark, "2031-05-05", ["010"]), table, ["2031-05-05"], parts)
    assert serials(spark, table) == ["010"]
    assert len(storage.replaced_folders(spark, table)) == 1
    replace_days(staged_sensor_rows(spark, "2031-05-06", ["010"]), table, ["2031-05-05"], parts)
    assert serials(spark, table) == []


def test_a_days_run_reads_only_its_folder(spark, data_dir):
    from roadload.sources.feeds import read_table

    lines = pipeline.select_days(read_table(spark, f"{data_dir}/sf0.001", "vehicle_feed"), "vehicle", ["2031-05-05"])
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(path,raw/vehicle/2031-05-05/)" in plan


def test_many_versions_are_read_from_few_files(spark, scratch, monkeypatch):
    from roadload.plans import storage

    monkeypatch.setattr(storage, "FOLD_AFTER", 3)
    table, opened = f"{scratch}/t", []
    for i in range(11):
        day = f"2031-05-{5 + i % 3:02}"
        replace_days(staged_sensor_rows(spark, day, [f"{i:03}"]), table, [day], ["num_axles", "serialNumber"])
    read = storage._read_json
    monkeypatch.setattr(storage, "_read_json", lambda spark, path: opened.append(path) or read(spark, path))
    assert serials(spark, table) == ["008", "009", "010"]
    assert len(opened) <= 3
    replace_days(staged_sensor_rows(spark, "2031-05-09", ["x"]), table, ["2031-05-06", "2031-05-07"], ["num_axles"])
    assert len(serials(spark, table)) == 1 and len(storage.replaced_folders(spark, table)) == 10


@pytest.mark.parametrize("name", ["stage_vehicles", "stage_sensors", "validate_vehicles", "validate_sensors", "summarize_vehicles", "vehicle_metrics"])
def test_stored_steps_equal_their_plans(spark, data_dir, name):
    import os

    from roadload import jobs, stored

    folder = os.path.join(data_dir, "sf0.001")
    found, expected = getattr(stored, name)(spark, folder), getattr(jobs, name)(spark, folder)
    assert found.columns == expected.columns

    def rows(df):
        return sorted(str([round(x, 9) if isinstance(x, float) else x for x in r]) for r in df.collect())

    assert rows(found) == rows(expected) != []


def test_staging_stores_its_row_counts(spark, data_dir):
    import os

    from roadload import jobs, stored

    folder = os.path.join(data_dir, "sf0.001")
    warehouse, days = stored._staged(spark, folder, "vehicle", "sensor")
    stages = [f"{x}_{y}" for x in ("vehicle", "sensor") for y in ("lines", "flat", "staged")]
    expected = jobs.stage_row_counts(spark, folder).where(F.col("stage").isin(stages))
    assert {tuple(r) for r in warehouse.row_counts(days).collect()} == {tuple(r) for r in expected.collect()}


def test_a_large_day_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(0, 200_000, 1, 8).selectExpr("date'2031-05-05' as date", "sha2(string(id), 256) as bvrId")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        replace_days(rows, f"{scratch}/t", ["2031-05-05"], sort_by=["bvrId"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    stored = read_days(spark, f"{scratch}/t", rows.schema)
    assert stored.count() == 200_000 and len(stored.inputFiles()) > 1


def test_a_run_lists_each_stored_table_once(spark, scratch, monkeypatch):
    lines = lines_df(spark, [("raw/vehicle/2031-05-05/a.json", 1, vehicle("A", [[[500.0, 501.0], [502.0, 503.0]]]))])
    waves = lines_df(spark, [("raw/sensor/2031-05-05/a.json", 1, sensor("A", [[[[0.01, -0.05]]]]))])
    listed = []
    monkeypatch.setattr(pipeline, "read_days", lambda s, table, *rest: listed.append(table.rpartition("/")[2]) or read_days(s, table, *rest))
    warehouse = pipeline.Warehouse(spark, scratch)
    for _ in range(2):  # the second run reads its own rows, not those of the first
        listed.clear()
        assert pipeline.run_days(spark, lines, waves, ["2031-05-05"], warehouse).count() == 1
        assert [listed.count(x) for x in ("staged_vehicles", "staged_sensors", "valid_vehicles", "valid_sensors")] == [1, 1, 1, 1]
        lines = lines.withColumn("value", F.regexp_replace("value", '"bvrId": "A"', '"bvrId": "B"'))
        waves = waves.withColumn("value", F.regexp_replace("value", '"bvrId": "A"', '"bvrId": "B"'))
    assert [r.bvrId for r in warehouse.read("summary").collect()] == ["B"]
