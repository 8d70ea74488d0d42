"""More Spark jobs against the plain-Python reading of the same tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from roadload import jobs
from tests import brute_force as bf
from tests.test_against_brute_force import close, table_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def same(got: dict, want: dict):
    assert set(got) == set(want), (sorted(set(got) - set(want), key=str)[:3], sorted(set(want) - set(got), key=str)[:3])
    for k, w in want.items():
        assert all(close(a, b) for a, b in zip(got[k], w)), (k, got[k], w)


def test_hourly_lane_flow(spark, folder):
    got = {(r.laneId, r.hour_start): (r.n_vehicles, r.mean_speed_kmh) for r in jobs.hourly_lane_flow(spark, folder).collect()}
    same(got, bf.hourly_lane_flow(table_rows(folder, "vehicle_feed")))


def test_unmatched_ids(spark, folder):
    got = {tuple(r) for r in jobs.unmatched_vehicle_ids(spark, folder).collect()}
    assert got == bf.unmatched(table_rows(folder, "vehicle_feed"), table_rows(folder, "sensor_feed"))


def test_duplicate_records(spark, folder):
    feeds = {"vehicle": (table_rows(folder, "vehicle_feed"), bf.VEHICLE),
             "sensor": (table_rows(folder, "sensor_feed"), bf.SENSOR),
             "force": (table_rows(folder, "force_feed"), bf.FORCE)}
    got = {(r.feed, r.bvrId): (r.n_lines, r.n_texts, r.n_days) for r in jobs.duplicate_records(spark, folder).collect()}
    same(got, bf.duplicates(feeds))


def test_feed_file_quality(spark, folder):
    t = pq.read_table(os.path.join(folder, "feed_files.parquet")).to_pylist()
    files = [(r["path"], r["feed"], r["bytes"], r["landed_at"]) for r in t]
    feeds = {"vehicle": (table_rows(folder, "vehicle_feed"), bf.VEHICLE),
             "sensor": (table_rows(folder, "sensor_feed"), bf.SENSOR),
             "force": (table_rows(folder, "force_feed"), bf.FORCE)}
    got = {r.path: (r.feed, r.date, r.n_lines, r.n_blank, r.n_bad, r.n_records, r.n_repeats, r.bytes_ok, r.landed_late)
           for r in jobs.feed_file_quality(spark, folder).collect()}
    same(got, bf.file_quality(files, feeds))


def test_notification_counts(spark, folder):
    got = {(r.date, r.notification_type, r.title): (r.n_notifications, r.n_records)
           for r in jobs.notification_counts(spark, folder).collect()}
    same(got, bf.notification_counts(table_rows(folder, "sensor_feed")))


def test_temperature_sensor_daily(spark, folder):
    got = {(r.date, r.metrologicalId, r.temperatureRecordIds_sn): (r.n_lists, r.n_readings, r.mean_temp, r.min_temp, r.max_temp)
           for r in jobs.temperature_sensor_daily(spark, folder).collect()}
    same(got, bf.temperature_sensor_daily(table_rows(folder, "vehicle_feed")))


def test_deflection_sensor_health(spark, folder):
    got = {(r.date, r.serialNumber): (r.n_waveforms, r.n_empty, r.n_dipping, r.mean_def_neg, r.n_channels)
           for r in jobs.deflection_sensor_health(spark, folder).collect()}
    same(got, bf.deflection_sensor_health(table_rows(folder, "sensor_feed")))


def test_waveform_extrema(spark, folder):
    want = {(p["path"], p["line"], *pos): (w["num_axles"], w["num_patch_clusters"], w["serialNumber"], w["channelNumber"],
                                           w["def_pos"], w["def_neg"], w["n_samples"], w["n_valid"])
            for p, pos, w in bf.waveforms(table_rows(folder, "sensor_feed"))}
    got = {(r.path, r.line, r.axle_pos, r.wheel_pos, r.cluster_pos, r.channel_pos):
           (r.num_axles, r.num_patch_clusters, r.serialNumber, r.channelNumber, r.def_pos, r.def_neg, r.n_samples, r.n_valid)
           for r in jobs.waveform_extrema(spark, folder).collect()}
    same(got, want)


def test_force_records_and_area(spark, folder):
    want = bf.force_records(table_rows(folder, "force_feed"))
    got = [tuple(r) for r in jobs.stage_force_records(spark, folder).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)
    per = {}
    for d, b, a, *_rest, area, _sn in want:
        if b is not None:
            per.setdefault((d, b), []).append((a, area))
    exp = {k: (len(v), sum(x for _, x in v if x is not None) if any(x is not None for _, x in v) else None,
               bf.mean([x for _, x in v if x is not None]) if any(x is not None for _, x in v) else None,
               len({a for a, _ in v})) for k, v in per.items()}
    got = {(r.date, r.bvrId): (r.n_records, r.total_area, r.mean_area, r.n_axles) for r in jobs.force_area_summary(spark, folder).collect()}
    same(got, exp)


def test_axle_count_agreement(spark, folder):
    got = {(r.date, r.bvrId): (r.vehicle_axles, r.listed_axles, r.sensor_axles, r.wheels_agree)
           for r in jobs.axle_count_agreement(spark, folder).collect()}
    same(got, bf.axle_agreement(table_rows(folder, "vehicle_feed"), table_rows(folder, "sensor_feed")))


def test_sensor_clusters(spark, folder):
    want = bf.clusters(table_rows(folder, "sensor_feed"))
    got = [tuple(r) for r in jobs.stage_sensor_clusters(spark, folder).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_completeness_and_rejections(spark, folder):
    staged = bf.stage_vehicles(table_rows(folder, "vehicle_feed"))
    got = {(r.date, r.bvrId, r.axleCount): (r.expected_records, r.actual_records, r.valid_vehicle_record)
           for r in jobs.vehicle_completeness(spark, folder).collect()}
    same(got, bf.completeness(staged))
    sensors = bf.stage_sensors(table_rows(folder, "sensor_feed"))
    rejected = [r for r in sensors if not (r["def_neg"] is not None and r["def_neg"] < -0.02 and r["num_axles"] in (1, 2))]
    assert jobs.sensor_rejections(spark, folder).count() == len(rejected)


def test_summary_by_event_day(spark, folder):
    vrows = [(f"raw/vehicle/1970-01-01/{p}", n, v) for p, n, v in table_rows(folder, "vehicle_feed")]
    srows = [(f"raw/sensor/1970-01-01/{p}", n, v) for p, n, v in table_rows(folder, "sensor_feed")]
    v = bf.validate_vehicles(bf.stage_vehicles(vrows))
    s = bf.validate_sensors(bf.stage_sensors(srows))
    want = {k[1]: (bf.iso_date(w["record_time"]), w["record_time"], w["axleCount"], w["average_speed"],
                   w["average_wheel_weight"], w["deflection"]) for k, w in bf.summarize(v, s).items()}
    got = {r.bvrId: (r.event_date, r.record_time, r.axleCount, r.average_speed, r.average_wheel_weight, r.deflection)
           for r in jobs.summarize_by_event_day(spark, folder).collect()}
    same(got, want)


def test_stage_row_counts_and_days(spark, folder):
    got = {(r.date, r.stage): r.n_rows for r in jobs.stage_row_counts(spark, folder).collect()}
    vrows, srows = table_rows(folder, "vehicle_feed"), table_rows(folder, "sensor_feed")
    staged_v, staged_s = bf.stage_vehicles(vrows), bf.stage_sensors(srows)
    for date in {d for d, _ in got}:
        assert got[(date, "vehicle_staged")] == sum(r["date"] == date for r in staged_v)
        assert got[(date, "sensor_staged")] == sum(r["date"] == date for r in staged_s)
        assert got[(date, "vehicle_flat")] == sum(r["date"] == date for _, r in bf.flat_vehicles(bf.parse(vrows, bf.VEHICLE)))
        assert got[(date, "sensor_flat")] == sum(r["date"] == date for _, r in bf.flat_sensors(bf.parse(srows, bf.SENSOR)))
    v, s = bf.validate_vehicles(staged_v), bf.validate_sensors(staged_s)
    days = {k[0] for k in bf.summarize(v, s)}
    assert {r.date for r in jobs.list_days(spark, folder).collect()} == days


def test_axle_class_yield(spark, folder):
    staged = bf.stage_vehicles(table_rows(folder, "vehicle_feed"))
    valid = bf.validate_vehicles(staged)
    summ = bf.summarize(valid, bf.validate_sensors(bf.stage_sensors(table_rows(folder, "sensor_feed"))))
    want = {}
    for d, a in {(r["date"], r["axleCount"]) for r in staged}:
        n_staged = len({r["bvrId"] for r in staged if (r["date"], r["axleCount"]) == (d, a) and r["bvrId"] is not None})
        n_valid = len({r["bvrId"] for r in valid if (r["date"], r["axleCount"]) == (d, a)})
        n_sum = sum(1 for w in summ.values() if (w["date"], w["axleCount"]) == (d, a))
        want[(d, a)] = (n_staged, n_valid, n_sum, n_valid / n_staged if n_staged else None)
    got = {(r.date, r.axleCount): (r.n_staged, r.n_valid, r.n_summarized, r.valid_share)
           for r in jobs.axle_class_yield(spark, folder).collect()}
    same(got, want)


def test_station_sensor_coverage(spark, folder):
    first = {}
    for p in bf.parse(table_rows(folder, "vehicle_feed"), bf.VEHICLE):
        r = p["rec"]
        if p["well_formed"] and r["bvrId"] is not None:
            k = (p["date"], r["bvrId"])
            if k not in first or (p["path"], p["line"]) < first[k][0]:
                first[k] = ((p["path"], p["line"]), r["metrologicalId"])
    valid = {(r["date"], r["bvrId"]) for r in bf.validate_sensors(bf.stage_sensors(table_rows(folder, "sensor_feed")))}
    want = {}
    for k, (_, station) in first.items():
        e = want.setdefault((k[0], station), [0, 0])
        e[0] += 1
        e[1] += k in valid
    want = {k: (n, c, c / n) for k, (n, c) in want.items()}
    got = {(r.date, r.metrologicalId): (r.n_vehicles, r.n_covered, r.covered_share)
           for r in jobs.station_sensor_coverage(spark, folder).collect()}
    same(got, want)
