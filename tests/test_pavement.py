"""Wheel loads, wear, overloads and sensor calibration against a plain-Python reading of the same tables."""

from __future__ import annotations

import os
from statistics import median

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadload import jobs
from tests import brute_force as bf
from tests.brute_force import g
from tests.test_against_brute_force import table_rows
from tests.test_against_brute_force_more import same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def firsts(rows, schema, key, vehicle_id="bvrId", timed=False):
    best = {}
    for p in sorted(bf.parse(rows, schema), key=lambda p: (p["path"], p["line"])):
        if p["well_formed"] and p["rec"][vehicle_id] is not None and (not timed or bf.iso_date(p["rec"]["startTime"])):
            best.setdefault(key(p, p["rec"][vehicle_id]), p["rec"])
    return best


def by_day(p, i):
    return p["date"], i


def mean(values):
    known = [x for x in values if x is not None]
    return sum(known) / len(known) if known else None


def wheels(folder):
    """Per wheel of the vehicles that both feeds describe alike: its vehicle record, position, weight and deepest sample."""
    vehicle_rows, sensor_rows = table_rows(folder, "vehicle_feed"), table_rows(folder, "sensor_feed")
    agree = bf.axle_agreement(vehicle_rows, sensor_rows)
    vehicles, sensors = firsts(vehicle_rows, bf.VEHICLE, by_day), firsts(sensor_rows, bf.SENSOR, by_day)
    out = {}
    for k in (k for k, v in agree.items() if v[3] and k[0] is not None):
        for i, axle in enumerate(vehicles[k]["axles"]):
            for j, wheel in enumerate(axle["wheels"]):
                clusters = g(sensors[k], "vehicleAxles", i, "wheels", j, "patchClusters") or []
                channels = [h for c in clusters for h in g(c, "deflectionResult", "cummulativeDeflection") or []]
                samples = [x for h in channels for x in g(h, "data") or [] if x is not None]
                low = min(samples, default=None)
                out[(*k, i, j)] = (vehicles[k], g(wheel, "wheelPosition"), g(wheel, "weight", "value"), low)
    return out


def test_wheel_passages(spark, folder):
    forces, want = firsts(table_rows(folder, "force_feed"), bf.FORCE, by_day, "id"), {}
    for k, (_, position, kg, low) in wheels(folder).items():
        axles = g(forces.get(k[:2]), "vehicleAxles") or []
        under = (g(axles[k[2]], "wheels") or []) if k[2] < len(axles) else []
        clusters = (g(under[k[3]], "patchClusters") or []) if k[3] < len(under) else []
        area = mean([g(f, "area") for c in clusters for f in g(c, "forceRecords") or []])
        want[k] = (position, kg, low, area, kg * 9.80665 / area / 1000 if area and kg is not None else None)
    rows = jobs.wheel_passages(spark, folder).collect()
    assert len(rows) == len(want) > 0
    same({tuple(r[:4]): tuple(r[4:]) for r in rows}, want)


def test_pavement_damage(spark, folder):
    days = {}
    for r in firsts(table_rows(folder, "vehicle_feed"), bf.VEHICLE, lambda p, i: i, timed=True).values():
        loads = [x for a in r["axles"] or [] if (x := g(a, "weight", "value")) is not None]
        day = days.setdefault((r["metrologicalId"], r["laneId"], bf.iso_date(r["startTime"])), [0, 0, 0.0])
        day[0], day[1], day[2] = day[0] + 1, day[1] + len(loads), day[2] + sum((x / 10_000) ** 4 for x in loads)
    want = {k: (*v, sum(w[2] for j, w in days.items() if j[:2] == k[:2] and j[2] <= k[2])) for k, v in days.items()}
    same({tuple(r[:3]): tuple(r[3:]) for r in jobs.pavement_damage_by_lane(spark, folder).collect()}, want)


def test_axle_group_overloads(spark, folder):
    want = {}
    for i, r in firsts(table_rows(folder, "vehicle_feed"), bf.VEHICLE, lambda p, i: i).items():
        groups = []
        for axle in r["axles"] or []:
            apart = g(axle, "distanceToPrevious", "value")
            if not groups or apart is None or apart > 1.8:
                groups.append([])
            groups[-1].append(g(axle, "weight", "value"))
        for n, loads in enumerate(groups):
            limit, load = (10_000, 18_000, 24_000)[min(len(loads), 3) - 1], None if None in loads else sum(loads)
            over = None if load is None else max(0, load - limit)
            want[i, n] = (r["metrologicalId"], r["startTime"], len(loads), load, limit, over)
    same({tuple(r[:2]): tuple(r[2:]) for r in jobs.axle_group_overloads(spark, folder).collect()}, want)


def test_calibration(spark, folder):
    ratios, seen = {}, set()
    for p in bf.parse(table_rows(folder, "sensor_feed"), bf.SENSOR):
        if not p["well_formed"] or p["value"] in seen:
            continue
        seen.add(p["value"])
        for axle in p["rec"]["vehicleAxles"] or []:
            for wheel in g(axle, "wheels") or []:
                low = {}
                for c in g(wheel, "patchClusters") or []:
                    for h in g(c, "deflectionResult", "cummulativeDeflection") or []:
                        sensor = (p["rec"]["metrologicalId"], g(h, "serialNr"))
                        ratios.setdefault(sensor, [])
                        low.setdefault(sensor, []).extend(x for x in g(h, "data") or [] if x is not None)
                dips = {k: min(v) for k, v in low.items() if v and min(v) < -0.02}
                for k, v in dips.items():
                    if others := [x for j, x in dips.items() if j != k]:
                        ratios[k].append(v / mean(others))
    want = {k: (len(v), median(v) if v else None) for k, v in ratios.items()}
    same({tuple(r[:2]): tuple(r[2:]) for r in jobs.calibrate_deflection_sensors(spark, folder).collect()}, want)


def test_current_records(spark, folder):
    files = {r["path"]: r["landed_at"].timestamp() for r in pq.read_table(f"{folder}/feed_files.parquet").to_pylist()}
    vehicles = {}
    for p in bf.parse(table_rows(folder, "vehicle_feed"), bf.VEHICLE):
        if p["well_formed"] and p["rec"]["bvrId"] is not None:
            vehicles.setdefault(p["rec"]["bvrId"], []).append((files.get(p["path"], 0), p["path"], p["line"], p["value"], p["rec"]))
    want = {}
    for i, records in vehicles.items():
        records.sort(key=lambda x: x[:3])
        _, path, line, _, r = records[-1]
        first = g(records[0][4], "weight", "value")
        versions = len({x[3] for x in records})
        want[i] = (path, line, r["startTime"], r["axleCount"], g(r, "weight", "value"), first, len(records), versions)
    same({r[0]: tuple(r[1:]) for r in jobs.current_vehicle_records(spark, folder).collect()}, want)
