"""What vehicles were lost for, sensors that began to read differently and shapes of waveforms, against plain readings."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadload import jobs
from roadload.operators import parse, shapes
from roadload.sources.schemas import FEED_SCHEMAS
from tests import brute_force as bf
from tests.conftest import lines_df, sensor
from tests.test_against_brute_force import table_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_every_vehicle_has_the_first_reason_that_applies(spark, folder):
    vehicles, sensors = table_rows(folder, "vehicle_feed"), table_rows(folder, "sensor_feed")
    key = lambda r: (r["date"], r["bvrId"])
    staged_v, staged_s = bf.stage_vehicles(vehicles), bf.stage_sensors(sensors)
    valid_v, valid_s = bf.validate_vehicles(staged_v), bf.validate_sensors(staged_s)
    summarized = set(bf.summarize(valid_v, valid_s))
    keys = {name: {key(r) for r in rows} for name, rows in
            {"staged": staged_v, "valid": valid_v, "sensed": staged_s, "dipped": valid_s}.items()}
    in_class = {key(r) for r in staged_v if r["axleCount"] in range(1, 7)}
    measured = {key(r) for r in valid_v if None not in (r["speed"], r["weight"], r["stripesTemperature"])}
    warm, equal, every = set(), set(), set()
    for p in bf.parse(vehicles, bf.VEHICLE):
        if not p["is_record"] or p["rec"]["bvrId"] is None:
            continue
        r, k = p["rec"], (p["date"], p["rec"]["bvrId"])
        every.add(k)
        if r["temperatureRecordIds"]:
            warm.add(k)
        patches = [bf.g(x, "weight", "value") for a in r["axles"] or [] for w in bf.g(a, "wheels") or [] for x in bf.g(w, "patches") or []]
        if r["axleCount"] in range(1, 7) and len(patches) == 4 * r["axleCount"] > len(set(patches)):
            equal.add(k)
    heard, noted = set(), set()
    for p in bf.parse(sensors, bf.SENSOR):
        if p["is_record"]:
            heard.add((p["date"], p["rec"]["bvrId"]))
            if p["rec"]["notifications"]:
                noted.add((p["date"], p["rec"]["bvrId"]))

    def fate(k):
        if k in summarized:
            return "summarized"
        if k not in keys["staged"]:
            return "not_staged" if k in warm else "no_temperature"
        if k not in in_class:
            return "axle_class"
        if k not in keys["valid"]:
            return "equal_patches" if k in equal else "incomplete"
        steps = {"missing_values": measured, "no_sensor_record": heard, "no_notification": noted,
                 "sensor_not_staged": keys["sensed"], "no_dip": keys["dipped"]}
        return next(name for name, passed in steps.items() if k not in passed)

    found = jobs.explain_missing_vehicles(spark, folder).collect()
    assert {(r.date, r.bvrId): r.fate for r in found} == {k: fate(k) for k in every}
    assert len(found) == len(every)


def sensor_lines(seed):
    """Made-up records of two to three sensors below a wheel; sensor 2 reads deeper from the fourth day on."""
    draw, lines = random.Random(seed), []
    for i in range(240):
        day = i % 7
        deep = [-0.1 * draw.uniform(0.9, 1.1), -0.1, -0.1 * (1.6 if day >= 3 else 1.0) * draw.uniform(0.95, 1.05), draw.choice([-0.01, -0.2])]
        record = sensor(f"v{i}", [[[]]], metrologicalId=draw.choice(["s1", "s1", None]))
        wheel = record["vehicleAxles"][0]["wheels"][0]["patchClusters"][0]["deflectionResult"]
        wheel["cummulativeDeflection"] = [
            {"serialNr": f"{j}", "channelNr": 0, "data": [0.01, low, None]} for j, low in enumerate(deep) if draw.random() < 0.8
        ]
        lines.append((f"raw/sensor/2031-05-{5 + day:02}/a.json", i, record))
    return lines + [("raw/sensor/2031-05-12/again.json", i, x[2]) for i, x in enumerate(lines[::5])]


def shift(ratios, least):
    """The best split of [(date, ratio)], trying all of them."""
    off = lambda xs: sum((x - sum(xs) / len(xs)) ** 2 for x in xs)
    best = None
    for day in sorted({d for d, _ in ratios}):
        sides = [x for d, x in ratios if d < day], [x for d, x in ratios if d >= day]
        if min(map(len, sides)) >= least and (best is None or sum(map(off, sides)) < best[0] - 1e-12):
            best = sum(map(off, sides)), day, *map(len, sides), *(sum(x) / len(x) for x in sides)
    return best and (*best[1:], 1 - best[0] / off([x for _, x in ratios]))


def plain_curve(data):
    known = [x for x in data or [] if x is not None]
    if not known:
        return None
    places = []
    for i in range(32):
        at = i * (len(known) - 1) / 31
        low = math.floor(at)
        places.append(known[low] + (at - low) * (known[min(low + 1, len(known) - 1)] - known[low]))
    most = max(map(abs, places))
    return tuple(x / most if most else x for x in places)


def check_shapes(found, curves, k):
    """Groups are numbered by size, equal curves share one, distances are to the group's mean and nearly all are settled."""
    assert {tuple(r[:6]) for r in found} == curves.keys() and len(found) == len(curves)
    groups, shape_of = defaultdict(list), defaultdict(set)
    for r in found:
        x = curves[tuple(r[:6])]
        assert (r.shape is None) == (x is None) == (r.distance is None)
        if x:
            groups[r.shape].append(x)
            shape_of[tuple(round(v, 12) for v in x)].add(r.shape)
    assert all(len(x) == 1 for x in shape_of.values())
    assert sorted(groups) == list(range(min(k, len(shape_of))))
    sizes = [len(groups[i]) for i in sorted(groups)]
    assert sizes == sorted(sizes, reverse=True)
    means = {i: [sum(v) / len(v) for v in zip(*x)] for i, x in groups.items()}
    settled = 0
    for r in found:
        if r.shape is not None:
            away = {i: math.dist(curves[tuple(r[:6])], m) for i, m in means.items()}
            assert r.distance == pytest.approx(away[r.shape], abs=1e-6)
            settled += away[r.shape] <= min(away.values()) + 1e-6
    assert settled >= 0.99 * sum(sizes)


def curves_of(rows):
    found = {}
    for p in bf.parse(rows, bf.SENSOR):
        for a, axle in enumerate((p["rec"]["vehicleAxles"] or []) if p["is_record"] else []):
            for w, wheel in enumerate(bf.g(axle, "wheels") or []):
                for c, cluster in enumerate(bf.g(wheel, "patchClusters") or []):
                    for h, channel in enumerate(bf.g(cluster, "deflectionResult", "cummulativeDeflection") or []):
                        found[p["path"], p["line"], a, w, c, h] = plain_curve(bf.g(channel, "data"))
    return found


def test_shapes_of_all_waveforms(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    check_shapes(jobs.waveform_shapes(spark, folder).collect(), curves_of(table_rows(folder, "sensor_feed")), 8)


@pytest.mark.parametrize("waves, k", [([[0.0, 0.0], [1.0], [5.0, 5.0], [], None, [None], [0.0, -1.0, 0.0]] * 3, 8), ([[1.0, 2.0]], 1), ([[None]], 4)])
def test_few_different_curves_each_have_a_group(spark, waves, k):
    lines = [("raw/sensor/2031-05-05/a.json", 1, sensor("v", [[waves]]))]
    feed = lines_df(spark, lines)
    found = shapes.waveform_shapes(parse.parse_feed(feed, FEED_SCHEMAS["sensor"]), k).collect()
    check_shapes(found, curves_of([tuple(r) for r in feed.collect()]), k)
    sizes = Counter(r.shape for r in found if r.shape is not None)
    assert len(sizes) == min(k, len({plain_curve(x) for x in waves} - {None}))
    assert shapes.waveform_shapes(parse.parse_feed(feed.where("false"), FEED_SCHEMAS["sensor"]), k).count() == 0


def test_a_waveform_is_filtered_once_for_all_places(spark):
    read = spark.createDataFrame([([3.0, None, 1.0],)], "samples array<double>").select(shapes.curve(F.col("samples")).alias("c"))
    assert read._jdf.queryExecution().optimizedPlan().toString().count("filter(") <= 1
    assert read.first().c[0] == 3.0 and read.first().c[-1] == 1.0
