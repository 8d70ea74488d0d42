"""Schema drift and late-day restatement against plain Python, and daily rankings and spectra over the metrics."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from roadload import jobs, stored
from roadload.operators import drift
from roadload.operators.parse import parse_feed
from tests import brute_force as bf
from tests.conftest import lines_df
from tests.test_against_brute_force import close, table_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def metrics(folder):
    v = bf.validate_vehicles(bf.stage_vehicles(table_rows(folder, "vehicle_feed")))
    s = bf.validate_sensors(bf.stage_sensors(table_rows(folder, "sensor_feed")))
    return [{"date": k[0], "bvrId": k[1], **m} for k, m in bf.metrics(v, s).items()]


class Fraction(float):
    """A number written with a fraction or an exponent."""


def scalars(value, path=""):
    if isinstance(value, dict):
        for k, x in value.items():
            yield from scalars(x, f"{path}.{k}" if path else k)
    elif isinstance(value, list):
        for x in value:
            yield from scalars(x, f"{path}[]")
    elif value is not None:
        kinds = {bool: "boolean", str: "string", Fraction: "double", int: "bigint"}
        yield path, kinds[type(value)]


def test_places_and_kinds_of_scalars(spark, folder):
    want = defaultdict(lambda: [0, 0, None, None])
    records = {(r.path, r.line) for r in jobs.parse_sensor_records(spark, folder).where("is_record").collect()}
    for path, line, text in table_rows(folder, "sensor_feed"):
        if (path, line) in records:
            day = dt.date.fromisoformat(path.split("/")[2])
            found = list(scalars(json.loads(text, parse_float=Fraction)))
            for place in found:
                want[place][0] += 1
            for place in set(found):
                row = want[place]
                row[1:] = [row[1] + 1, min(row[2] or day, day), max(row[3] or day, day)]
    rows = jobs.feed_schema_drift(spark, folder).collect()
    got = {(r.field_path, r.kind): [r.n_values, r.n_lines, r.first_date, r.last_date]
           for r in rows if r.feed == "sensor" and r.kind}
    assert got == dict(want)
    assert len({(r.feed, r.field_path, r.kind) for r in rows}) == len(rows)
    assert all((r.kind is None) == (r.n_values == 0) == (r.fits is None) for r in rows)


def test_kinds_follow_the_literal(spark):
    text = '{"a": 1.0, "b": [1, 2e3, null, "x, 1.5]"], "c": {"d": {}, "e": [[true]]}, "f": 12345678901234567890}'
    records = parse_feed(lines_df(spark, [("raw/force/2031-05-05/a.json", 1, text)]), "id STRING")
    got = {(r.field_path, r.kind): r.n_values for r in drift.scalars_by_place(records).collect()}
    assert got == {("a", "double"): 1, ("b[]", "bigint"): 1, ("b[]", "double"): 1, ("b[]", "string"): 1,
                   ("c.e[][]", "boolean"): 1, ("f", "bigint"): 1}


def test_restated_days(spark, folder):
    files = pq.read_table(os.path.join(folder, "feed_files.parquet"), columns=["path", "feed", "landed_at"]).to_pylist()
    late = set()
    for f in files:
        run_at = dt.datetime.fromisoformat(f["path"].split("/")[2]) + dt.timedelta(hours=31)
        if f["feed"] != "force" and f["landed_at"].replace(tzinfo=None) > run_at:
            late.add(f["path"])
    rows = [table_rows(folder, t) for t in ("vehicle_feed", "sensor_feed")]

    def state(skipped):
        v, s = ([x for x in feed if x[0] not in skipped] for feed in rows)
        return bf.summarize(bf.validate_vehicles(bf.stage_vehicles(v)), bf.validate_sensors(bf.stage_sensors(s)))

    old, new = state(late), state(set())
    want = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if a is None or b is None or not all(close(a[c], b[c]) for c in a):
            shown = [x and x[c] for c in ("average_wheel_weight", "deflection") for x in (a, b)]
            want[key] = ("added" if a is None else "removed" if b is None else "changed", shown)
    got = {(r[0], r[1]): (r[2], list(r[3:])) for r in jobs.restate_late_days(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (change, shown) in want.items():
        assert got[key][0] == change and close(got[key][1], shown), key


def test_counts_stored_by_the_runs(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {tuple(r) for r in stored.stage_row_counts(spark, folder).collect()}
    assert got == {tuple(r) for r in jobs.stage_row_counts(spark, folder).collect()}


def test_deepest_deflections(spark, folder, metrics):
    want = {}
    for day in {m["date"] for m in metrics}:
        ranked = sorted((m for m in metrics if m["date"] == day), key=lambda m: (m["deflection_min"], m["bvrId"]))
        want.update({(day, i + 1): m["bvrId"] for i, m in enumerate(ranked[:10])})
    assert {(r.date, r.rank): r.bvrId for r in jobs.deepest_deflections_per_day(spark, folder).collect()} == want


def test_deflection_by_axle_class(spark, folder, metrics):
    groups = defaultdict(list)
    for m in metrics:
        groups[m["date"], m["axleCount"]].append(m)
    got = {(r.date, r.axleCount): list(r[2:]) for r in jobs.deflection_by_axle_class(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        per_load = [m["deflection_mean"] / (m["average_wheel_weight"] / 1000) for m in rows if m["average_wheel_weight"]]
        want = [len(rows), bf.mean([m["deflection_mean"] for m in rows]), min(m["deflection_min"] for m in rows),
                max(m["deflection_max"] for m in rows), bf.mean(per_load) if per_load else None]
        assert close(got[key], want), key


def test_gross_weight_spectrum(spark, folder, metrics):
    want = defaultdict(int)
    for m in metrics:
        if m["average_GVW"] is not None:
            want[m["date"], m["axleCount"], math.floor(m["average_GVW"] / 1000) * 1000] += 1
    assert {tuple(r)[:3]: r[3] for r in jobs.gross_weight_spectrum(spark, folder).collect()} == want


def test_places_of_counts_whole_lists():
    found = drift.places_of('{"a": [1, 2.0, 1e3, null, true, "x", {"b": 1}, [4]], "c": null, "d": {"e": false}}')
    assert dict(found) == {
        ("a[]", "bigint"): 1, ("a[]", "double"): 2, ("a[]", "boolean"): 1, ("a[]", "string"): 1,
        ("a[].b", "bigint"): 1, ("a[][]", "bigint"): 1, ("d.e", "boolean"): 1,
    }
