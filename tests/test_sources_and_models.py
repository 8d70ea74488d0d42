"""Schema paths of example documents, raw text feeds, and the deflection model's held-out accuracy."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import numpy as np

from roadload import jobs
from roadload.operators import traffic
from roadload.operators.models import deflection_features, deflection_predictor
from roadload.sources.exemplar import exemplar_schema_paths, scan_with_exemplar
from roadload.sources.feeds import read_feed_text, scan_day_files
from roadload.sources.schemas import METRICS, SUMMARY


def test_exemplar_paths(spark):
    # A made-up pretty-printed example document.
    doc = json.dumps(
        {
            "id": "x",
            "count": 3,
            "ratio": 1,
            "flag": True,
            "nothing": None,
            "empty": [],
            "samples": [1, 2.5e0, 3],
            "parts": [{"a": 1, "b": {"c": "t"}}, {"a": 2.5, "d": None}, {"e": [True]}],
            "ints": [[1, 2], [3]],
        },
        indent=2,
    )
    doc = doc.replace('"ratio": 1', '"ratio": 1.0')
    ex = spark.createDataFrame([("demo", doc)], "schema_type STRING, document STRING")
    got = {r.path: r.type for r in exemplar_schema_paths(ex).collect()}
    assert got == {
        "id": "string",
        "count": "bigint",
        "ratio": "double",
        "flag": "boolean",
        "nothing": "string",
        "empty[]": "string",
        "samples[]": "double",
        "parts[].a": "double",
        "parts[].b.c": "string",
        "parts[].d": "string",
        "parts[].e[]": "boolean",
        "ints[][]": "bigint",
    }
    lines = spark.createDataFrame([("p", 1, '{"id": "y", "count": 4}')], "path STRING, line BIGINT, value STRING")
    row = scan_with_exemplar(lines, ex, "demo").collect()[0]
    assert (row["id"], row["count"]) == ("y", 4)


def test_raw_text_feed_lines_and_day_scan(spark):
    root = tempfile.mkdtemp(prefix="roadload-raw-")
    day = os.path.join(root, "raw", "vehicle", "2031-05-05")
    later = os.path.join(root, "raw", "vehicle", "2031-05-06")
    os.makedirs(day)
    os.makedirs(later)
    with open(os.path.join(day, "a.crc"), "w") as f:
        f.write('{"bvrId": "A"}\n\n{"bvrId": "B"}\n')
    with open(os.path.join(later, "vehicle-2031-05-05-late.json"), "w") as f:
        f.write('{"bvrId": "C"}')
    open(os.path.join(day, "empty.json"), "w").close()
    lines = read_feed_text(spark, os.path.join(root, "raw"), path_prefix=root)
    got = sorted((r.path, r.line, r.value) for r in lines.collect())
    assert got == [
        ("raw/vehicle/2031-05-05/a.crc", 1, '{"bvrId": "A"}'),
        ("raw/vehicle/2031-05-05/a.crc", 2, ""),
        ("raw/vehicle/2031-05-05/a.crc", 3, '{"bvrId": "B"}'),
        ("raw/vehicle/2031-05-06/vehicle-2031-05-05-late.json", 1, '{"bvrId": "C"}'),
    ]
    picked = scan_day_files(lines, "vehicle", "2031-05-05").collect()
    assert sorted(r.line for r in picked) == [1, 2, 3]
    assert scan_day_files(lines, "vehicle", "2031-05-09").count() == 0


def test_predictor_beats_the_mean_on_held_out_vehicles(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    feats = deflection_features(jobs.validate_vehicles(spark, folder), jobs.vehicle_metrics(spark, folder))
    pred, _ = deflection_predictor(feats)
    rows = pred.collect()
    train = np.array([r.deflection_mean for r in rows if r.split == "train"])
    test = [(r.deflection_mean, r.prediction) for r in rows if r.split == "test"]
    assert len(test) > 50
    y = np.array([t for t, _ in test])
    p = np.array([q for _, q in test])
    rmse_model = np.sqrt(np.mean((y - p) ** 2))
    rmse_mean = np.sqrt(np.mean((y - train.mean()) ** 2))
    assert rmse_model < 0.8 * rmse_mean


def test_rolling_trend_and_temperature_bands(spark):
    d = [dt.date(2031, 5, 1) + dt.timedelta(days=i) for i in range(9)]
    metrics = spark.createDataFrame(
        [(d[i], f"v{i}", 2, 1000.0, 90.0, 250.0, -0.01 * (i + 1), -0.02, -0.01) for i in range(9)]
        + [(d[8], "w8", 2, 1000.0, 90.0, 250.0, -0.5, -0.6, -0.4)],
        METRICS,
    )
    rec_rows = [("raw/vehicle/x/f", i, d[i], {"bvrId": f"v{i}", "metrologicalId": "S1"}) for i in range(9)]
    rec_rows.append(("raw/vehicle/x/f", 9, d[8], {"bvrId": "w8", "metrologicalId": None}))
    records = spark.createDataFrame(
        [(p, n, day, True, r) for p, n, day, r in rec_rows],
        "path STRING, line BIGINT, date DATE, well_formed BOOLEAN, r STRUCT<bvrId: STRING, metrologicalId: STRING>",
    )
    got = {(r.metrologicalId, r.date): r for r in traffic.rolling_deflection_trend(records, metrics).collect()}
    last = got[("S1", d[8])]
    assert (last.n_day, last.n_7d) == (1, 7)
    assert abs(last.trailing_mean_7d - np.mean([-0.01 * (i + 1) for i in range(2, 9)])) < 1e-12
    assert got[(None, d[8])].daily_mean == -0.5
    summary = spark.createDataFrame(
        [(d[0], "a", "t", 2, 90.0, 2000.0, -0.03, [20.2, None, 20.8]), (d[0], "b", "t", 2, 90.0, 4000.0, -0.05, [20.9]),
         (d[0], "c", "t", 2, 90.0, 4000.0, -0.05, [None]), (d[0], "d", "t", 3, 90.0, 9000.0, -0.07, [-0.5])],
        SUMMARY,
    )
    bands = {(r.axleCount, r.band_c): r for r in traffic.deflection_by_temperature(summary).collect()}
    assert set(bands) == {(2, 20), (3, -1)}
    assert bands[(2, 20)].n_vehicles == 2 and abs(bands[(2, 20)].mean_weight_t - 3.0) < 1e-12
