"""Shared fixtures: one local Spark session and helpers to build small feeds."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("roadload-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="roadload-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A fresh folder for one test's stored tables."""
    return tempfile.mkdtemp(prefix="roadload-test-")


def lines_df(spark, rows):
    """A feed frame from ``(path, line, value)`` tuples; dict values are serialised as JSON."""
    out = []
    for path, line, value in rows:
        out.append((path, line, value if isinstance(value, str) else json.dumps(value)))
    return spark.createDataFrame(out, "path STRING, line BIGINT, value STRING")


def q(value):
    return {"value": value, "unit": "kg"}


def vehicle(bvr, axles, *, day="2031-05-05", temps=None, speed=25.0, axle_count=None, gross=None, **extra):
    """A vehicle record. ``axles`` is a list of axles, each a list of wheels, each a list of patch weights."""
    temps = [[15.0, 16.0], [20.0, 21.0]] if temps is None else temps
    axle_objs = []
    total = 0.0
    for i, wheels in enumerate(axles):
        wheel_objs = []
        axle_w = 0.0
        for j, patches in enumerate(wheels):
            w = sum(patches) / len(patches) if patches else 0.0
            axle_w += w
            wheel_objs.append(
                {
                    "weight": q(w),
                    "speed": q(speed),
                    "wheelPosition": "Left" if j == 0 else "Right",
                    "patches": [
                        {"serialNumber": None, "weight": q(p), "speed": q(None if speed is None else speed * 3.6), "length": q(0.25), "width": q(0.2)}
                        for p in patches
                    ],
                }
            )
        total += axle_w
        axle_objs.append({"index": i, "weight": q(axle_w), "distanceToPrevious": q(0.0), "speed": q(speed), "wheels": wheel_objs})
    rec = {
        "bvrId": bvr,
        "vdrId": "d-" + str(bvr),
        "axleCount": len(axles) if axle_count is None else axle_count,
        "startTime": f"{day}T08:00:00.123456Z",
        "metrologicalId": "STATION1",
        "weight": q(total if gross is None else gross),
        "speed": {"value": speed, "unit": "m/s"},
        "temperatureRecordIds": [{"serialNumber": f"t{k}", "stripesTemperature": t} for k, t in enumerate(temps)],
        "axles": axle_objs,
        "id": "r-" + str(bvr),
        "laneId": "lane-1",
        "archived": False,
    }
    rec.update(extra)
    return rec


def sensor(bvr, axles, *, notifications=None, serial="007", **extra):
    """A sensor record. ``axles`` is a list of axles, each a list of wheels, each a list of waveforms."""
    notes = [{"notificationType": "info", "title": "t1", "message": "m1"},
             {"notificationType": "warn", "title": "t2", "message": "m2"}] if notifications is None else notifications
    rec = {
        "bvrId": bvr,
        "id": "s-" + str(bvr),
        "metrologicalId": "STATION1",
        "startTime": "2031-05-05T08:00:00.123456Z",
        "notifications": notes,
        "vehicleAxles": [
            {
                "wheels": [
                    {
                        "patchClusters": [
                            {
                                "deflectionResult": {
                                    "cummulativeDeflection": [
                                        {"serialNr": serial, "channelNr": h, "data": wave} for h, wave in enumerate(waves)
                                    ]
                                }
                            }
                        ]
                    }
                    for waves in wheels
                ]
            }
            for wheels in axles
        ],
    }
    rec.update(extra)
    return rec
