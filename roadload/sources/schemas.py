"""Declared schemas of the raw feeds and of the stored tables.

Raw lines are parsed against these schemas instead of a schema inferred from
an example document: inference turns an exemplar's ``[0, 1]`` into
``array<bigint>`` and then silently nulls a later ``[0.5]``.

A field that is present but does not fit its declared type (for example a
number sent as quoted text) makes the line ill-formed; Spark's permissive
JSON reader nulls that field, keeps the others and fills the corrupt-record
column, which is how well-formedness is judged.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

_Q = "STRUCT<value: DOUBLE, unit: STRING>"

# Vehicle passage record, as sent by the weigh-in-motion station.
VEHICLE_DDL = (
    "bvrId STRING, vdrId STRING, axleCount INT, startTime STRING, metrologicalId STRING, "
    f"weight {_Q}, speed {_Q}, "
    "temperatureRecordIds ARRAY<STRUCT<serialNumber: STRING, stripesTemperature: ARRAY<DOUBLE>>>, "
    "axles ARRAY<STRUCT<index: INT, "
    f"weight: {_Q}, distanceToPrevious: {_Q}, speed: {_Q}, "
    f"wheels: ARRAY<STRUCT<weight: {_Q}, speed: {_Q}, wheelPosition: STRING, "
    f"patches: ARRAY<STRUCT<serialNumber: STRING, weight: {_Q}, speed: {_Q}, length: {_Q}, width: {_Q}>>"
    ">>>>, "
    "id STRING, laneId STRING, archived BOOLEAN"
)

# Road deflection record measured under one passage.
SENSOR_DDL = (
    "bvrId STRING, id STRING, metrologicalId STRING, startTime STRING, "
    "notifications ARRAY<STRUCT<notificationType: STRING, title: STRING, message: STRING>>, "
    "vehicleAxles ARRAY<STRUCT<wheels: ARRAY<STRUCT<patchClusters: ARRAY<STRUCT<"
    "deflectionResult: STRUCT<cummulativeDeflection: ARRAY<STRUCT<"
    "serialNr: STRING, channelNr: INT, data: ARRAY<DOUBLE>>>>>>>>>>"
)

# Tyre contact-area record of one passage; ``id`` is the vehicle's bvrId.
FORCE_DDL = (
    "id STRING, metrologicalId STRING, "
    "vehicleAxles ARRAY<STRUCT<wheels: ARRAY<STRUCT<patchClusters: ARRAY<STRUCT<"
    "forceRecords: ARRAY<STRUCT<area: DOUBLE, serialNumber: STRING>>>>>>>>"
)

# Only the fields staging reads, so the JSON reader skips the rest.
VEHICLE_STAGE_DDL = (
    "bvrId STRING, vdrId STRING, laneId STRING, axleCount INT, startTime STRING, "
    "weight STRUCT<value: DOUBLE>, speed STRUCT<value: DOUBLE>, "
    "temperatureRecordIds ARRAY<STRUCT<serialNumber: STRING, stripesTemperature: ARRAY<DOUBLE>>>, "
    "axles ARRAY<STRUCT<index: INT, wheels: ARRAY<STRUCT<wheelPosition: STRING, "
    "patches: ARRAY<STRUCT<weight: STRUCT<value: DOUBLE>, length: STRUCT<value: DOUBLE>, "
    "width: STRUCT<value: DOUBLE>>>>>>>"
)

# A sensor record without its waveforms, which are nearly all of its text.
SENSOR_NOTICE_DDL = "bvrId STRING, notifications ARRAY<STRUCT<notificationType: STRING, title: STRING, message: STRING>>"

SENSOR_STAGE_DDL = (
    "bvrId STRING, "
    "notifications ARRAY<STRUCT<notificationType: STRING, title: STRING, message: STRING>>, "
    "vehicleAxles ARRAY<STRUCT<wheels: ARRAY<STRUCT<patchClusters: ARRAY<STRUCT<"
    "deflectionResult: STRUCT<cummulativeDeflection: ARRAY<STRUCT<"
    "serialNr: STRING, channelNr: INT, data: ARRAY<DOUBLE>>>>>>>>>>"
)

FEED_SCHEMAS = {"vehicle": VEHICLE_DDL, "sensor": SENSOR_DDL, "force": FORCE_DDL}

# Raw feed lines: one row per text line of a landed file.
FEED_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

STAGED_VEHICLE_COLUMNS = [
    "date", "bvrId", "laneId", "speed", "startTime", "vdrId", "weight",
    "temperatureRecordIds_sn", "stripesTemperature", "wheelPosition",
    "patch_weight", "patch_length", "patch_width", "axleCount", "axle_index",
]

STAGED_VEHICLES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("bvrId", T.StringType()),
        T.StructField("laneId", T.StringType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("startTime", T.StringType()),
        T.StructField("vdrId", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("temperatureRecordIds_sn", T.StringType()),
        T.StructField("stripesTemperature", T.ArrayType(T.DoubleType())),
        T.StructField("wheelPosition", T.StringType()),
        T.StructField("patch_weight", T.DoubleType()),
        T.StructField("patch_length", T.DoubleType()),
        T.StructField("patch_width", T.DoubleType()),
        T.StructField("axleCount", T.IntegerType()),
        T.StructField("axle_index", T.IntegerType()),
    ]
)

STAGED_SENSOR_COLUMNS = [
    "date", "bvrId", "num_patch_clusters", "channelNumber", "def_pos", "def_neg",
    "defData", "notificationType", "title", "message", "num_axles", "serialNumber",
]

STAGED_SENSORS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("bvrId", T.StringType()),
        T.StructField("num_patch_clusters", T.IntegerType()),
        T.StructField("channelNumber", T.IntegerType()),
        T.StructField("def_pos", T.DoubleType()),
        T.StructField("def_neg", T.DoubleType()),
        T.StructField("defData", T.StringType()),
        T.StructField("notificationType", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("num_axles", T.IntegerType()),
        T.StructField("serialNumber", T.StringType()),
    ]
)

SUMMARY_COLUMNS = [
    "date", "bvrId", "record_time", "axleCount", "average_speed",
    "average_wheel_weight", "deflection", "average_stripes_temperature",
]

SUMMARY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("bvrId", T.StringType()),
        T.StructField("record_time", T.StringType()),
        T.StructField("axleCount", T.IntegerType()),
        T.StructField("average_speed", T.DoubleType()),
        T.StructField("average_wheel_weight", T.DoubleType()),
        T.StructField("deflection", T.DoubleType()),
        T.StructField("average_stripes_temperature", T.ArrayType(T.DoubleType())),
    ]
)

METRIC_COLUMNS = [
    "date", "bvrId", "axleCount", "average_GVW", "average_speed",
    "average_wheel_weight", "deflection_mean", "deflection_min", "deflection_max",
]

METRICS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("bvrId", T.StringType()),
        T.StructField("axleCount", T.IntegerType()),
        T.StructField("average_GVW", T.DoubleType()),
        T.StructField("average_speed", T.DoubleType()),
        T.StructField("average_wheel_weight", T.DoubleType()),
        T.StructField("deflection_mean", T.DoubleType()),
        T.StructField("deflection_min", T.DoubleType()),
        T.StructField("deflection_max", T.DoubleType()),
    ]
)

STAGED_FORCES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("bvrId", T.StringType()),
        T.StructField("axle_pos", T.IntegerType()),
        T.StructField("wheel_pos", T.IntegerType()),
        T.StructField("cluster_pos", T.IntegerType()),
        T.StructField("record_pos", T.IntegerType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("serialNumber_bvr", T.StringType()),
    ]
)
