"""Learning road deflection from axle loads, speed and pavement temperature.

Features come from the valid vehicle rows (axle loads from tyre-patch
weights) and the summary (speed, temperature profile); the label is the
vehicle's mean waveform minimum from the dashboard metrics. The model is a
Spark ML linear regression: training is a single distributed pass that
aggregates the normal equations, so it scales with the number of vehicles
and the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadload.operators.explore import materialize

FEATURES = (
    "gross_t",
    "max_axle_t",
    "mean_axle_t",
    "n_axles",
    "speed_kmh",
    "temperature_c",
    "max_axle_x_temperature",
)


def deflection_features(valid_vehicles: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per matched vehicle-day: load, speed and temperature features and the label.

    An axle's load is the sum over its wheels of the mean patch weight, i.e.
    half the sum of its (two-patch) tyre-patch weights.
    """
    rows = valid_vehicles.where(F.col("bvrId").isNotNull())
    axles = rows.groupBy("date", "bvrId", "axle_index").agg(
        (F.sum("patch_weight") / F.lit(2000.0)).alias("axle_t"),
        F.min(F.struct("wheelPosition", "patch_weight", "stripesTemperature")).alias("_first"),
    )
    temps = F.filter("_first.stripesTemperature", lambda x: x.isNotNull())
    per_vehicle = axles.groupBy("date", "bvrId").agg(
        F.max("axle_t").alias("max_axle_t"),
        F.avg("axle_t").alias("mean_axle_t"),
        F.count(F.lit(1)).cast("double").alias("n_axles"),
        F.avg(
            F.when(F.size(temps) > 0, F.aggregate(temps, F.lit(0.0), lambda a, x: a + x) / F.size(temps))
        ).alias("temperature_c"),
    )
    feats = metrics.select(
        "date",
        "bvrId",
        "axleCount",
        (F.col("average_GVW") / F.lit(1000.0)).alias("gross_t"),
        F.col("average_speed").alias("speed_kmh"),
        F.col("deflection_mean").alias("label"),
    ).join(per_vehicle, ["date", "bvrId"])
    feats = feats.withColumn("max_axle_x_temperature", F.col("max_axle_t") * F.col("temperature_c"))
    ok = F.col("label").isNotNull()
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return feats.where(ok)


def holdout_split(bvr: str = "bvrId", test_share: int = 5) -> F.Column:
    """A repeatable train/test assignment by vehicle id (1 in ``test_share`` held out)."""
    return F.when(F.pmod(F.xxhash64(F.col(bvr)), F.lit(test_share)) == 0, "test").otherwise("train")


def deflection_predictor(features: DataFrame, *, reg_param: float = 0.0) -> tuple[DataFrame, object]:
    """Fit on the training split and predict every vehicle; returns (predictions, fitted model).

    Predictions carry ``split`` so held-out accuracy can be measured on the
    rows the model never saw.
    """
    # Fitting, its statistics and the predictions each pass over the data;
    # one checkpoint of the (per-vehicle) features saves recomputing them.
    data = materialize(features.withColumn("split", holdout_split()))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, solver="normal"),
        ]
    ).fit(data.where(F.col("split") == "train"))
    pred = model.transform(data).select(
        "date", "bvrId", "axleCount", "split", F.col("label").alias("deflection_mean"), "prediction"
    )
    return pred, model
