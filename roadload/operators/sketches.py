"""Quantiles of long periods from small daily summaries.

A day's values of a metric become one KLL sketch of a few kilobytes, whatever the traffic. Sketches of days merge into
those of a month or any other period, so no vehicle is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadload.operators.explore import METRICS, QUARTILES, metric

SKETCH_SCHEMA = "date DATE, axleCount INT, metric STRING, sketch BINARY"


def daily_sketches(metrics: DataFrame, size: int = 400) -> DataFrame:
    """(date, axleCount, metric, sketch): a sketch of each metric per day and axle class.

    ``metrics`` has one row per vehicle and day. A larger ``size`` (8 to 65535) gives more exact quantiles: at 400 their
    ranks are off by less than one percent of the values, nearly always. Days with at most ``size`` values are exact.
    """
    sketches = [F.kll_sketch_agg_double(metric(m, "mean").cast("double"), size).alias(m) for m in METRICS]
    wide = metrics.groupBy("date", "axleCount").agg(*sketches)
    long = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("sketch")) for m in METRICS]))
    return wide.select("date", F.col("axleCount").cast("int").alias("axleCount"), long)


def period_quantiles(sketches: DataFrame, period: str = "month") -> DataFrame:
    """(period_start, axleCount, metric, n, q1, median, q3) of each ``period``: week, month, quarter or year.

    ``n`` counts the values; where there are none the quantiles are null.
    """
    start = F.trunc("date", period).alias("period_start")
    merged = sketches.groupBy(start, "axleCount", "metric").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    merged = merged.withColumn("n", F.kll_sketch_get_n_double("sketch"))
    quantiles = [
        F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in QUARTILES.items()
    ]
    return merged.select("period_start", "axleCount", "metric", "n", *quantiles)
