"""Groups of deflection waveforms that have the same shape, whatever their depth and duration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadload.functions.columns import once
from roadload.operators.explore import materialize
from roadload.operators.flatten import channel_rows

#: Places at which a waveform is read.
PLACES = 32
POSITIONS = ("axle_pos", "wheel_pos", "cluster_pos", "channel_pos")


def curve(samples: Column) -> Column:
    """The non-null samples read at evenly spaced places and scaled to a largest absolute value of 1; null without any."""

    def read_all(known: Column) -> Column:
        last = F.size(known) - 1

        def read(i: Column) -> Column:
            at = i * last / (PLACES - 1)
            low = F.floor(at).cast("int")
            here = F.get(known, low)
            return here + (at - low) * (F.get(known, F.least(low + 1, last)) - here)

        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.lit(PLACES - 1)), read))

    return once(F.filter(samples, lambda x: x.isNotNull()), read_all)


def _scaled(places: Column) -> Column:
    most = F.array_max(F.transform(places, F.abs))
    return once(most, lambda most: F.when(most > 0, F.transform(places, lambda x: x / most)).otherwise(places))


def _nearest(curves: Column, centres: np.ndarray, means: np.ndarray | None = None) -> Column:
    """struct(shape, distance, settled): the nearest centre, and how far the curve is from that group's mean.

    ``settled`` tells whether no other group's mean is nearer. Without ``means`` the centres are the means.
    """
    means = centres if means is None else means

    @F.arrow_udf("struct<shape:int,distance:double,settled:boolean>")
    def judged(batch: pa.Array) -> pa.Array:
        x = batch.flatten().to_numpy().reshape(-1, PLACES)
        # One centre at a time: each row's sum is then the same in every batch, so equal curves share a group.
        to_centre, to_mean = (np.stack([((x - c) ** 2).sum(1) for c in known], 1) for known in (centres, means))
        shape = to_centre.argmin(1)
        own = to_mean[np.arange(len(x)), shape]
        columns = [pa.array(shape.astype(np.int32)), pa.array(np.sqrt(own)), pa.array(own <= to_mean.min(1) + 1e-12)]
        return pa.StructArray.from_arrays(columns, ["shape", "distance", "settled"])

    return judged(curves)


def _group_means(curves: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean curve and the size of each centre's group; a group without curves keeps its centre."""
    sums = [F.avg(F.col("curve")[i]).alias(f"m{i}") for i in range(PLACES)]
    groups = curves.groupBy(_nearest(F.col("curve"), centres)["shape"].alias("shape")).agg(F.count("*").alias("n"), *sums)
    means, sizes = centres.copy(), np.zeros(len(centres), np.int64)
    for row in groups.collect():  # one row a group
        sizes[row.shape], means[row.shape] = row.n, row[2:]
    return means, sizes


def find_shapes(curves: DataFrame, k: int, settled: float = 0.99, seed: int = 5) -> tuple[np.ndarray, np.ndarray] | None:
    """(centres, mean curves) of ``k`` groups, the largest first; fewer if there are fewer different curves, None without any.

    Curves are halved into groups, which also works where few of them differ. Then centres move on to the means of their groups until at least the share ``settled`` of
    all curves is nearest to the mean of its own group. A group left empty starts anew at the curve farthest from its centre.
    """
    if curves.isEmpty():
        return None
    fitted = BisectingKMeans(k=max(k, 2), seed=seed, featuresCol="v").fit(curves.select(array_to_vector("curve").alias("v")))
    centres = np.array(fitted.clusterCenters())[:k]
    while True:
        means, sizes = _group_means(curves, centres)
        used = sizes > 0
        if used.sum() < k:
            centres = centres[used]
            found = curves.select(_nearest(F.col("curve"), centres)["distance"].alias("distance"), "curve")
            farthest = found.agg(F.max(F.struct("distance", "curve")).alias("x")).first().x
            if farthest.distance > 0:
                centres = np.vstack([centres, farthest.curve])
                continue
            means, sizes = means[used], sizes[used]
        judged = curves.select(_nearest(F.col("curve"), centres, means)["settled"].cast("double").alias("settled"))
        if judged.agg(F.avg("settled")).first()[0] >= settled:
            order = np.argsort(-sizes, kind="stable")
            return centres[order], means[order]
        centres = means


def waveform_shapes(records: DataFrame, k: int = 8) -> DataFrame:
    """Each recorded waveform's ``shape``, a group number from 0 for the largest of ``k`` groups, and its ``distance``.

    The distance is that to the mean curve of the group: normal dips are near theirs, odd signals far. Both are null for a
    waveform without samples. ``records`` is ``parse_feed`` output.
    """
    rows = channel_rows(records.where("is_record"), ["path", "line"])
    rows = rows.select("path", "line", *POSITIONS, curve(F.col("_h.data")).alias("places"))
    rows = materialize(rows.select("path", "line", *POSITIONS, _scaled(F.col("places")).alias("curve")))
    known = rows.where(F.col("curve").isNotNull())
    groups = find_shapes(known, k)
    bare = rows.where(F.col("curve").isNull()) if groups else rows
    bare = bare.select("path", "line", *POSITIONS, F.lit(None).cast("int").alias("shape"), F.lit(None).cast("double").alias("distance"))
    if groups is None:
        return bare
    found = known.select("path", "line", *POSITIONS, _nearest(F.col("curve"), *groups).alias("found"))
    return found.select("path", "line", *POSITIONS, "found.shape", "found.distance").unionByName(bare)
