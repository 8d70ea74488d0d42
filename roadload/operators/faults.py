"""Sensor faults that are reported together more often than by chance."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadload.operators.explore import materialize


def fault_combinations(records: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Sets of two or more notification titles found together on at least ``min_share`` of the records with a fault.

    ``records`` are parsed sensor records with their ``line_digest``; lines of equal text count once. Titles count exactly
    as sent. ``lift`` above 1 means that the titles meet more often than if each came by chance. Frequent sets are grown
    in parallel, each task with the records that share its titles, so rare combinations are never listed or counted.
    """
    titles = F.transform(F.coalesce("r.notifications", F.array()), lambda n: n["title"])
    titles = F.array_distinct(F.filter(titles, lambda x: x.isNotNull())).alias("items")
    faults = records.where("well_formed").select("line_digest", titles).where(F.size("items") > 0)
    faults = materialize(faults.dropDuplicates(["line_digest"]).select("items"))
    total = faults.count()
    if total == 0:
        return faults.select(F.col("items").alias("titles"), *[F.lit(0).cast(t).alias(x) for x, t in _COUNTED.items()])
    sets = materialize(FPGrowth(minSupport=min_share).fit(faults).freqItemsets)
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("title"), (F.col("freq") / total).alias("single"))
    found = sets.where(F.size("items") > 1).select(F.array_sort("items").alias("titles"), "freq")
    parts = found.select("titles", "freq", F.explode("titles").alias("title")).join(single, "title")
    chance = F.aggregate(F.collect_list("single"), F.lit(1.0), lambda x, y: x * y)
    share = F.col("n_records") / total
    return (
        parts.groupBy("titles", F.col("freq").alias("n_records"))
        .agg(chance.alias("chance"))
        .select("titles", "n_records", share.alias("share"), (share / F.col("chance")).alias("lift"))
    )


_COUNTED = {"n_records": "bigint", "share": "double", "lift": "double"}
