"""Feed monitoring: cross-feed agreement, unmatched and late records, repeats, file health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadload.functions.columns import digest, folder_day, iso_utc_date, size_or_null, size_or_zero
from roadload.operators.traffic import first_record_per_vehicle


def axle_count_agreement(vehicle_records: DataFrame, sensor_records: DataFrame) -> DataFrame:
    """Do the vehicle and sensor records of one vehicle agree on axles and wheels?

    Per day folder and vehicle id present in well-formed records of both
    feeds; each side uses its record lowest in ``(path, line)``. A null wheel
    list on either side counts as disagreement.
    """

    def wheel_counts(axles):
        return F.transform(axles, lambda a: F.when(a["wheels"].isNotNull(), F.size(a["wheels"])))

    v = first_record_per_vehicle(
        vehicle_records.where(F.col("well_formed") & F.col("r.bvrId").isNotNull()).withColumn("bvrId", F.col("r.bvrId")),
        ["date", "bvrId"],
        {
            "vehicle_axles": F.col("r.axleCount"),
            "listed_axles": size_or_null("r.axles"),
            "_vw": wheel_counts(F.col("r.axles")),
        },
    )
    s = first_record_per_vehicle(
        sensor_records.where(F.col("well_formed") & F.col("r.bvrId").isNotNull()).withColumn("bvrId", F.col("r.bvrId")),
        ["date", "bvrId"],
        {"sensor_axles": size_or_null("r.vehicleAxles"), "_sw": wheel_counts(F.col("r.vehicleAxles"))},
    )
    agree = (
        (F.col("sensor_axles") == F.col("listed_axles"))
        & (F.col("_vw") == F.col("_sw"))
        & F.forall("_vw", lambda x: x.isNotNull())
        & F.forall("_sw", lambda x: x.isNotNull())
    )
    return v.join(s, ["date", "bvrId"]).select(
        "date", "bvrId", "vehicle_axles", "listed_axles", "sensor_axles", F.coalesce(agree, F.lit(False)).alias("wheels_agree")
    )


def unmatched_vehicle_ids(vehicle_records: DataFrame, sensor_records: DataFrame) -> DataFrame:
    """Per day folder, vehicle ids present in well-formed records of only one feed.

    One grouped pass over both feeds' ids (no join): each id-day learns which
    sides saw it.
    """

    def ids(records: DataFrame, side: str) -> DataFrame:
        return records.where(F.col("well_formed") & F.col("r.bvrId").isNotNull()).select(
            "date", F.col("r.bvrId").alias("bvrId"), F.lit(side).alias("side")
        )

    both = ids(vehicle_records, "vehicle").unionByName(ids(sensor_records, "sensor"))
    sides = both.groupBy("date", "bvrId").agg(
        F.max((F.col("side") == "vehicle").cast("int")).alias("_v"),
        F.max((F.col("side") == "sensor").cast("int")).alias("_s"),
    )
    return sides.where(F.col("_v") + F.col("_s") == 1).select(
        "date", "bvrId", F.when(F.col("_v") == 1, "vehicle_only").otherwise("sensor_only").alias("side")
    )


def late_arrivals(feeds: dict[str, DataFrame]) -> DataFrame:
    """Well-formed records filed in a day folder later than the UTC day they were measured."""
    out = None
    for feed, records in feeds.items():
        rows = records.where("well_formed").select(
            F.lit(feed).alias("feed"),
            "path",
            "line",
            "date",
            F.col("r.bvrId").alias("bvrId"),
            iso_utc_date(F.col("r.startTime")).alias("event_date"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out.where(F.col("event_date") < F.col("date")).select(
        "feed", "path", "line", "date", "bvrId", "event_date", F.datediff("date", "event_date").alias("days_late")
    )


def duplicate_records(feeds: dict[str, DataFrame]) -> DataFrame:
    """Vehicle ids carried by more than one well-formed record line of a feed.

    ``feeds`` maps a feed name to ``parse_feed`` output with ``line_digest``;
    the id is ``bvrId``, or ``id`` for the force feed. ``n_texts`` = 1 means
    pure repeats; more means differing re-sends.
    """
    out = None
    for feed, records in feeds.items():
        id_col = F.col("r.id") if feed == "force" else F.col("r.bvrId")
        rows = records.where(F.col("well_formed") & id_col.isNotNull()).select(
            F.lit(feed).alias("feed"), id_col.alias("bvrId"), "date", "line_digest"
        )
        out = rows if out is None else out.unionByName(rows)
    agg = out.groupBy("feed", "bvrId").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("line_digest").alias("n_texts"),
        F.count_distinct("date").alias("n_days"),
    )
    return agg.where(F.col("n_lines") > 1)


def feed_file_quality(files: DataFrame, classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landed file: line counts by kind, repeats, size agreement and lateness.

    ``classified`` is the union of ``parse.classify_lines`` over the feeds and
    ``lines`` that of their raw lines with ``feed``. A repeat is a line whose
    exact text already occurs at a lower ``(path, line)`` in the same feed and
    day folder; this needs no parsing, so it is counted from the raw lines.
    """
    checked = classified.select(
        "feed",
        "path",
        (F.col("reason") == "blank").alias("_blank"),
        F.col("reason").isNotNull().alias("_bad"),
        (F.octet_length("value") + 1).alias("_bytes"),
    )
    firsts = (
        lines.groupBy("feed", folder_day("path").alias("date"), digest("value").alias("line_digest"))
        .agg(F.min(F.struct("path", "line")).alias("_f"))
        .groupBy("feed", F.col("_f.path").alias("path"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    per_file = checked.groupBy("feed", "path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_blank"), F.lit(1))).alias("n_blank"),
        F.count(F.when(F.col("_bad") & ~F.col("_blank"), F.lit(1))).alias("n_bad"),
        F.count(F.when(~F.col("_bad"), F.lit(1))).alias("n_records"),
        F.sum("_bytes").alias("_bytes"),
    )
    stats = per_file.join(firsts, ["feed", "path"], "left")
    f = files.select("path", "feed", "bytes", "landed_at", folder_day("path").alias("date"))
    j = f.join(stats, ["feed", "path"], "left")
    late_after = (F.unix_date("date").cast("bigint") * 86400 + 30 * 3600) * 1_000_000
    zero = F.lit(0).cast("bigint")
    return j.select(
        "path",
        "feed",
        "date",
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("n_blank", zero).alias("n_blank"),
        F.coalesce("n_bad", zero).alias("n_bad"),
        F.coalesce("n_records", zero).alias("n_records"),
        (F.coalesce("n_lines", zero) - F.coalesce("_firsts", zero)).alias("n_repeats"),
        (F.col("bytes") == F.coalesce("_bytes", zero)).alias("bytes_ok"),
        (F.unix_micros("landed_at") > late_after).alias("landed_late"),
    )


def flat_vehicle_count(records: DataFrame) -> DataFrame:
    """Rows the full vehicle cross product would have, per day, computed without building it."""
    patches = F.aggregate(
        F.coalesce(F.col("r.axles"), F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, a: acc
        + F.aggregate(
            F.coalesce(a["wheels"], F.array()),
            F.lit(0).cast("bigint"),
            lambda acc2, w: acc2 + size_or_zero(w["patches"]).cast("bigint"),
        ),
    )
    temps = size_or_zero("r.temperatureRecordIds").cast("bigint")
    return records.where("is_record").groupBy("date").agg(F.sum(temps * patches).alias("n"))


def flat_sensor_count(records: DataFrame) -> DataFrame:
    """Rows the full sensor cross product would have, per day, computed without building it."""
    chans = F.aggregate(
        F.coalesce(F.col("r.vehicleAxles"), F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, a: acc
        + F.aggregate(
            F.coalesce(a["wheels"], F.array()),
            F.lit(0).cast("bigint"),
            lambda acc2, w: acc2
            + F.aggregate(
                F.coalesce(w["patchClusters"], F.array()),
                F.lit(0).cast("bigint"),
                lambda acc3, c: acc3
                + size_or_zero(c["deflectionResult"]["cummulativeDeflection"]).cast("bigint"),
            ),
        ),
    )
    notes = size_or_zero("r.notifications").cast("bigint")
    return records.where("is_record").groupBy("date").agg(F.sum(notes * chans).alias("n"))


STAGES = (
    "vehicle_lines",
    "vehicle_flat",
    "vehicle_staged",
    "vehicle_valid",
    "sensor_lines",
    "sensor_flat",
    "sensor_staged",
    "sensor_valid",
    "joined",
    "summary",
)


def stage_row_counts(counts: dict[str, DataFrame], days: DataFrame) -> DataFrame:
    """Row counts per day and stage; a stage with nothing that day gives 0.

    ``counts`` maps each stage to a frame ``(date, n)``; ``days`` lists the
    days to report. The day x stage grid is built by exploding the stage
    list on each day row, not by a join.
    """
    all_counts = None
    for stage, c in counts.items():
        part = c.select("date", F.lit(stage).alias("stage"), F.col("n").cast("bigint").alias("n"))
        all_counts = part if all_counts is None else all_counts.unionByName(part)
    grid = days.select("date", F.explode(F.array(*[F.lit(s) for s in counts])).alias("stage"))
    return grid.join(all_counts, ["date", "stage"], "left").select(
        "date", "stage", F.coalesce("n", F.lit(0).cast("bigint")).alias("n_rows")
    )


def count_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy("date").agg(F.count(F.lit(1)).alias("n"))


def joined_count(valid_vehicles: DataFrame, valid_sensors: DataFrame) -> DataFrame:
    """Rows of the patch x waveform join per day, from per-vehicle counts."""
    v = valid_vehicles.where(F.col("bvrId").isNotNull()).groupBy("date", "bvrId").agg(F.count(F.lit(1)).alias("_p"))
    s = valid_sensors.where(F.col("bvrId").isNotNull()).groupBy("date", "bvrId").agg(F.count(F.lit(1)).alias("_w"))
    return v.join(s, ["date", "bvrId"]).groupBy("date").agg(F.sum(F.col("_p") * F.col("_w")).alias("n"))
