"""Traffic and road-response reports over records, staged rows and metrics.

"Each vehicle counts once" is always a grouped ``min(struct(path, line, ...))``
per vehicle: partial aggregation collapses repeats before the shuffle, and the
record with the lowest ``(path, line)`` supplies the vehicle's fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadload.functions.columns import iso_utc_hour, kmh, size_or_zero


def first_record_per_vehicle(records: DataFrame, key: list[str], fields: dict) -> DataFrame:
    """Per ``key``, the listed fields of the record lowest in ``(path, line)``."""
    best = F.min(F.struct(F.col("path"), F.col("line"), *[c.alias(n) for n, c in fields.items()])).alias("_b")
    return records.groupBy(*key).agg(best).select(*key, *[F.col(f"_b.{n}").alias(n) for n in fields])


def _well_formed_vehicles(records: DataFrame) -> DataFrame:
    return records.where(F.col("well_formed") & F.col("r.bvrId").isNotNull())


def station_daily_traffic(records: DataFrame) -> DataFrame:
    """Daily traffic per station and lane: distinct vehicles, mean speed, total gross weight.

    ``records`` is ``parse_feed`` output with the vehicle schema.
    """
    per_vehicle = first_record_per_vehicle(
        _well_formed_vehicles(records).withColumn("bvrId", F.col("r.bvrId")),
        ["date", "bvrId"],
        {
            "metrologicalId": F.col("r.metrologicalId"),
            "laneId": F.col("r.laneId"),
            "speed": F.col("r.speed.value"),
            "weight": F.col("r.weight.value"),
        },
    )
    return per_vehicle.groupBy("date", "metrologicalId", "laneId").agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        kmh(F.avg("speed")).alias("mean_speed_kmh"),
        (F.sum("weight") / F.lit(1000.0)).alias("total_weight_t"),
    )


def hourly_lane_flow(records: DataFrame) -> DataFrame:
    """Vehicles per lane and UTC hour of measurement, whatever folder the line was filed in."""
    rows = _well_formed_vehicles(records).select(
        "path",
        "line",
        F.col("r.bvrId").alias("bvrId"),
        F.col("r.laneId").alias("laneId"),
        iso_utc_hour(F.col("r.startTime")).alias("hour_start"),
        F.col("r.speed.value").alias("speed"),
    ).where(F.col("hour_start").isNotNull())
    per_vehicle = first_record_per_vehicle(
        rows, ["bvrId"], {"laneId": F.col("laneId"), "hour_start": F.col("hour_start"), "speed": F.col("speed")}
    )
    return per_vehicle.groupBy("laneId", "hour_start").agg(
        F.count(F.lit(1)).alias("n_vehicles"), kmh(F.avg("speed")).alias("mean_speed_kmh")
    )


TOTAL_BY = ("metrologicalId", "laneId", "axleCount", "hour_start")


def traffic_totals(records: DataFrame) -> DataFrame:
    """Vehicles, speed and weight per station, lane, axle class and hour, with the totals over every choice of these.

    ``summed_over`` names the columns that a row is a total over; these are null in it. A null in another column stands
    for vehicles that lack the value. Each vehicle counts once, in the hour it was measured in. Vehicles are summed into
    the finest groups first, and only those groups are multiplied into the sixteen kinds of totals.
    """
    rows = _well_formed_vehicles(records).withColumn("bvrId", F.col("r.bvrId"))
    fields = {
        "metrologicalId": F.col("r.metrologicalId"),
        "laneId": F.col("r.laneId"),
        "axleCount": F.col("r.axleCount"),
        "hour_start": iso_utc_hour(F.col("r.startTime")),
        "speed": F.col("r.speed.value"),
        "weight": F.col("r.weight.value"),
    }
    finest = first_record_per_vehicle(rows, ["bvrId"], fields).groupBy(*TOTAL_BY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("speed").alias("speed"), F.count("speed").alias("n_speed"), F.sum("weight").alias("weight")
    )
    summed_over = F.array_compact(F.array(*[F.when(F.grouping(x) == 1, F.lit(x)) for x in TOTAL_BY]))
    return finest.cube(*TOTAL_BY).agg(
        summed_over.alias("summed_over"),
        F.sum("n").alias("n_vehicles"),
        kmh(F.try_divide(F.sum("speed"), F.sum("n_speed"))).alias("mean_speed_kmh"),
        (F.sum("weight") / F.lit(1000.0)).alias("total_weight_t"),
    )


def approx_vehicles_per_station(records: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct vehicles per day and station, from HyperLogLog sketches of 2^``sketch_bits`` registers.

    The sketch is merged across tasks, so a busy station is never gathered in
    one place. Small groups are counted exactly inside the sketch.
    """
    rows = _well_formed_vehicles(records)
    return rows.groupBy("date", F.col("r.metrologicalId").alias("metrologicalId")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("r.bvrId"), sketch_bits)), F.lit(0)).alias("n_vehicles_est")
    )


def lane_deflection_profile(records: DataFrame, metrics: DataFrame) -> DataFrame:
    """Mean deflection per day, lane and axle class, beside the mean over all other lanes.

    A vehicle's lane is the one on its first record in that day's folder; vehicles without one form a group of their
    own. ``ratio`` far from 1 points at a lane whose sensors read off; it is null where there is nothing to compare.
    """
    lanes = first_record_per_vehicle(
        _well_formed_vehicles(records).withColumn("bvrId", F.col("r.bvrId")),
        ["date", "bvrId"],
        {"laneId": F.col("r.laneId")},
    )
    lane = metrics.join(lanes, ["date", "bvrId"], "left").groupBy("date", "laneId", "axleCount")
    lane = lane.agg(
        F.count(F.lit(1)).alias("n_vehicles"), F.sum("deflection_mean").alias("_sum"), F.count("deflection_mean").alias("_n")
    )
    every = Window.partitionBy("date", "axleCount")  # one row a lane
    rest_sum, rest_n = F.sum("_sum").over(every) - F.coalesce("_sum", F.lit(0)), F.sum("_n").over(every) - F.col("_n")
    lane = lane.withColumn("other_lanes_mean", F.when(rest_n > 0, rest_sum / rest_n))
    lane = lane.withColumn("mean_deflection", F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")))
    ratio = F.when(F.col("other_lanes_mean") != 0, F.col("mean_deflection") / F.col("other_lanes_mean"))
    return lane.select(
        "date", "laneId", "axleCount", "n_vehicles", "mean_deflection", "other_lanes_mean", ratio.alias("ratio")
    )


def station_sensor_coverage(records: DataFrame, valid_sensors: DataFrame) -> DataFrame:
    """Per day and station, the share of passages with at least one valid deflection waveform.

    A passage is a vehicle id on a well-formed vehicle record in that day's
    folder; its station is the one on its first record. A passage is covered
    when the same day's valid waveforms include its id. A falling share
    points at a failing road sensor or a broken sensor feed.
    """
    passages = first_record_per_vehicle(
        _well_formed_vehicles(records).withColumn("bvrId", F.col("r.bvrId")),
        ["date", "bvrId"],
        {"metrologicalId": F.col("r.metrologicalId")},
    )
    dipped = (
        valid_sensors.where(F.col("bvrId").isNotNull())
        .groupBy("date", "bvrId")
        .agg(F.lit(True).alias("covered"))
    )
    per_station = (
        passages.join(dipped, ["date", "bvrId"], "left")
        .groupBy("date", "metrologicalId")
        .agg(F.count(F.lit(1)).alias("n_vehicles"), F.count("covered").alias("n_covered"))
    )
    return per_station.withColumn("covered_share", F.col("n_covered") / F.col("n_vehicles"))


def rolling_deflection_trend(records: DataFrame, metrics: DataFrame, days: int = 7) -> DataFrame:
    """Per station, daily mean deflection and its trailing ``days``-day mean.

    A vehicle-day's station is the one on its first well-formed record in
    that day's folder. The trailing window runs over the small per-station,
    per-day table (sums and counts), not over vehicles.
    """
    station = first_record_per_vehicle(
        _well_formed_vehicles(records).withColumn("bvrId", F.col("r.bvrId")),
        ["date", "bvrId"],
        {"metrologicalId": F.col("r.metrologicalId")},
    )
    daily = (
        metrics.join(station, ["date", "bvrId"], "left")
        .groupBy("metrologicalId", "date")
        .agg(F.count("deflection_mean").alias("n_day"), F.sum("deflection_mean").alias("_sum"))
    )
    w = Window.partitionBy("metrologicalId").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    n7 = F.sum("n_day").over(w)
    return daily.select(
        "metrologicalId",
        "date",
        "n_day",
        (F.col("_sum") / F.col("n_day")).alias("daily_mean"),
        n7.alias("n_7d"),
        (F.sum("_sum").over(w) / n7).alias("trailing_mean_7d"),
    )


def deflection_by_temperature(summary: DataFrame) -> DataFrame:
    """Deflection per axle class in one-degree bands of pavement temperature.

    The temperature of a vehicle is the mean of the non-null stripe values of
    its summary temperature profile; vehicles without one are left out.
    """
    temps = F.filter("average_stripes_temperature", lambda x: x.isNotNull())
    n = F.size(temps)
    mean_t = F.when(n > 0, F.aggregate(temps, F.lit(0.0), lambda a, x: a + x) / n)
    rows = summary.select("axleCount", "deflection", "average_wheel_weight", mean_t.alias("t")).where(
        F.col("t").isNotNull()
    )
    return rows.groupBy("axleCount", F.floor("t").cast("int").alias("band_c")).agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.avg("deflection").alias("mean_deflection"),
        F.avg(F.col("average_wheel_weight") / F.lit(1000.0)).alias("mean_weight_t"),
    )


def axle_class_yield(staged: DataFrame, valid: DataFrame, summary: DataFrame) -> DataFrame:
    """Per day and axle class, vehicles surviving staging, validation and the summary."""
    key = ["date", "axleCount"]
    s = staged.groupBy(*key).agg(F.count_distinct("bvrId").alias("n_staged"))
    v = valid.groupBy(*key).agg(F.count_distinct("bvrId").alias("n_valid"))
    m = summary.groupBy(*key).agg(F.count(F.lit(1)).alias("n_summarized"))

    def null_safe(a: DataFrame, b: DataFrame) -> DataFrame:
        b = b.withColumnRenamed("date", "_d").withColumnRenamed("axleCount", "_a")
        cond = (F.col("date") == F.col("_d")) & F.col("axleCount").eqNullSafe(F.col("_a"))
        return a.join(b, cond, "left").drop("_d", "_a")

    j = null_safe(null_safe(s, v), m)
    return j.select(
        "date",
        "axleCount",
        "n_staged",
        F.coalesce("n_valid", F.lit(0)).alias("n_valid"),
        F.coalesce("n_summarized", F.lit(0)).alias("n_summarized"),
        F.when(F.col("n_staged") > 0, F.coalesce("n_valid", F.lit(0)) / F.col("n_staged")).alias("valid_share"),
    )


def temperature_sensor_daily(temperatures: DataFrame) -> DataFrame:
    """Daily readings count and range of each road temperature sensor.

    ``temperatures`` has one row per temperature list: ``date``,
    ``metrologicalId``, ``temperatureRecordIds_sn``, ``stripesTemperature``.
    """
    vals = F.filter("stripesTemperature", lambda x: x.isNotNull())
    rows = temperatures.select(
        "date",
        "metrologicalId",
        "temperatureRecordIds_sn",
        F.col("stripesTemperature").isNotNull().alias("_list"),
        size_or_zero(vals).alias("_n"),
        F.aggregate(vals, F.lit(0.0), lambda a, x: a + x).alias("_sum"),
        F.array_min(vals).alias("_min"),
        F.array_max(vals).alias("_max"),
    )
    agg = rows.groupBy("date", "metrologicalId", "temperatureRecordIds_sn").agg(
        F.count(F.when(F.col("_list"), F.lit(1))).alias("n_lists"),
        F.sum("_n").cast("bigint").alias("n_readings"),
        F.sum(F.when(F.col("_n") > 0, F.col("_sum"))).alias("_total"),
        F.min("_min").alias("min_temp"),
        F.max("_max").alias("max_temp"),
    )
    return agg.select(
        "date",
        "metrologicalId",
        "temperatureRecordIds_sn",
        "n_lists",
        "n_readings",
        F.when(F.col("n_readings") > 0, F.col("_total") / F.col("n_readings")).alias("mean_temp"),
        "min_temp",
        "max_temp",
    )


def deflection_sensor_health(waveforms: DataFrame, threshold: float = -0.02) -> DataFrame:
    """Daily waveform counts, empty signals, real dips and mean minimum per deflection sensor."""
    return waveforms.groupBy("date", "serialNumber").agg(
        F.count(F.lit(1)).alias("n_waveforms"),
        F.count(F.when(F.col("def_neg").isNull(), F.lit(1))).alias("n_empty"),
        F.count(F.when(F.col("def_neg") < F.lit(threshold), F.lit(1))).alias("n_dipping"),
        F.avg("def_neg").alias("mean_def_neg"),
        F.count_distinct("channelNumber").alias("n_channels"),
    )


def normalized_type(c) -> "F.Column":
    """Notification type without surrounding white space, in upper case."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def notification_counts(notifications: DataFrame) -> DataFrame:
    """Daily notification counts by normalized type and title, and the lines carrying them.

    ``notifications`` carries ``line_digest`` so that identical lines count once.
    """
    rows = notifications.select(
        "date", normalized_type(F.col("notificationType")).alias("notification_type"), "title", "line_digest"
    )
    return rows.groupBy("date", "notification_type", "title").agg(
        F.count(F.lit(1)).alias("n_notifications"), F.count_distinct("line_digest").alias("n_records")
    )


def force_area_summary(forces: DataFrame) -> DataFrame:
    """Per vehicle and day, the contact area recorded by the force feed."""
    return (
        forces.where(F.col("bvrId").isNotNull())
        .groupBy("date", "bvrId")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.sum("area").alias("total_area"),
            F.avg("area").alias("mean_area"),
            F.count_distinct("axle_pos").alias("n_axles"),
        )
    )
