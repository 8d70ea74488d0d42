"""Ready-to-run jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the feed tables
(``vehicle_feed``, ``sensor_feed``, ``force_feed``, ``feed_files`` and
``feed_exemplars`` as Parquet) and returns a lazy DataFrame over all of
them; parameters have the defaults a daily operator uses. Jobs that keep
state (stored tables) write below the session's shared checkpoint folder in
a fresh run folder, see ``roadload.plans.storage``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadload.functions.columns import folder_day
from roadload.operators import (
    drift,
    explore,
    faults,
    flatten,
    losses,
    models,
    monitoring,
    parse,
    passages,
    pavement,
    quality,
    shapes,
    staging,
    summary,
    traffic,
)
from roadload.plans import pipeline
from roadload.plans.storage import new_run_root
from roadload.sources import exemplar
from roadload.sources.feeds import read_feed_table, read_table, scan_day_files as _scan_day_files
from roadload.sources.schemas import FEED_SCHEMAS, SENSOR_NOTICE_DDL, SENSOR_STAGE_DDL, VEHICLE_STAGE_DDL

FIRST_DAY = "2031-05-05"
LAST_DAY = "2031-05-18"

# The example document of each feed.
EXEMPLARS = {"vehicle": "cvr_schema", "sensor": "acc_schema", "force": "bvr_schema"}


def _feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return read_feed_table(spark, tables_dir, feed)


def _records(spark: SparkSession, tables_dir: str, feed: str, *, with_digest: bool = False) -> DataFrame:
    return parse.parse_feed(_feed(spark, tables_dir, feed), FEED_SCHEMAS[feed], with_digest=with_digest)


def _distinct_lines(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return staging.distinct_line_rows(rows, key)


# Scans and parsing


def scan_day_files(spark: SparkSession, tables_dir: str, feed: str = "vehicle", day: str = FIRST_DAY) -> DataFrame:
    """One day's raw lines of one feed, selected by the day folder in their path."""
    return _scan_day_files(_feed(spark, tables_dir, feed), feed, day)


def parse_vehicle_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle line parsed with the declared schema, flagged usable or not."""
    return parse.parse_vehicle_records(_feed(spark, tables_dir, "vehicle"))


def parse_sensor_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sensor line parsed with the declared schema, with the sizes of its contents."""
    return parse.parse_sensor_records(_feed(spark, tables_dir, "sensor"))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the three feeds that is not a well-formed record, with its reason."""
    return parse.quarantine_bad_lines({f: _feed(spark, tables_dir, f) for f in ("vehicle", "sensor", "force")})


def exemplar_schema_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf paths and types of the schema each example document implies."""
    return exemplar.exemplar_schema_paths(read_table(spark, tables_dir, "feed_exemplars"))


def scan_with_exemplar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the three feeds, read with the schema that its feed's example document implies."""
    exemplars = read_table(spark, tables_dir, "feed_exemplars")
    found = None
    for feed, name in EXEMPLARS.items():
        records = parse.parse_feed(_feed(spark, tables_dir, feed), FEED_SCHEMAS[feed])
        rows = exemplar.read_values(records, exemplars, name).select(F.lit(feed).alias("feed"), "*")
        found = rows if found is None else found.unionByName(rows)
    return found


# Unnesting


def explode_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per temperature sensor of every vehicle record line."""
    return flatten.explode_temperatures(_records(spark, tables_dir, "vehicle"))


def explode_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per notification of every sensor record line."""
    return flatten.explode_notifications(parse.parse_feed(_feed(spark, tables_dir, "sensor"), SENSOR_NOTICE_DDL))


def flatten_vehicle_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full flat vehicle rows: temperature sensors x axles x wheels x patches."""
    return flatten.flatten_vehicle_patches(_records(spark, tables_dir, "vehicle"))


def flatten_sensor_deflections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full flat sensor rows: notifications x axles x wheels x clusters x channels."""
    return flatten.flatten_sensor_deflections(_records(spark, tables_dir, "sensor"))


def waveform_extrema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per recorded deflection waveform with extrema and sample counts."""
    return flatten.waveform_extrema(_records(spark, tables_dir, "sensor"))


# Staging and validation


def stage_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated tyre-patch rows per day folder: the staged vehicle table."""
    return staging.stage_vehicles(_feed(spark, tables_dir, "vehicle"))


def stage_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated waveform rows with extrema per day folder: the staged sensor table."""
    return staging.stage_sensors(_feed(spark, tables_dir, "sensor"))


def stage_force_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per contact-area record of the force feed, keyed by vehicle id."""
    return staging.stage_force_records(_feed(spark, tables_dir, "force"))


def stage_sensor_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coarser sensor staging: one row per patch cluster, extrema over its channels."""
    return staging.stage_sensor_clusters(_feed(spark, tables_dir, "sensor"))


def validate_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows of fully measured vehicles (four rows per axle, classes 1 to 6)."""
    return quality.validate_vehicles(stage_vehicles(spark, tables_dir))


def validate_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged waveforms with a real dip on axles reporting one or two wheels."""
    return quality.valid_sensors_of(_feed(spark, tables_dir, "sensor"))


def vehicle_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected against actual staged rows per vehicle, day and axle count."""
    return quality.vehicle_completeness(stage_vehicles(spark, tables_dir))


def sensor_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged waveforms that sensor validation drops, with the reason."""
    return quality.sensor_rejections(stage_sensors(spark, tables_dir))


def vehicle_record_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Internal consistency of each well-formed vehicle record."""
    return quality.vehicle_record_checks(_records(spark, tables_dir, "vehicle"))


# Summary and metrics


def summarize_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid, matched vehicle and day over every day folder."""
    return summary.summarize_vehicles(validate_vehicles(spark, tables_dir), validate_sensors(spark, tables_dir))


def vehicle_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's per-vehicle metrics over every day folder."""
    return summary.vehicle_metrics(validate_vehicles(spark, tables_dir), validate_sensors(spark, tables_dir))


def patch_waveform_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw many-to-many join of valid patch rows and valid waveform rows."""
    return summary.patch_waveform_pairs(validate_vehicles(spark, tables_dir), validate_sensors(spark, tables_dir))


def summarize_by_event_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-vehicle summary over all folders pooled, dated by the measurement day."""
    v = quality.validate_vehicles(staging.stage_vehicles(_feed(spark, tables_dir, "vehicle"), pool_days=True))
    s = quality.valid_sensors_of(_feed(spark, tables_dir, "sensor"), pool_days=True)
    return summary.summarize_by_bvr(v, s)


def list_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days that have summary rows."""
    return summarize_vehicles(spark, tables_dir).select("date").distinct()


# Dashboard numbers


def metric_scatter(spark: SparkSession, tables_dir: str, day: str = FIRST_DAY, x: str = "average_GVW",
                   y: str = "average_speed", axle_count: int | str = 2) -> DataFrame:
    """One day's points for two metrics, optionally for one axle class. Only that day's folders are read."""
    v, s = (pipeline.select_days(_feed(spark, tables_dir, f), f, [day]) for f in ("vehicle", "sensor"))
    metrics = summary.vehicle_metrics(quality.validate_vehicles(staging.stage_vehicles(v)), quality.valid_sensors_of(s))
    return explore.metric_scatter(explore.materialize(metrics), day, x, y, axle_count)


def metric_distribution(spark: SparkSession, tables_dir: str, metric: str = "average_wheel_weight",
                        filter_metric: str = "average_wheel_weight", lo: float | None = 0.0,
                        hi: float | None = 1e10, axle_count: int | str = 2) -> DataFrame:
    """Daily box-plot numbers of a metric over vehicles whose second metric is in range."""
    return explore.metric_distribution(vehicle_metrics(spark, tables_dir), metric, filter_metric, lo, hi, axle_count)


def box_stats_by_day(spark: SparkSession, tables_dir: str, metric: str = "deflection_mean") -> DataFrame:
    """Daily box-plot numbers of one metric over all vehicles (exact quartiles)."""
    return explore.box_stats_by_day(vehicle_metrics(spark, tables_dir), metric)


def approx_box_stats_by_day(spark: SparkSession, tables_dir: str, metric: str = "deflection_mean") -> DataFrame:
    """Daily box-plot numbers with sketch quartiles, for days too large for exact ones."""
    return explore.box_stats_by_day(vehicle_metrics(spark, tables_dir), metric, approximate=True)


def box_outliers_by_day(spark: SparkSession, tables_dir: str, metric: str = "deflection_mean") -> DataFrame:
    """The vehicles a daily box plot draws beyond its whiskers."""
    return explore.box_outliers_by_day(vehicle_metrics(spark, tables_dir), metric)


def daily_metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and mean of every dashboard metric per day, in long form."""
    return explore.daily_metric_quantiles(vehicle_metrics(spark, tables_dir))


def metric_pair_correlation(spark: SparkSession, tables_dir: str, x: str = "average_GVW",
                            y: str = "deflection_mean") -> DataFrame:
    """Pearson correlation of two metrics per day and axle class."""
    return explore.metric_pair_correlation(vehicle_metrics(spark, tables_dir), x, y)


def deflection_by_axle_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deflection summary per axle class, with deflection per tonne of wheel load."""
    return explore.deflection_by_axle_class(vehicle_metrics(spark, tables_dir))


def gross_weight_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily one-tonne histogram of gross vehicle weight per axle class."""
    return explore.gross_weight_spectrum(vehicle_metrics(spark, tables_dir))


def axle_load_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily one-tonne histogram of single-axle loads per axle class, over fully measured vehicles."""
    return explore.axle_load_spectrum(validate_vehicles(spark, tables_dir))


def speed_band_deflection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean deflection per 10 km/h speed band and axle class."""
    return explore.speed_band_deflection(vehicle_metrics(spark, tables_dir))


def heaviest_vehicles_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k heaviest matched vehicles of each day."""
    return explore.heaviest_vehicles_per_day(vehicle_metrics(spark, tables_dir), k)


def deepest_deflections_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k vehicles with the deepest road deflection each day."""
    return explore.deepest_deflections_per_day(vehicle_metrics(spark, tables_dir), k)


def deflection_load_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of mean deflection against gross weight per axle class."""
    return explore.deflection_load_fit(vehicle_metrics(spark, tables_dir))


def deflection_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted mean deflection of every vehicle from a model fit on the training split."""
    valid = explore.materialize(validate_vehicles(spark, tables_dir))  # read twice below
    feats = models.deflection_features(valid, summary.vehicle_metrics(valid, validate_sensors(spark, tables_dir)))
    pred, _ = models.deflection_predictor(feats)
    return pred


# Traffic and sensor health


def station_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct vehicles, mean speed and total weight per station and lane."""
    return traffic.station_daily_traffic(_records(spark, tables_dir, "vehicle"))


def hourly_lane_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and mean speed per lane and hour of measurement."""
    return traffic.hourly_lane_flow(_records(spark, tables_dir, "vehicle"))


def traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles, speed and weight per station, lane, axle class and hour, with all totals over these."""
    return traffic.traffic_totals(_records(spark, tables_dir, "vehicle"))


def bridge_concurrent_load(spark: SparkSession, tables_dir: str, span_m: float = 200.0) -> DataFrame:
    """The heaviest traffic load on each station's bridge span at one moment of each day."""
    return passages.bridge_concurrent_load(_records(spark, tables_dir, "vehicle"), span_m)


def nearest_pavement_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's pavement temperature, or that of the last earlier vehicle at its station."""
    return passages.nearest_pavement_temperature(_records(spark, tables_dir, "vehicle"))


def lane_platoons(spark: SparkSession, tables_dir: str, max_gap_s: float = 5.0) -> DataFrame:
    """Vehicles that follow each other closely in one lane, behind the one that leads them."""
    return passages.lane_platoons(_records(spark, tables_dir, "vehicle"), max_gap_s)


def vehicle_reidentification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trucks recognised at a second station, with their travel time and how differently the two scales weigh them."""
    return passages.vehicle_reidentification(_records(spark, tables_dir, "vehicle"))


def calibrate_weighing_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lanes whose scales weigh too heavy or too light, by the front axles of five-axle trucks."""
    return passages.calibrate_weighing_lanes(_records(spark, tables_dir, "vehicle"))


def approx_vehicles_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per station and day."""
    return traffic.approx_vehicles_per_station(_records(spark, tables_dir, "vehicle"))


def station_sensor_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and station, the share of passages with a valid deflection waveform."""
    return traffic.station_sensor_coverage(_records(spark, tables_dir, "vehicle"), validate_sensors(spark, tables_dir))


def lane_deflection_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean deflection per lane and axle class beside that of the other lanes."""
    return traffic.lane_deflection_profile(_records(spark, tables_dir, "vehicle"), vehicle_metrics(spark, tables_dir))


def rolling_deflection_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, daily mean deflection and its trailing seven-day mean."""
    return traffic.rolling_deflection_trend(_records(spark, tables_dir, "vehicle"), vehicle_metrics(spark, tables_dir))


def deflection_by_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deflection per axle class in one-degree pavement temperature bands."""
    return traffic.deflection_by_temperature(summarize_vehicles(spark, tables_dir))


def axle_class_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and axle class, vehicles surviving staging, validation and the summary."""
    # Staged rows feed three differently pruned branches; one checkpoint keeps
    # the feed from being parsed once per branch.
    staged = explore.materialize(stage_vehicles(spark, tables_dir))
    valid = quality.validate_vehicles(staged)
    summ = summary.summarize_vehicles(valid, validate_sensors(spark, tables_dir))
    return traffic.axle_class_yield(staged, valid, summ)


def temperature_sensor_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings count and temperature range of each road temperature sensor."""
    rec = _records(spark, tables_dir, "vehicle", with_digest=True).where("well_formed")
    rows = _temperatures_with_station(rec)
    return traffic.temperature_sensor_daily(_distinct_lines(rows, ("sensor_pos",)))


def _temperatures_with_station(records: DataFrame) -> DataFrame:
    """Temperature lists of records with the record's station and line digest."""
    t = records.select(
        "date", "line_digest", F.col("r.metrologicalId").alias("metrologicalId"),
        F.posexplode("r.temperatureRecordIds").alias("sensor_pos", "_s"),
    )
    return t.select(
        "date", "line_digest", "metrologicalId", "sensor_pos",
        F.col("_s.serialNumber").alias("temperatureRecordIds_sn"),
        F.col("_s.stripesTemperature").alias("stripesTemperature"),
    )


def deflection_sensor_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily waveform counts, empty signals, real dips and mean minimum per deflection sensor."""
    rec = parse.parse_feed(_feed(spark, tables_dir, "sensor"), SENSOR_STAGE_DDL, with_digest=True)
    rows = flatten.waveform_extrema(rec, extra=("line_digest",))
    rows = _distinct_lines(rows, ("axle_pos", "wheel_pos", "cluster_pos", "channel_pos"))
    return traffic.deflection_sensor_health(rows)


def notification_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily notification counts by normalized type and title."""
    rec = parse.parse_feed(_feed(spark, tables_dir, "sensor"), SENSOR_NOTICE_DDL, with_digest=True)
    rows = _notifications_with_digest(rec)
    return traffic.notification_counts(_distinct_lines(rows, ("notification_pos",)))


def fault_combinations(spark: SparkSession, tables_dir: str, min_share: float = 0.001) -> DataFrame:
    """Sensor faults that are reported together more often than by chance."""
    return faults.fault_combinations(_records(spark, tables_dir, "sensor", with_digest=True), min_share)


def _notifications_with_digest(records: DataFrame) -> DataFrame:
    """Notifications of sensor records with the line digest."""
    n = records.where("is_record").select(
        "date", "line_digest", F.posexplode("r.notifications").alias("notification_pos", "_m")
    )
    return n.select(
        "date", "line_digest", "notification_pos",
        F.col("_m.notificationType").alias("notificationType"), F.col("_m.title").alias("title"),
    )


def force_area_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and day, the contact area recorded by the force feed."""
    return traffic.force_area_summary(stage_force_records(spark, tables_dir))


# Loads and the road


def wheel_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wheel's load, contact area, contact pressure and the deflection under it."""
    return pavement.wheel_passages(*(_records(spark, tables_dir, f) for f in ("vehicle", "sensor", "force")))


def pavement_strength_by_lane(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lane's deflection under a standard wheel at a standard temperature."""
    wheels = pavement.matched_wheels(_records(spark, tables_dir, "vehicle"), _records(spark, tables_dir, "sensor"))
    return pavement.pavement_strength_by_lane(wheels)


def pavement_damage_by_lane(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and accumulated wear of each lane in standard axles."""
    return pavement.pavement_damage_by_lane(_records(spark, tables_dir, "vehicle"))


def axle_group_overloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's axle groups against their legal load."""
    return pavement.axle_group_overloads(_records(spark, tables_dir, "vehicle"))


def calibrate_deflection_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much deeper or shallower each deflection sensor reads than its neighbours."""
    return pavement.calibrate_deflection_sensors(_records(spark, tables_dir, "sensor", with_digest=True))


def sensor_level_shifts(spark: SparkSession, tables_dir: str, min_wheels: int = 5) -> DataFrame:
    """The day on which each deflection sensor began to read deeper or shallower than before."""
    return pavement.sensor_level_shifts(_records(spark, tables_dir, "sensor", with_digest=True), min_wheels=min_wheels)


def waveform_shapes(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Deflection waveforms grouped by shape, to tell normal dips from flat, noisy or broken signals."""
    return shapes.waveform_shapes(parse.parse_feed(_feed(spark, tables_dir, "sensor"), SENSOR_STAGE_DDL), k)


def current_vehicle_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of each vehicle after all re-sends and corrections."""
    records = _records(spark, tables_dir, "vehicle", with_digest=True)
    return pavement.current_vehicle_records(records, read_table(spark, tables_dir, "feed_files"))


# Feed monitoring


def axle_count_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether vehicle and sensor records of a vehicle agree on axles and wheels."""
    return monitoring.axle_count_agreement(_records(spark, tables_dir, "vehicle"), _records(spark, tables_dir, "sensor"))


def unmatched_vehicle_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, vehicle ids present in only one of the vehicle and sensor feeds."""
    return monitoring.unmatched_vehicle_ids(_records(spark, tables_dir, "vehicle"), _records(spark, tables_dir, "sensor"))


def explain_missing_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every vehicle of a day, whether it reached the summary and, if not, what it was lost for."""
    vehicles = parse.parse_feed(_feed(spark, tables_dir, "vehicle"), VEHICLE_STAGE_DDL)
    return losses.explain_missing_vehicles(vehicles, parse.parse_feed(_feed(spark, tables_dir, "sensor"), SENSOR_STAGE_DDL))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records filed in a day folder later than the day they were measured."""
    return monitoring.late_arrivals({f: _records(spark, tables_dir, f) for f in ("vehicle", "sensor")})


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ids carried by more than one record line of a feed."""
    return monitoring.duplicate_records(
        {f: _records(spark, tables_dir, f, with_digest=True) for f in ("vehicle", "sensor", "force")}
    )


def feed_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: line kinds, repeats, size agreement and lateness."""
    feeds = {f: _feed(spark, tables_dir, f) for f in ("vehicle", "sensor", "force")}
    classified = reduce(DataFrame.unionByName, (parse.classify_lines(lines, f) for f, lines in feeds.items()))
    lines = reduce(DataFrame.unionByName, (x.withColumn("feed", F.lit(f)) for f, x in feeds.items()))
    return monitoring.feed_file_quality(read_table(spark, tables_dir, "feed_files"), classified, lines)


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New fields, unused fields and ill-fitting values of the feeds, against their example documents."""
    names = F.create_map(*[F.lit(x) for feed, name in EXEMPLARS.items() for x in (name, feed)])
    leaves = exemplar.exemplar_schema_paths(read_table(spark, tables_dir, "feed_exemplars")).select(
        names[F.col("schema_type")].alias("feed"), F.col("path").alias("field_path"), F.col("type").alias("exemplar_type")
    )
    places = [
        drift.scalars_by_place(_records(spark, tables_dir, feed)).withColumn("feed", F.lit(feed)) for feed in EXEMPLARS
    ]
    return drift.feed_schema_drift(reduce(DataFrame.unionByName, places), leaves.where(F.col("feed").isNotNull()))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts after each step of the daily run, per day."""
    v_lines, s_lines = _feed(spark, tables_dir, "vehicle"), _feed(spark, tables_dir, "sensor")
    v_rec = _records(spark, tables_dir, "vehicle")
    s_rec = _records(spark, tables_dir, "sensor")
    staged_v, staged_s = staging.stage_vehicles(v_lines), staging.stage_sensors(s_lines)
    valid_v, valid_s = quality.validate_vehicles(staged_v), quality.validate_sensors(staged_s)
    day = folder_day("path").alias("date")
    counts = {
        "vehicle_lines": monitoring.count_by_day(v_lines.select(day)),
        "vehicle_flat": monitoring.flat_vehicle_count(v_rec),
        "vehicle_staged": monitoring.count_by_day(staged_v),
        "vehicle_valid": monitoring.count_by_day(valid_v),
        "sensor_lines": monitoring.count_by_day(s_lines.select(day)),
        "sensor_flat": monitoring.flat_sensor_count(s_rec),
        "sensor_staged": monitoring.count_by_day(staged_s),
        "sensor_valid": monitoring.count_by_day(valid_s),
        "joined": monitoring.joined_count(valid_v, valid_s),
        "summary": monitoring.count_by_day(summary.summarize_vehicles(valid_v, valid_s)),
    }
    days = v_lines.select(day).unionByName(s_lines.select(day)).where(F.col("date").isNotNull()).distinct()
    return monitoring.stage_row_counts(counts, days)


# Stored runs


def _warehouse(spark: SparkSession, name: str) -> pipeline.Warehouse:
    return pipeline.Warehouse(spark, new_run_root(spark, name))


def daily_vehicle_summary(spark: SparkSession, tables_dir: str, day: str = FIRST_DAY) -> DataFrame:
    """Run one day from both raw feeds through staging, validation and summary, storing every table."""
    wh = _warehouse(spark, "daily")
    v, s, f = (_feed(spark, tables_dir, x) for x in ("vehicle", "sensor", "force"))
    return pipeline.run_days(spark, v, s, [day], wh, force_lines=f)


def backfill_days(spark: SparkSession, tables_dir: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Reprocess a range of days, each from its own folders, and return their summaries."""
    wh = _warehouse(spark, "backfill")
    v, s, f = (_feed(spark, tables_dir, x) for x in ("vehicle", "sensor", "force"))
    return pipeline.backfill_days(spark, v, s, start, end, wh, force_lines=f)


def upsert_vehicle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a run of every day folder into one multi-day summary table and return the table."""
    wh = _warehouse(spark, "upsert")
    v, s = _feed(spark, tables_dir, "vehicle"), _feed(spark, tables_dir, "sensor")
    pipeline.upsert_vehicle_summary(spark, v, s, pipeline.folder_days(v, s), wh)
    return wh.read("summary")


def restate_late_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every day's summary as its daily run saw it, then rerun the days with late files and report what changed."""
    wh = _warehouse(spark, "restate")
    v, s = _feed(spark, tables_dir, "vehicle"), _feed(spark, tables_dir, "sensor")
    late = pipeline.late_files(read_table(spark, tables_dir, "feed_files"))
    on_time = [x.join(late, "path", "left_anti").select(*x.columns) for x in (v, s)]
    days = pipeline.folder_days(v, s)
    wh.replace("summary", pipeline.summaries_of(*on_time, days), days)
    return pipeline.restate_late_days(v, s, late, wh)
