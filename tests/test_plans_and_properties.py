"""Properties of the jobs (order, partitioning, repeats) and the shape of their physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadload import jobs
from roadload.operators import quality, staging, summary
from roadload.sources.feeds import read_feed_table


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def rows(df):
    return sorted(map(tuple, df.collect()), key=_key)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def test_staging_ignores_order_partitioning_and_repeats(spark, folder):
    lines = read_feed_table(spark, folder, "vehicle")
    base = rows(staging.stage_vehicles(lines))
    shuffled = lines.orderBy(F.rand(5)).repartition(13)
    assert rows(staging.stage_vehicles(shuffled)) == base
    assert rows(staging.stage_vehicles(lines.unionByName(lines).coalesce(1))) == base
    s_lines = read_feed_table(spark, folder, "sensor")
    s_base = rows(staging.stage_sensors(s_lines))
    assert rows(staging.stage_sensors(s_lines.unionByName(s_lines).repartition(3))) == s_base


def test_summary_of_all_days_is_the_union_of_single_days(spark, folder):
    v, s = read_feed_table(spark, folder, "vehicle"), read_feed_table(spark, folder, "sensor")
    whole = summary.summarize_vehicles(
        quality.validate_vehicles(staging.stage_vehicles(v)), quality.validate_sensors(staging.stage_sensors(s))
    )
    days = ["2031-05-05", "2031-05-09"]
    for day in days:
        pick_v = v.where(F.col("path").contains(f"/{day}/"))
        pick_s = s.where(F.col("path").contains(f"/{day}/"))
        one = summary.summarize_vehicles(
            quality.validate_vehicles(staging.stage_vehicles(pick_v)),
            quality.validate_sensors(staging.stage_sensors(pick_s)),
        )
        assert rows(one) == rows(whole.where(F.col("date") == F.lit(day).cast("date")))


BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    [
        "stage_vehicles",
        "summarize_vehicles",
        "vehicle_metrics",
        "station_daily_traffic",
        "hourly_lane_flow",
        "feed_file_quality",
        "notification_counts",
        "heaviest_vehicles_per_day",
        "axle_count_agreement",
        "unmatched_vehicle_ids",
    ],
)
def test_plans_stay_in_the_jvm_without_pair_products(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in BANNED:
        assert word not in plan, (name, word)


def test_each_feed_is_parsed_once_and_scans_are_pruned(spark, folder):
    df = jobs.summarize_vehicles(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 2
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<path:string,value:string>" in formatted


def test_top_k_limits_rows_before_the_shuffle(spark, folder):
    plan = jobs.heaviest_vehicles_per_day(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_both_validation_plans_keep_the_same_rows(spark, folder):
    staged = jobs.stage_vehicles(spark, folder)
    assert rows(quality.validate_vehicles(staged, by="window")) == rows(quality.validate_vehicles(staged, by="join"))
