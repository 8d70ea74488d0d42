"""The numbers behind the dashboard: scatter points, box plots, rankings, fits.

All of these read the per-vehicle metrics table (``summary.vehicle_metrics``)
and stay distributed: per-day statistics are grouped aggregates, quartiles
come from ``quantiles`` (no day is gathered into one task), per-day results
that are reattached to rows are equi-joined on the day, and top-k rankings
use a window whose row limit Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadload.functions.columns import per_tonne
from roadload.operators.quantiles import approx_quantiles, exact_quantiles
from roadload.plans.storage import require_checkpoint_dir

BASE_METRICS = (
    "average_GVW",
    "average_speed",
    "average_wheel_weight",
    "deflection_mean",
    "deflection_min",
    "deflection_max",
)
METRICS = (*BASE_METRICS, "deflection_per_load")
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def metric(name: str, basis: str = "max") -> Column:
    """A dashboard metric by name.

    ``deflection_per_load`` is deflection per tonne of wheel load: the
    shallowest dip (``basis="max"``, the one-day scatter) or the mean dip
    (``basis="mean"``, the all-days distribution) over
    ``average_wheel_weight / 1000``; null when that weight is 0 or null.
    """
    if name == "deflection_per_load":
        if basis not in ("max", "mean"):
            raise ValueError("basis must be 'max' or 'mean'")
        return per_tonne(F.col(f"deflection_{basis}"), F.col("average_wheel_weight"))
    if name not in BASE_METRICS:
        raise ValueError(f"unknown metric {name!r}; expected one of {METRICS}")
    return F.col(name)


def filter_axle_choice(df: DataFrame, axle_count: int | str = "All") -> DataFrame:
    """One axle class, or every vehicle for ``"All"``."""
    if isinstance(axle_count, str) and axle_count.lower() == "all":
        return df
    return df.where(F.col("axleCount") == F.lit(int(axle_count)))


def select_metric_pair(df: DataFrame, x: str, y: str, basis: str = "max") -> DataFrame:
    """Two metrics (possibly the same one) as ``x`` and ``y``, with the vehicle's keys."""
    return df.select("date", "bvrId", "axleCount", metric(x, basis).alias("x"), metric(y, basis).alias("y"))


def filter_metric_range(df: DataFrame, name: str, lo: float | None, hi: float | None, basis: str = "mean") -> DataFrame:
    """Rows whose metric lies in ``[lo, hi]`` (bounds included; ``None`` leaves a side open).

    A null metric never passes.
    """
    f = metric(name, basis)
    cond = f.isNotNull()
    if lo is not None:
        cond = cond & (f >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (f <= F.lit(float(hi)))
    return df.where(cond)


def metric_scatter(
    metrics: DataFrame,
    day: str,
    x: str = "average_GVW",
    y: str = "average_speed",
    axle_count: int | str = 2,
) -> DataFrame:
    """One day's points for two metrics, with the size of the selection on every row."""
    sel = filter_axle_choice(metrics.where(F.col("date") == F.lit(day).cast("date")), axle_count)
    pts = select_metric_pair(sel, x, y, "max")
    size = sel.groupBy("date").agg(F.count(F.lit(1)).alias("n_selected"))
    return pts.join(size, "date").select("bvrId", "axleCount", "x", "y", "n_selected")


def _box(values: DataFrame, stats: DataFrame, group: list[str]) -> DataFrame:
    """Whiskers and outlier counts from per-group quartiles (Tukey's 1.5 IQR fences)."""
    fences = stats.select(
        *group,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_fence"),
    )
    inside = (F.col("v") >= F.col("lo_fence")) & (F.col("v") <= F.col("hi_fence"))
    return (
        values.where(F.col("v").isNotNull())
        .join(fences, group)
        .groupBy(*group)
        .agg(
            F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
            F.count(F.when(~inside, F.lit(1))).alias("n_outliers"),
        )
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a small derived table (one row per vehicle) to the shared checkpoint folder.

    Box statistics read their values three times (counts, quartiles,
    whiskers); reading a checkpoint instead of the plan that derives the
    values keeps the feeds from being parsed once per read and cuts lineage.
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


BOX_COLUMNS = ["n", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker", "n_outliers"]


def box_stats(
    values: DataFrame, group: list[str], *, approximate: bool = False, accuracy: int = 10000, materialized: bool = False
) -> DataFrame:
    """Box-plot numbers of ``v`` per group; groups whose values are all null get n = 0.

    ``values`` has the group columns and ``v``. Exact quartiles by default;
    ``approximate`` uses the bounded-memory sketch for very large groups.
    """
    if not materialized:
        values = materialize(values)
    groups = values.groupBy(*group).agg(
        F.count("v").alias("n"), F.min("v").alias("min"), F.max("v").alias("max")
    )
    if approximate:
        q = approx_quantiles(values, group, "v", QUARTILES, accuracy).drop("n")
    else:
        q = exact_quantiles(values, group, "v", QUARTILES).drop("n")
    box = _box(values, q, group)
    out = groups.join(q, group, "left").join(box, group, "left")
    return out.select(
        *group,
        *BOX_COLUMNS[:-1],
        F.when(F.col("n") > 0, F.coalesce("n_outliers", F.lit(0))).alias("n_outliers"),
    )


def box_stats_by_day(metrics: DataFrame, metric_name: str = "deflection_mean", *, approximate: bool = False) -> DataFrame:
    """Daily box-plot numbers for one metric over all vehicles of each day."""
    vals = metrics.select("date", metric(metric_name, "mean").alias("v"))
    return box_stats(vals, ["date"], approximate=approximate)


def box_outliers_by_day(metrics: DataFrame, metric_name: str = "deflection_mean") -> DataFrame:
    """The vehicles a daily box plot draws beyond its whiskers."""
    vals = materialize(metrics.select("date", "bvrId", metric(metric_name, "mean").alias("v")))
    q = exact_quantiles(vals, ["date"], "v", QUARTILES)
    fences = q.select(
        "date",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_fence"),
    )
    return (
        vals.where(F.col("v").isNotNull())
        .join(fences, "date")
        .where((F.col("v") < F.col("lo_fence")) | (F.col("v") > F.col("hi_fence")))
        .select("date", "bvrId", F.col("v").alias("value"))
    )


def metric_distribution(
    metrics: DataFrame,
    metric_name: str = "average_wheel_weight",
    filter_metric: str = "average_wheel_weight",
    lo: float | None = 0.0,
    hi: float | None = 1e10,
    axle_count: int | str = 2,
) -> DataFrame:
    """Daily box-plot numbers of one metric over vehicles whose second metric lies in ``[lo, hi]``.

    Bounds are inclusive; ``None`` leaves a side open. A null filter value
    drops the row. ``n_selected`` is the number of kept rows over all days.
    """
    kept = filter_metric_range(filter_axle_choice(metrics, axle_count), filter_metric, lo, hi)
    vals = materialize(kept.select("date", metric(metric_name, "mean").alias("v")))
    stats = box_stats(vals, ["date"], materialized=True)
    per_day = vals.groupBy("date").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per day: the total over all days is a window over this small table.
    total = per_day.select("date", F.sum("_rows").over(Window.partitionBy()).alias("n_selected"))
    return stats.join(total, "date").select("date", *BOX_COLUMNS, "n_selected")


def daily_metric_quantiles(metrics: DataFrame) -> DataFrame:
    """Quartiles and mean of every dashboard metric per day, one row per day and metric."""
    long = metrics.select(
        "date",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), metric(m, "mean").alias("v")) for m in METRICS])
        ).alias("_m"),
    ).select("date", "_m.metric", "_m.v")
    long = materialize(long)
    groups = long.groupBy("date", "metric").agg(F.count("v").alias("n"), F.avg("v").alias("mean"))
    q = exact_quantiles(long, ["date", "metric"], "v", QUARTILES).drop("n")
    return groups.join(q, ["date", "metric"], "left").select("date", "metric", "n", "q1", "median", "q3", "mean")


def _moments(x: str, y: str) -> list[Column]:
    """Count, means, population variances and covariance: the sufficient statistics of a line fit."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.covar_pop(x, y).alias("_cxy"),
    ]


def metric_pair_correlation(metrics: DataFrame, x: str = "average_GVW", y: str = "deflection_mean") -> DataFrame:
    """Pearson correlation of two metrics per day and axle class.

    Null when fewer than two pairs or when either metric does not vary. The
    coefficient is formed from the aggregated moments, guarded so that a
    constant metric never divides by zero.
    """
    pairs = metrics.select("date", "axleCount", metric(x, "max").alias("x"), metric(y, "max").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    agg = pairs.groupBy("date", "axleCount").agg(*_moments("x", "y"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))
    return agg.select("date", "axleCount", "n", F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"))


def deflection_by_axle_class(metrics: DataFrame) -> DataFrame:
    """Daily deflection per axle class, with deflection per tonne of wheel load."""
    return metrics.groupBy("date", "axleCount").agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.avg("deflection_mean").alias("mean_deflection"),
        F.min("deflection_min").alias("min_deflection"),
        F.max("deflection_max").alias("max_deflection"),
        F.avg(per_tonne("deflection_mean", "average_wheel_weight")).alias("mean_deflection_per_load"),
    )


def gross_weight_spectrum(metrics: DataFrame, bin_kg: int = 1000) -> DataFrame:
    """Daily histogram of gross vehicle weight in ``bin_kg`` bins per axle class."""
    return (
        metrics.where(F.col("average_GVW").isNotNull())
        .select(
            "date",
            "axleCount",
            (F.floor(F.col("average_GVW") / F.lit(float(bin_kg))) * F.lit(bin_kg)).cast("bigint").alias("bin_start_kg"),
        )
        .groupBy("date", "axleCount", "bin_start_kg")
        .agg(F.count(F.lit(1)).alias("n_vehicles"))
    )


def axle_load_spectrum(valid_vehicles: DataFrame, bin_kg: int = 1000) -> DataFrame:
    """Daily histogram of single-axle loads in ``bin_kg`` bins per axle class.

    A wheel's load is the mean of its tyre-patch weights and an axle's load
    the sum of its wheels, the way the stations themselves build axle weights.
    Only fully measured (validated) vehicles count, so every axle has both
    wheels with both patches. Two pre-aggregated groupings, no join.
    """
    wheels = valid_vehicles.where(F.col("bvrId").isNotNull()).groupBy(
        "date", "bvrId", "axleCount", "axle_index", "wheelPosition"
    ).agg(F.avg("patch_weight").alias("wheel_kg"))
    axles = wheels.groupBy("date", "bvrId", "axleCount", "axle_index").agg(F.sum("wheel_kg").alias("axle_kg"))
    return (
        axles.where(F.col("axle_kg").isNotNull())
        .select(
            "date",
            "axleCount",
            (F.floor(F.col("axle_kg") / F.lit(float(bin_kg))) * F.lit(bin_kg)).cast("bigint").alias("bin_start_kg"),
        )
        .groupBy("date", "axleCount", "bin_start_kg")
        .agg(F.count(F.lit(1)).alias("n_axles"))
    )


def speed_band_deflection(metrics: DataFrame, band_kmh: int = 10) -> DataFrame:
    """Mean road deflection per ``band_kmh`` speed band and axle class, over all days.

    Slower vehicles load the pavement longer; comparing bands of one axle
    class, with the mean gross weight alongside, separates the speed effect
    from the load effect.
    """
    rows = metrics.where(F.col("average_speed").isNotNull())
    band = (F.floor(F.col("average_speed") / F.lit(float(band_kmh))) * F.lit(band_kmh)).cast("int")
    return rows.groupBy("axleCount", band.alias("band_start_kmh")).agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.avg("deflection_mean").alias("mean_deflection"),
        F.avg(F.col("average_GVW") / F.lit(1000.0)).alias("mean_weight_t"),
    )


def top_per_day(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each day in ``order`` (ties by ``bvrId``), with ``rank`` 1..k.

    ``row_number() <= k`` lets Spark keep only the top rows of each day in
    every task before the shuffle, so no day is moved whole.
    """
    w = Window.partitionBy("date").orderBy(*order, F.col("bvrId").asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def heaviest_vehicles_per_day(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest matched vehicles of each day."""
    rows = metrics.where(F.col("average_GVW").isNotNull())
    return top_per_day(rows, [F.col("average_GVW").desc()], k).select(
        "date", "rank", "bvrId", "axleCount", "average_GVW"
    )


def deepest_deflections_per_day(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with the deepest road deflection each day."""
    rows = metrics.where(F.col("deflection_min").isNotNull())
    return top_per_day(rows, [F.col("deflection_min").asc()], k).select(
        "date", "rank", "bvrId", "axleCount", "deflection_min", "average_GVW"
    )


def deflection_load_fit(metrics: DataFrame) -> DataFrame:
    """Least-squares line of mean deflection against gross weight (kg) per axle class.

    ``slope = cov(x, y) / var(x)``, ``intercept = mean(y) - slope * mean(x)``
    and ``r2 = cov^2 / (var(x) var(y))``; null where the line or the score is
    undefined (fewer than two vehicles, or no variation).
    """
    rows = metrics.where(F.col("average_GVW").isNotNull() & F.col("deflection_mean").isNotNull())
    agg = rows.groupBy("axleCount").agg(*_moments("average_GVW", "deflection_mean"))
    fit = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.col("_cxy") / F.col("_vx")
    return agg.select(
        "axleCount",
        "n",
        F.when(fit, slope).alias("slope"),
        F.when(fit, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(fit & (F.col("_vy") > 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"),
    )
