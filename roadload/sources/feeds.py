"""Reading the raw feeds.

A feed is a frame of lines ``(path, line, value)``: one row per text line of a
landed JSON-lines file, ``line`` 1-based within the file. Feeds arrive either
already tabulated (a Parquet table of lines) or as the landed text files
themselves; both readers give the same frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadload.functions.columns import DAY_FOLDER
from roadload.sources.schemas import FEED_LINES

FEEDS = ("vehicle", "sensor", "force")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_feed_table(spark: SparkSession, tables_dir: str, feed: str, *, partitions: int | None = None) -> DataFrame:
    """The tabulated lines of one feed (``vehicle``, ``sensor`` or ``force``).

    Parsing JSON is the heaviest step of every job, and it runs in the scan's
    tasks. A feed table stored as a few large row groups would give only a
    few such tasks. With ``partitions``, or else the session's setting
    ``spark.roadload.feed.partitions``, the lines are first spread round-robin over
    so many tasks. Without either the table is read as it is, which is right
    for tables with many row groups.
    """
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {FEEDS}")
    lines = read_table(spark, tables_dir, f"{feed}_feed").select("path", "line", "value")
    partitions = partitions or int(spark.conf.get("spark.roadload.feed.partitions", "0"))
    return lines.repartition(partitions) if partitions else lines


def split_file_lines(files: DataFrame, *, path_prefix: str | None = None) -> DataFrame:
    """Whole files ``(path, value)`` to lines ``(path, line, value)``, 1-based.

    A final newline ends the last line rather than starting an empty one, and
    an empty file has no lines. ``path`` is made relative to ``path_prefix``.
    """
    if path_prefix is not None:
        prefix = path_prefix.rstrip("/") + "/"
        files = files.withColumn(
            "path",
            F.when(F.col("path").startswith(prefix), F.substring("path", len(prefix) + 1, 1 << 30)).otherwise(
                F.col("path")
            ),
        )
    body = F.regexp_replace("value", r"\n\z", "")
    parts = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n"))
    lines = files.select("path", F.posexplode(parts).alias("pos", "value"))
    return lines.select("path", (F.col("pos") + 1).cast("bigint").alias("line"), "value")


def read_feed_text(spark: SparkSession, root: str, *, path_prefix: str | None = None) -> DataFrame:
    """Landed feed files under ``root`` as lines ``(path, line, value)``.

    Every file below ``root`` is read, whatever its suffix; Spark skips names
    starting with ``.`` or ``_``. Each file is one task (feed files hold up to
    about a thousand lines), split on ``\\n`` so that line numbers are exact.
    """
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    if path_prefix is not None:
        path_prefix = qualified_path(spark, path_prefix)
    return split_file_lines(files, path_prefix=path_prefix).to(FEED_LINES)


def qualified_path(spark: SparkSession, path: str) -> str:
    """A path with its file-system scheme, as Spark reports file paths (``file:/...``, ``s3a://...``)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString())


def scan_day_files(lines: DataFrame, feed: str, day: str) -> DataFrame:
    """The lines of one feed whose path lies in the ``raw/<feed>/<day>/`` folder.

    ``path`` is relative, as in the feed tables, so the filter is a prefix that
    Parquet's statistics can use. A day without files gives an empty frame with
    the line schema.
    """
    return lines.where(F.col("path").startswith(f"raw/{feed}/{day}/")).select("path", "line", "value")


def day_folder_of(feed: str) -> str:
    """Regular expression of a feed's day folder, for partition-style filters."""
    return rf"(?:^|/)raw/{feed}/" + DAY_FOLDER.removeprefix("(?:^|/)")


# The vehicle lines of the 2031-05-05 day folder, in SQL over the feed table
# (the default feed and day of ``scan_day_files``).
DAY_FOLDER_LINES_SQL = """
SELECT path, line, value
FROM vehicle_feed
WHERE path LIKE 'raw/vehicle/2031-05-05/%'
"""
