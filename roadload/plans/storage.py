"""Table storage: day-partitioned Parquet with whole-day replacement.

Every write goes to a folder of its own, ``<table>/version=<id>/date=<day>/...``, and counts only once a small pointer
file in ``<table>/_pointers`` names it, as the last step. For each day readers take the newest version that a pointer
names. So a reader sees the old day or the new one, whenever it looks and wherever a writer stopped, and neither readers
nor writers ever move or delete a file. From time to time all pointers so far are folded into one file, so that a read
stays cheap after many versions. ``replaced_folders`` lists what no reader needs any more, for a retention job.
Reads always pass the declared schema, so partition values such as serial ``007`` stay text and an empty table reads as
an empty, typed frame.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Pointer files that a reader opens at most, beside one folded file.
FOLD_AFTER = 20
#: Tables of less than this are written by all cores, whatever the size of their folders.
SMALL_BYTES = 1 << 30


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    A local session without one uses a folder below its SQL warehouse. On a cluster that could be a machine's own disk,
    so a session without the setting fails there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_roadload_checkpoints"
    return root.rstrip("/")


def require_checkpoint_dir(spark: SparkSession) -> None:
    """Make the configured shared checkpoint folder the context's checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables below the shared checkpoint folder."""
    return f"{shared_root(spark)}/roadload/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def count_files(spark: SparkSession, pattern: str) -> int:
    """How many files and folders match a pattern such as ``<root>/*/*``."""
    fs, p = _fs(spark, pattern)
    return len(fs.globStatus(p) or [])


def _read_json(spark: SparkSession, path: str) -> dict:
    fs, file = _fs(spark, path)
    stream = fs.open(file)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _pointer_names(spark: SparkSession, table: str) -> tuple[list[str], list[str]]:
    """Names of the pointer files and of the folded ones, newest first."""
    fs, folder = _fs(spark, f"{table}/_pointers")
    names = sorted((x.getPath().getName() for x in fs.listStatus(folder)), reverse=True) if fs.exists(folder) else []
    return [x for x in names if x.endswith(".json")], [x for x in names if x.endswith(".folded")]


def _current(spark: SparkSession, table: str) -> tuple[dict[str, tuple[str, bool]], list[str], int]:
    """Each partition folder's newest (version, whether it has rows), all versions in it, and how many were not folded.

    Reads the newest folded file and the pointers that it does not cover, so the cost does not grow with the versions.
    """
    names, folded = _pointer_names(spark, table)
    known = _read_json(spark, f"{table}/_pointers/{folded[0]}") if folded else {"covers": [], "newest": {}}
    newest = {name: tuple(x) for name, x in known["newest"].items()}
    fresh = sorted({*names} - {*known["covers"]})
    for file in fresh:
        pointer, version = _read_json(spark, f"{table}/_pointers/{file}"), file.removesuffix(".json")
        for name in pointer["replaced"]:
            newest[name] = max(newest.get(name, ("", False)), (version, name in pointer["filled"]))
    return newest, names, len(fresh)


def _live_folders(spark: SparkSession, table: str) -> dict[str, str | None]:
    """For each partition folder such as ``date=2031-05-05``, the path of its newest version; None if that is empty."""
    newest = _current(spark, table)[0]
    return {name: f"{table}/version={version}/{name}" if filled else None for name, (version, filled) in newest.items()}


def replaced_folders(spark: SparkSession, table: str) -> list[str]:
    """Paths below ``table`` that finished versions have replaced. Delete them once no running job still reads them."""
    live = set(_live_folders(spark, table).values())
    every = []
    for file in _pointer_names(spark, table)[0]:
        filled = _read_json(spark, f"{table}/_pointers/{file}")["filled"]
        every += [f"{table}/version={file.removesuffix('.json')}/{name}" for name in filled]
    return sorted(x for x in every if x not in live and path_exists(spark, x))


def _by_folder(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """The rows of each folder brought together, so that about one file is written for it.

    Adaptive execution splits folders that are too large for one task, but merges small ones into few tasks, which then
    write file after file. So rows that Spark estimates at less than ``SMALL_BYTES`` are spread over all cores instead.
    Folders of one level, such as days, are few, and each would then be one task's alone: those are always left to
    adaptive execution.
    """
    if len(folders) == 1:
        return df.hint("rebalance", *folders)
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if estimate < SMALL_BYTES:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *folders)
    return df.hint("rebalance", *folders)


def replace_partitions(
    df: DataFrame,
    table: str,
    column: str,
    values: Iterable,
    partition_cols: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Replace the ``column=<value>`` folders of ``table`` for the given values with ``df``'s rows.

    Every listed value is replaced whole, including values for which ``df``
    has no rows (they end up empty); rows with other values are not written.
    """
    spark = df.sparkSession
    values = sorted({str(v) for v in values})
    if not values:
        return
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    # Rows are sorted by ``sort_by`` inside each file (vehicle order), which
    # keeps Parquet min/max statistics tight for lookups by those columns.
    (
        _by_folder(df.where(F.col(column).cast("string").isin(values)), [column, *partition_cols])
        .sortWithinPartitions(column, *partition_cols, *sort_by)
        .write.mode("errorifexists")
        .partitionBy(column, *partition_cols)
        .parquet(f"{table}/version={version}")
    )
    fs, folder = _fs(spark, f"{table}/version={version}")
    filled = sorted(x.getPath().getName() for x in fs.listStatus(folder) if x.isDirectory() and "=" in x.getPath().getName())
    _publish(spark, table, version, {"replaced": [f"{column}={v}" for v in values], "filled": filled})


def _write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write the file under another name and rename that, so that it is never half there."""
    fs, draft = _fs(spark, f"{path}.draft")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    if not fs.rename(draft, _fs(spark, path)[1]):
        raise RuntimeError(f"could not publish {path}")


def _publish(spark: SparkSession, table: str, version: str, pointer: dict) -> None:
    """Write the version's pointer; after every ``FOLD_AFTER`` of them, fold what is known so far into one file."""
    _write_json(spark, f"{table}/_pointers/{version}.json", pointer)
    newest, names, fresh = _current(spark, table)
    if fresh >= FOLD_AFTER:
        _write_json(spark, f"{table}/_pointers/{time.time_ns():020d}-{uuid.uuid4().hex[:12]}.folded", {"covers": names, "newest": newest})


def replace_days(
    df: DataFrame, table: str, days: Iterable, partition_cols: Sequence[str] = (), sort_by: Sequence[str] = ()
) -> None:
    """Replace whole days (``date=<day>`` folders) of ``table`` with ``df``'s rows of those days."""
    replace_partitions(df, table, "date", days, partition_cols, sort_by)


def append_rows(df: DataFrame, table: str, partition_cols: Sequence[str] = ()) -> None:
    """Append rows to a table, partitioned by ``partition_cols``.

    Appending does not replace anything: running the same day twice doubles
    its rows, which makes complete vehicles fail validation. It is meant for
    tables that are only ever added to, such as quarantined lines or logs.
    """
    df.hint("rebalance", *partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(table)


def read_days(
    spark: SparkSession, table: str, schema: T.StructType, days: Iterable[str] | None = None
) -> DataFrame:
    """Read a stored table with its declared schema, optionally only some days.

    Only the folders of those days are listed and scanned. Rows that ``append_rows`` added are read too.
    """
    wanted = None if days is None else {f"date={d}" for d in days}
    live = [x for name, x in _live_folders(spark, table).items() if x and (wanted is None or name in wanted)]
    versioned = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
    found = spark.createDataFrame([], schema)
    if live:
        found = spark.read.schema(versioned).option("basePath", table).parquet(*live).select(*schema.fieldNames())
    if path_exists(spark, table):
        fs, folder = _fs(spark, table)
        names = [x.getPath().getName() for x in fs.listStatus(folder) if x.isDirectory()]
        names = [x for x in names if "=" in x and not x.startswith("version=") and (wanted is None or x in wanted)]
        if names:
            paths = [f"{table}/{x}" for x in names]
            added = spark.read.schema(schema).option("basePath", table).parquet(*paths).select(*schema.fieldNames())
            found = found.unionByName(added) if live else added
    return found
