"""SQL over named frames, with values passed as parameters rather than spliced into the text."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str, **args: Any) -> DataFrame:
    """Register each frame as a temporary view under its name and run ``query``.

    Values are bound as named parameters (``:threshold`` in the text,
    ``threshold=-0.02`` here), so they are never formatted into the SQL. The
    result is a lazy DataFrame planned together with the frames behind the
    views.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or None)
