"""Named input tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depradar.sources import fs


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter from which table ``name`` can be streamed.

    A table stored as a folder is streamed from that folder. A stream cannot
    start from a single file, so for one the root is filtered by its name.
    """
    path = table_path(root, name)
    return (path, None) if fs.is_dir(spark, path) else (root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))
