"""Silver and gold storage on Parquet.

* Silver tables are append-only; :func:`append_sorted` clusters each write by
  its key so Parquet min/max statistics let lookups skip files.
* Gold tables are replaced as a whole. :func:`replace_table` writes a new,
  time-ordered version folder; Spark's commit protocol drops the ``_SUCCESS``
  marker only after every file is in place. :func:`read_current` reads the
  newest version that carries the marker, so a reader sees the old table or
  the new one, never a partial write. Old versions are left for retention
  policies to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from depradar.session import new_run_id, workspace
from depradar.sources import fs

VERSION_PREFIX = "v-"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the workspace and read it back.

    This cuts its lineage, and Spark then knows its size in bytes and chooses
    joins itself. Nothing stays in memory for a later query to pick up.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_sorted(
    df: DataFrame, path: str, keys: list[str], partitions: int | None = None
) -> None:
    """Append ``df`` to ``path`` range-partitioned and sorted by ``keys`` within each file.

    Range partitioning samples the keys, so each output file covers a narrow,
    non-overlapping key range; nothing is deduplicated.
    """
    # Without a count, Spark merges partitions to the session's target size.
    ranges = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    (
        ranges
        .sortWithinPartitions(*keys)
        .write.mode("append")
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the table at ``path``; it becomes current on commit."""
    return replace_table_counted(df, path)[0]


def replace_table_counted(df: DataFrame, path: str) -> tuple[str, int]:
    """:func:`replace_table` that also returns the rows written, counted during the write."""
    target = f"{path.rstrip('/')}/{new_run_id('v')}"
    observation = Observation("rows_written")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(target)
    return target, int(observation.get["rows"])


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of the table at ``path``."""
    root = path.rstrip("/")
    for name in reversed(fs.list_dirs(spark, root)):
        if name.startswith(VERSION_PREFIX) and fs.exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by :func:`replace_table`."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version of table at {path}")
    return spark.read.parquet(version)


def has_current(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None
