"""Loaded advisory tables with incremental, retry-safe appends.

Every load writes its child tables first, then its root rows, then a cursor
record, each to a folder of its own under ``root``, and is then added to the store's list of
loads (:mod:`depradar.sources.loads`). Readers take listed loads only, so all
tables of a load appear at once; an unfinished one stays invisible, and a crash
repeats it without losing or duplicating anything. Load ids derive from the loaded
revisions, so of two attempts at one sync the first finished one counts.

With more than ``COMPACT_AFTER`` loads, a sync rewrites the newest ones as one. So a reader opens one
list and few folders, however long the store has been filled.

A base snapshot (tables loaded before this store existed) can be supplied;
the store then reads base rows plus its own loads.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar import schemas
from depradar.operators import advisories as adv
from depradar.session import checkpoint_dir
from depradar.sources.loads import Load, LoadList, newest_of_like_size

SCHEMAS = {
    "advisory_cwes": schemas.ADVISORY_CWES,
    "advisory_packages": schemas.ADVISORY_PACKAGES,
    "advisories": schemas.ADVISORIES,
}
CURSOR_SCHEMA = "load_id string, cursor_before timestamp, cursor_after timestamp, new_revisions bigint"
COMPACT_AFTER = 32


@dataclass
class SyncResult:
    load_id: str | None
    root: DataFrame
    cwes: DataFrame
    packages: DataFrame
    cursor_before: object
    cursor_after: object


class AdvisoryStore:
    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.list = LoadList(spark, root)
        self.base = base or {}

    # -- reading ------------------------------------------------------------------------------

    def loads(self) -> list[str]:
        """Ids of all finished loads."""
        return [load_id for load in self.list.loads() for load_id in load.ids]

    def table(self, table: str) -> DataFrame:
        """Base rows plus the rows of every finished load of ``table``, read in one scan."""
        schema = SCHEMAS[table]
        columns = [f.name for f in schema.fields]
        folders = self.list.folders(table)
        loaded = self.spark.read.schema(schema).parquet(*folders) if folders else None
        if table in self.base:
            base = self.base[table].select(*columns)
            return base if loaded is None else base.unionByName(loaded)
        return loaded if loaded is not None else self.spark.createDataFrame([], schema)

    def cursors(self) -> DataFrame:
        """Cursor before and after every finished load."""
        folders = self.list.folders("cursor")
        return self.spark.read.schema(CURSOR_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], CURSOR_SCHEMA)

    def advisories(self) -> DataFrame:
        return self.table("advisories")

    def cwes(self) -> DataFrame:
        return self.table("advisory_cwes")

    def packages(self) -> DataFrame:
        return self.table("advisory_packages")

    def cursor(self):
        return adv.current_cursor(self.advisories())

    # -- writing ------------------------------------------------------------------------------

    def compact(self) -> None:
        """Rewrite the newest loads as one; readers see the old folders or the new ones."""
        old = newest_of_like_size(self.list.loads())
        if len(old) < 2:
            return
        parts = {}
        for table, schema in {**SCHEMAS, "cursor": CURSOR_SCHEMA}.items():
            rows = self.spark.read.schema(schema).parquet(*self.list.folders(table, old))
            # A shuffle by key lets Spark merge the many small inputs into files of its target size.
            parts[table] = self.list.write_part(rows.repartition(rows.columns[0]), table)
        self.list.replace(old, Load(tuple(i for load in old for i in load.ids), parts))

    def sync(self, feed: DataFrame, cursor=None) -> SyncResult:
        """Load new revisions from ``feed``: children first, then root, then the cursor record.

        ``cursor`` fixes the lower bound (a stream takes it once at start);
        by default it is the store's current cursor.
        """
        checkpoint_dir(self.spark)
        existing = self.advisories()
        before = cursor if cursor is not None else adv.current_cursor(existing)
        revisions = adv.new_revisions(feed, existing, before).checkpoint(eager=True)
        summary = revisions.agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.unix_micros("updated_at")).alias("latest_us"),
            F.bit_xor(F.xxhash64("ghsa_id", "updated_at")).alias("digest"),
        ).first()
        root = adv.sync_root(revisions)
        cwes = adv.sync_cwes(revisions)
        packages = adv.sync_packages(revisions)
        if summary["n"] == 0:
            return SyncResult(None, root, cwes, packages, before, before)
        after = max(before, adv.micros_to_instant(summary["latest_us"]))
        before_us = (before - adv.EPOCH) // dt.timedelta(microseconds=1)
        load_id = f"{before_us}-{summary['n']}-{summary['digest'] & 0xFFFFFFFFFFFFFFFF:016x}"
        stamped_cwes = cwes.select(
            "_dlt_parent_id", "_dlt_list_idx",
            adv.child_row_id(F.col("_dlt_parent_id"), "cwes", F.col("_dlt_list_idx")).alias("_dlt_id"),
            "cwe_id",
        )
        stamped_packages = packages.select(
            "_dlt_parent_id", "_dlt_list_idx",
            adv.child_row_id(F.col("_dlt_parent_id"), "packages", F.col("_dlt_list_idx")).alias("_dlt_id"),
            "package__name", "package__ecosystem", "vulnerable_version_range", "first_patched_version",
        )
        stamped_root = root.select(
            "_dlt_id", F.lit(load_id).alias("_dlt_load_id"), "ghsa_id", "cve_id", "severity", "summary",
            "cvss__score", "updated_at",
        )
        after_us = (after - adv.EPOCH) // dt.timedelta(microseconds=1)
        cursor_row = self.spark.createDataFrame(
            [(load_id, before_us, after_us, int(summary["n"]))],
            "load_id string, before_us bigint, after_us bigint, new_revisions bigint",
        ).select(
            "load_id",
            F.timestamp_micros("before_us").alias("cursor_before"),
            F.timestamp_micros("after_us").alias("cursor_after"),
            "new_revisions",
        )
        tables = {"advisory_cwes": stamped_cwes, "advisory_packages": stamped_packages, "advisories": stamped_root, "cursor": cursor_row}
        self.list.add(Load((load_id,), {table: self.list.write_part(df, table) for table, df in tables.items()}))
        if len(self.list.loads()) > COMPACT_AFTER:
            self.compact()
        return SyncResult(load_id, root, cwes, packages, before, after)
