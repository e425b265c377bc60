"""Advisory feed normalisation and incremental sync.

The feed lands one row per record per page. A *revision* is a distinct
(ghsa_id, updated_at); among landed copies of one revision, the copy with the
greatest fetched_at, then greatest page, supplies the other columns. A
revision normalises into a root row and two child tables (its CWE list and
its affected-package list), linked by the revision's row id.

The sync is incremental on an ``updated_at`` cursor: the greatest updated_at
already loaded, or :data:`INITIAL_CURSOR` for an empty store. Records from
the cursor onward (inclusive) are candidates; revisions already loaded are
dropped, and older records are ignored. New row ids derive only from
(ghsa_id, updated_at), so a retry writes the same rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INITIAL_CURSOR = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
REVISION_KEY = ["ghsa_id", "updated_at"]
ROW_ID_PREFIX = "rev-"

ROOT_COLUMNS = ["_dlt_id", "ghsa_id", "updated_at", "cve_id", "severity", "summary", "cvss__score"]


def _size0(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


PAGE_FILE_PATTERN = r"fetched_at_us=(-?[0-9]+)/page=([0-9]+)/"


def read_advisory_pages(spark, root: str, glob: str | None = None) -> DataFrame:
    """Landed advisory pages as feed rows, one per record.

    A page is a JSON array of records, landed under
    ``root/fetched_at_us=<microseconds since epoch>/page=<n>/``. Records are
    read with a fixed schema (unknown fields ignored); an empty array adds
    nothing. ``page`` and ``fetched_at`` come from the folder names.
    """
    from depradar.schemas import ADVISORY_RECORD

    reader = spark.read.schema(ADVISORY_RECORD).option("multiLine", "true").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    records = reader.json(root)
    path = F.col("_metadata.file_path")
    return records.select(
        *[f.name for f in ADVISORY_RECORD.fields],
        F.regexp_extract(path, PAGE_FILE_PATTERN, 2).cast("int").alias("page"),
        F.timestamp_micros(F.regexp_extract(path, PAGE_FILE_PATTERN, 1).cast("bigint")).alias("fetched_at"),
    )


def feed_revisions(feed: DataFrame) -> DataFrame:
    """One row per (ghsa_id, updated_at): the copy with the greatest (fetched_at, page).

    ``max_by`` combines map-side, so a revision landed many times never
    gathers in one task.
    """
    payload = F.struct("cve_id", "severity", "summary", "cvss", "cwes", "vulnerabilities")
    return (
        feed.groupBy(*REVISION_KEY)
        .agg(F.max_by(payload, F.struct("fetched_at", "page")).alias("copy"))
        .select(*REVISION_KEY, "copy.*")
    )


def revision_row_id(ghsa_id: Column, updated_at: Column) -> Column:
    """Row id of a revision, derived only from (ghsa_id, updated_at).

    The prefix keeps it apart from the loader's 14-character alphanumeric ids.
    """
    key = F.concat(ghsa_id, F.lit("@"), F.unix_micros(updated_at).cast("string"))
    return F.concat(F.lit(ROW_ID_PREFIX), F.substring(F.sha2(key, 256), 1, 32))


def child_row_id(parent_id: Column, table: str, index: Column) -> Column:
    """Row id of a child-table item, derived from its parent row id and position."""
    return F.substring(F.sha2(F.concat(parent_id, F.lit(f"/{table}/"), index.cast("string")), 256), 1, 32)


def root_rows(revisions: DataFrame) -> DataFrame:
    """Flat root columns of revisions (``cvss__score`` is NULL when ``cvss`` is)."""
    return revisions.select(
        *REVISION_KEY,
        "cve_id",
        "severity",
        "summary",
        F.col("cvss.score").alias("cvss__score"),
    )


def feed_advisories(feed: DataFrame) -> DataFrame:
    """Every landed revision as a flat row, with its list sizes; no cursor (full reload)."""
    revisions = feed_revisions(feed)
    return revisions.select(
        *REVISION_KEY,
        "cve_id",
        "severity",
        "summary",
        F.col("cvss.score").alias("cvss__score"),
        _size0(F.col("cwes")).alias("cwe_count"),
        _size0(F.col("vulnerabilities")).alias("package_count"),
    )


def cwe_rows(revisions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per item of each revision's CWE list, in list order (NULL or empty lists: none)."""
    keep = keep or []
    return revisions.select(*keep, *REVISION_KEY, F.posexplode("cwes").alias("_dlt_list_idx", "item")).select(
        *keep, *REVISION_KEY, F.col("_dlt_list_idx").cast("int"), F.col("item.cwe_id").alias("cwe_id")
    )


def package_rows(revisions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per item of each revision's affected-package list, in list order."""
    keep = keep or []
    return revisions.select(
        *keep, *REVISION_KEY, F.posexplode("vulnerabilities").alias("_dlt_list_idx", "item")
    ).select(
        *keep,
        *REVISION_KEY,
        F.col("_dlt_list_idx").cast("int"),
        F.col("item.package.name").alias("package__name"),
        F.col("item.package.ecosystem").alias("package__ecosystem"),
        F.col("item.vulnerable_version_range").alias("vulnerable_version_range"),
        F.col("item.first_patched_version").alias("first_patched_version"),
    )


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros_to_instant(micros: int) -> dt.datetime:
    """UTC datetime of microseconds since the epoch."""
    return EPOCH + dt.timedelta(microseconds=micros)


def instant_column(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of any time zone setting."""
    micros = (value - EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def current_cursor(advisories: DataFrame) -> dt.datetime:
    """Greatest loaded updated_at, or the initial cursor for an empty store (one value).

    The value travels as microseconds since the epoch, so the time zones of
    the session and of the Python process do not matter.
    """
    micros = advisories.agg(F.max(F.unix_micros("updated_at"))).first()[0]
    return INITIAL_CURSOR if micros is None else micros_to_instant(micros)


def new_revisions(feed: DataFrame, advisories: DataFrame, cursor: dt.datetime | None = None) -> DataFrame:
    """Revisions the sync loads, with their new ``_dlt_id``; keeps the list columns.

    The cursor filter reaches the feed scan; the anti-join on (ghsa_id,
    updated_at) drops revisions already loaded, boundary repeats included.
    """
    cursor = cursor if cursor is not None else current_cursor(advisories)
    candidates = feed.filter(F.col("updated_at") >= instant_column(cursor))
    loaded = advisories.select(*REVISION_KEY).distinct()
    fresh = feed_revisions(candidates).join(loaded, REVISION_KEY, "left_anti")
    return fresh.withColumn("_dlt_id", revision_row_id(F.col("ghsa_id"), F.col("updated_at")))


def sync_root(revisions: DataFrame) -> DataFrame:
    """Root rows of new revisions, as appended to the advisories table."""
    return revisions.select(
        "_dlt_id", *REVISION_KEY, "cve_id", "severity", "summary", F.col("cvss.score").alias("cvss__score")
    )


def sync_cwes(revisions: DataFrame) -> DataFrame:
    """CWE child rows of new revisions, linked by ``_dlt_parent_id``."""
    return cwe_rows(revisions.withColumnRenamed("_dlt_id", "_dlt_parent_id"), keep=["_dlt_parent_id"])


def sync_packages(revisions: DataFrame) -> DataFrame:
    """Affected-package child rows of new revisions, linked by ``_dlt_parent_id``."""
    return package_rows(revisions.withColumnRenamed("_dlt_id", "_dlt_parent_id"), keep=["_dlt_parent_id"])


def advisory_cursor(feed: DataFrame, advisories: DataFrame) -> DataFrame:
    """One row: cursor before the sync, cursor after it and the number of revisions it adds.

    The cursor never moves backwards.
    """
    before = current_cursor(advisories)
    before_ts = instant_column(before)
    added = new_revisions(feed, advisories, before).agg(
        F.count(F.lit(1)).alias("new_revisions"), F.max("updated_at").alias("latest")
    )
    return added.select(
        before_ts.alias("cursor_before"),
        F.greatest(before_ts, F.coalesce(F.col("latest"), before_ts)).alias("cursor_after"),
        F.col("new_revisions").cast("bigint"),
    )
