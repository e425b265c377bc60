"""Bronze sightings to typed silver rows with a fixed schema.

Loader fields and unknown fields are dropped; ISO-8601 text becomes a UTC
instant and anything else becomes NULL (the row is kept). Nothing is
deduplicated: silver is a bag of every landed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depradar.functions import parse_iso_instant


def typed_components(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "id", "purl", "name", "ecosystem", "github_url",
        parse_iso_instant(F.col("last_update")).alias("last_update"),
    )


def typed_relations(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "parent_id", "child_id", "version", F.col("depth").cast("int").alias("depth"),
        parse_iso_instant(F.col("detected_at")).alias("detected_at"),
    )


def unparsed_time_count(bronze: DataFrame, column: str) -> F.Column:
    """Aggregate: rows whose non-NULL time text does not parse."""
    raw = F.col(column)
    return F.sum((raw.isNotNull() & parse_iso_instant(raw).isNull()).cast("int"))
