"""Full gold rebuild: finish silver ingestion, then replace the five gold tables.

1. The bronze-to-silver streams for components and relations run to
   completion (``availableNow``); they are incremental, so a rebuild after an
   earlier one only ingests files that landed since.
2. Dimensions are built from the stored silver tables and written first; the
   fact reads the dimensions just written.
3. Every table is replaced as a whole (readers see the old or new version),
   and the repository dimension fails the build on a malformed id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depradar import schemas
from depradar.plans import gold
from depradar.sources.storage import replace_table_counted
from depradar.streaming import start_bronze_ingest


def ingest_silver(
    spark: SparkSession, bronze: dict[str, tuple[str, str, str | None]], silver_root: str
) -> tuple[DataFrame, DataFrame]:
    """Run both bronze-to-silver streams to completion and return the silver tables.

    ``bronze`` maps 'components' and 'dependency_relations' to (source folder,
    file format, file glob).
    """
    root = silver_root.rstrip("/")
    for table in ("components", "dependency_relations"):
        source, fmt, glob = bronze[table]
        query = start_bronze_ingest(
            spark, source, table, f"{root}/{table}", f"{root}/_checkpoints/{table}", fmt=fmt, glob=glob
        )
        query.awaitTermination()
    return (
        spark.read.schema(schemas.SILVER_COMPONENTS).parquet(f"{root}/components"),
        spark.read.schema(schemas.SILVER_RELATIONS).parquet(f"{root}/dependency_relations"),
    )


def build_gold(
    spark: SparkSession,
    components: DataFrame,
    relations: DataFrame,
    advisories: DataFrame,
    cwes: DataFrame,
    packages: DataFrame,
    gold_root: str,
) -> DataFrame:
    """Replace the five gold tables from finished silver; returns rows written per table."""
    root = gold_root.rstrip("/")
    counts = []

    def put(name: str, df: DataFrame) -> DataFrame:
        target, rows = replace_table_counted(df, f"{root}/{name}")
        counts.append((name, rows))
        return spark.read.parquet(target)

    put("dim_date", gold.dim_date(spark))
    put("dim_repository", gold.dim_repository(components, relations))
    dim_dep = put("dim_dependency", gold.dim_dependency(components, relations))
    dim_adv = put("dim_advisory", gold.dim_advisory(advisories, cwes))
    put("fact_vulnerability_scan", gold.fact_vulnerability_scan(relations, dim_dep, packages, dim_adv))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
