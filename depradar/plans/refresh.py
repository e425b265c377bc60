"""Scheduled vulnerability refresh: incremental advisory sync, then the advisory dimension and
the fact are rebuilt; the dependency and repository dimensions are left as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depradar.functions import md5_u64, severity_label
from depradar.operators import advisories as adv
from depradar.plans import gold
from depradar.plans.advisory_store import AdvisoryStore
from depradar.sources.storage import has_current, read_current, replace_table


def run_vulnerability_refresh(
    feed: DataFrame,
    store: AdvisoryStore,
    gold_root: str,
    components: DataFrame,
    relations: DataFrame,
) -> DataFrame:
    """Sync new revisions into ``store``, rebuild dim_advisory and the fact under ``gold_root``.

    ``components`` and ``relations`` are typed silver tables; dim_dependency
    is read from gold when it exists there; otherwise the fact is computed from
    silver directly. Returns the new fact table as stored.
    """
    spark = feed.sparkSession
    root = gold_root.rstrip("/")
    store.sync(feed)
    replace_table(gold.dim_advisory(store.advisories(), store.cwes()), f"{root}/dim_advisory")
    dim_adv = read_current(spark, f"{root}/dim_advisory")
    if has_current(spark, f"{root}/dim_dependency"):
        dim_dep = read_current(spark, f"{root}/dim_dependency")
        fact = gold.fact_vulnerability_scan(relations, dim_dep, store.packages(), dim_adv)
    else:
        fact = gold.fact_from_silver(relations, components, store.packages(), dim_adv)
    replace_table(fact, f"{root}/fact_vulnerability_scan")
    return read_current(spark, f"{root}/fact_vulnerability_scan")


def new_findings_after_refresh(
    feed: DataFrame, advisories: DataFrame, components: DataFrame, relations: DataFrame,
) -> DataFrame:
    """Findings that the newly loaded revisions add, per repository, dependency, advisory and revision.

    Only the new revisions are matched (older revisions' rows are unchanged
    by a refresh), so the work is proportional to what the sync loaded.
    """
    revisions = adv.new_revisions(feed, advisories)
    root = adv.sync_root(revisions)
    packages = adv.sync_packages(revisions)
    dim_adv = root.select(
        F.col("_dlt_id").alias("internal_id"),
        F.col("ghsa_id").alias("advisory_id"),
        severity_label(F.col("severity")).alias("severity_label"),
        "cvss__score",
    )
    matches = gold.vulnerable_nodes(components, packages, dim_adv)
    edges = relations.select("parent_id", "child_id", "version")
    joined = edges.join(matches, edges["child_id"] == matches["m_child_id"]).join(
        root.select(F.col("_dlt_id").alias("_dlt_parent_id"), "updated_at"), "_dlt_parent_id"
    )
    return joined.groupBy(
        F.col("parent_id").alias("repo_id"),
        md5_u64(F.col("child_id"), F.col("version")).alias("dependency_key"),
        "advisory_id",
        "updated_at",
    ).agg(
        F.first("severity_label").alias("severity_label"),
        F.first("cvss__score").alias("severity_score"),
        F.max(F.col("first_patched_version").isNotNull().cast("int")).alias("has_patch"),
        F.count(F.lit(1)).alias("findings"),
    )
