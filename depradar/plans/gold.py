"""Gold star schema: four dimensions and the vulnerability-scan fact.

* ``dim_date``: a generated daily calendar.
* ``dim_repository``: crawled repositories that are the parent of an edge and have a URL.
* ``dim_dependency``: distinct (package, declared requirement) pairs with a 64-bit key.
* ``dim_advisory``: loaded advisory revisions with a clean severity and their CWE list.
* ``fact_vulnerability_scan``: every declared edge matched to every advisory that names the
  package (by exact name and ecosystem, with registry aliases). Versions are never compared
  with vulnerable ranges, so a row means "this package has an advisory".

Join strategy: both sides of every many-to-many join are deduplicated before
joining; advisory matches are computed against the small distinct-dependency
side first and the large relations table joins last. The match set is written
out before that join, so Spark knows its size and broadcasts it only if small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar.functions import (
    date_key,
    ecosystem_pair_accepted,
    matchable_ecosystems,
    md5_u64,
    require_canonical_uuid,
    severity_label,
    truncate_to_millis,
    utc_date,
)
from depradar.sources.storage import staged

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_DAYS = 1500

FACT_COLUMNS = [
    "scan_id", "date_id", "repo_id", "dependency_key", "advisory_id", "severity_label",
    "severity_score", "is_vulnerable", "has_patch", "detected_at",
]


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Daily calendar of ``days`` days from ``start``; weekdays Monday=1..Sunday=7, weekend 6 and 7."""
    full_date = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(full_date.alias("full_date")).select(
        date_key(F.col("full_date")).alias("date_id"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        F.quarter("full_date").alias("quarter"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        (F.weekday("full_date") >= 5).cast("int").alias("is_weekend"),
    )


def dim_repository(components: DataFrame, relations: DataFrame) -> DataFrame:
    """Distinct (repo_id, repo_name, github_url) of components that parent an edge and have a URL.

    Fails the query on a joined parent id that is not a canonical UUID.
    """
    parents = relations.select("parent_id").distinct()
    with_url = components.filter(F.col("github_url").isNotNull()).select("id", "name", "github_url").distinct()
    joined = with_url.join(parents, with_url["id"] == parents["parent_id"], "left_semi")
    return joined.select(
        require_canonical_uuid(F.col("id"), "repository id").alias("repo_id"),
        F.col("name").alias("repo_name"),
        "github_url",
    )


def dim_dependency(components: DataFrame, relations: DataFrame) -> DataFrame:
    """Distinct (package id, name, declared version, ecosystem) with a 64-bit key.

    Both sides are deduplicated first: a package declared millions of times
    contributes one row per distinct version to the join.
    """
    declared = relations.select("child_id", "version").distinct()
    nodes = components.select("id", "name", "ecosystem").distinct()
    joined = declared.join(nodes, declared["child_id"] == nodes["id"])
    return joined.select(
        md5_u64(F.col("id"), F.col("version")).alias("unique_id"),
        F.col("id").alias("dependency_id"),
        "name",
        "version",
        "ecosystem",
    )


def dim_advisory(advisories: DataFrame, cwes: DataFrame) -> DataFrame:
    """One row per loaded revision: clean severity and its sorted CWE list ([] when none)."""
    lists = cwes.groupBy("_dlt_parent_id").agg(F.sort_array(F.collect_list("cwe_id")).alias("cwe_list"))
    joined = advisories.join(lists, advisories["_dlt_id"] == lists["_dlt_parent_id"], "left")
    return joined.select(
        F.col("ghsa_id").alias("advisory_id"),
        "cve_id",
        severity_label(F.col("severity")).alias("severity_label"),
        "summary",
        "cvss__score",
        F.coalesce(F.col("cwe_list"), F.array().cast("array<string>")).alias("cwe_list"),
        F.col("_dlt_id").alias("internal_id"),
    )


def package_advisory_matches(dim_dep: DataFrame, packages: DataFrame) -> DataFrame:
    """Distinct declared packages matched to advisory package rows, versions ignored."""
    declared = dim_dep.select("dependency_id", "name", "ecosystem").distinct()
    rows = packages.select(
        "_dlt_id", "_dlt_parent_id", "package__name", "package__ecosystem", "first_patched_version",
        F.explode(matchable_ecosystems(F.col("package__ecosystem"))).alias("match_ecosystem"),
    )
    joined = declared.join(
        rows,
        (declared["name"] == rows["package__name"]) & (declared["ecosystem"] == rows["match_ecosystem"]),
    )
    return joined.select(
        "dependency_id",
        "name",
        "ecosystem",
        F.col("_dlt_id").alias("package_row_id"),
        F.col("_dlt_parent_id").alias("advisory_row_id"),
        "package__ecosystem",
        "first_patched_version",
    )


def advisory_matches(dim_dep: DataFrame, packages: DataFrame, dim_adv: DataFrame) -> DataFrame:
    """Dependency versions matched to advisory revisions: the small side of the fact join."""
    revisions = packages.join(
        dim_adv.select("internal_id", "advisory_id", "severity_label", "cvss__score"),
        packages["_dlt_parent_id"] == dim_adv["internal_id"],
    ).select(
        "_dlt_parent_id", "package__name", "first_patched_version", "advisory_id", "severity_label", "cvss__score",
        F.explode(matchable_ecosystems(F.col("package__ecosystem"))).alias("match_ecosystem"),
    )
    # Only dependencies whose name some advisory package carries can match; narrowing first
    # keeps the large dimension out of the name join's shuffle.
    names = packages.select(F.col("package__name").alias("name")).distinct()
    deps = dim_dep.join(names, "name", "left_semi").select(
        F.col("dependency_id").alias("m_child_id"),
        F.col("version").alias("m_version"),
        "name",
        "ecosystem",
        "unique_id",
    )
    return deps.join(
        revisions,
        (deps["name"] == revisions["package__name"]) & (deps["ecosystem"] == revisions["match_ecosystem"]),
    ).select(
        "m_child_id", "m_version", "unique_id", "_dlt_parent_id", "advisory_id", "severity_label",
        "cvss__score", "first_patched_version",
    )


def fact_vulnerability_scan(
    relations: DataFrame, dim_dep: DataFrame, packages: DataFrame, dim_adv: DataFrame,
) -> DataFrame:
    """Every relation row matched to every advisory revision naming its package (bag semantics)."""
    matches = staged(advisory_matches(dim_dep, packages, dim_adv), "advisory_matches")
    edges = relations.select("parent_id", "child_id", "version", "detected_at")
    joined = edges.join(
        matches,
        (edges["child_id"] == matches["m_child_id"]) & edges["version"].eqNullSafe(matches["m_version"]),
    )
    detected = truncate_to_millis(F.col("detected_at"))
    return joined.select(
        md5_u64(F.col("parent_id"), F.col("child_id"), F.col("_dlt_parent_id")).alias("scan_id"),
        date_key(utc_date(detected)).alias("date_id"),
        F.col("parent_id").alias("repo_id"),
        F.col("unique_id").alias("dependency_key"),
        "advisory_id",
        "severity_label",
        F.col("cvss__score").alias("severity_score"),
        F.lit(1).alias("is_vulnerable"),
        F.col("first_patched_version").isNotNull().cast("int").alias("has_patch"),
        detected.alias("detected_at"),
    )


def vulnerable_nodes(components: DataFrame, packages: DataFrame, dim_adv: DataFrame) -> DataFrame:
    """Package node ids matched to advisory revisions naming them: small, keyed by node id.

    Components are first narrowed to names that appear in advisory package
    rows, so the distinct over nodes only sees packages with an advisory.
    """
    names = packages.select(F.col("package__name").alias("name")).distinct()
    nodes = components.select("id", "name", "ecosystem").join(names, "name", "left_semi").distinct()
    revisions = packages.join(
        dim_adv.select("internal_id", "advisory_id", "severity_label", "cvss__score"),
        packages["_dlt_parent_id"] == dim_adv["internal_id"],
    ).select(
        "_dlt_parent_id", "package__name", "first_patched_version", "advisory_id", "severity_label", "cvss__score",
        F.explode(matchable_ecosystems(F.col("package__ecosystem"))).alias("match_ecosystem"),
    )
    return nodes.join(
        revisions,
        (nodes["name"] == revisions["package__name"]) & (nodes["ecosystem"] == revisions["match_ecosystem"]),
    ).select(
        F.col("id").alias("m_child_id"), "_dlt_parent_id", "advisory_id", "severity_label", "cvss__score",
        "first_patched_version",
    )


def fact_from_silver(
    relations: DataFrame, components: DataFrame, packages: DataFrame, dim_adv: DataFrame,
) -> DataFrame:
    """The fact computed in one pass over relations, for a dependency dimension built from them.

    ``dim_dependency`` holds every (child_id, version) of these relations joined
    to every node with that id, so a relation row matches exactly the
    dimension rows of its child id and the version condition always holds;
    its key is the MD5 key of (child_id, version). Joining relations on the
    child id alone to the stored set of advisory-matched nodes gives the
    same rows without deduplicating the largest table.
    """
    matches = staged(vulnerable_nodes(components, packages, dim_adv), "advisory_matches")
    edges = relations.select("parent_id", "child_id", "version", "detected_at")
    joined = edges.join(matches, edges["child_id"] == matches["m_child_id"])
    detected = truncate_to_millis(F.col("detected_at"))
    return joined.select(
        md5_u64(F.col("parent_id"), F.col("child_id"), F.col("_dlt_parent_id")).alias("scan_id"),
        date_key(utc_date(detected)).alias("date_id"),
        F.col("parent_id").alias("repo_id"),
        md5_u64(F.col("child_id"), F.col("version")).alias("dependency_key"),
        "advisory_id",
        "severity_label",
        F.col("cvss__score").alias("severity_score"),
        F.lit(1).alias("is_vulnerable"),
        F.col("first_patched_version").isNotNull().cast("int").alias("has_patch"),
        detected.alias("detected_at"),
    )


def alias_rule_misses(dim_dep: DataFrame, packages: DataFrame, relations: DataFrame) -> DataFrame:
    """Same-name package and advisory rows whose ecosystems the alias rule does not pair."""
    declared = dim_dep.select("dependency_id", "name", "ecosystem").distinct()
    rows = packages.select("_dlt_id", "_dlt_parent_id", "package__name", "package__ecosystem")
    missed = declared.join(
        rows,
        (declared["name"] == rows["package__name"])
        & ~ecosystem_pair_accepted(declared["ecosystem"], rows["package__ecosystem"]),
    )
    missed = staged(missed, "alias_misses")
    ids = missed.select(F.col("dependency_id").alias("child_id")).distinct()
    counts = relations.join(ids, "child_id", "left_semi").groupBy("child_id").agg(F.count(F.lit(1)).alias("declarations"))
    return missed.join(counts, missed["dependency_id"] == counts["child_id"], "left").select(
        "dependency_id",
        "name",
        "ecosystem",
        F.col("_dlt_id").alias("package_row_id"),
        F.col("_dlt_parent_id").alias("advisory_row_id"),
        "package__ecosystem",
        F.coalesce(F.col("declarations"), F.lit(0)).cast("bigint").alias("declarations"),
    )


def case_only_advisory_misses(dim_dep: DataFrame, packages: DataFrame) -> DataFrame:
    """Package and advisory names equal only when letter case is ignored (ecosystems paired)."""
    declared = dim_dep.select("dependency_id", "name", "ecosystem").distinct().withColumn(
        "folded", F.lower(F.col("name"))
    )
    rows = packages.select(
        "_dlt_id", "_dlt_parent_id", "package__name",
        F.lower(F.col("package__name")).alias("adv_folded"),
        F.explode(matchable_ecosystems(F.col("package__ecosystem"))).alias("match_ecosystem"),
    )
    joined = declared.join(
        rows,
        (declared["folded"] == rows["adv_folded"])
        & (declared["ecosystem"] == rows["match_ecosystem"])
        & (declared["name"] != rows["package__name"]),
    )
    return joined.select(
        "dependency_id", "name", "ecosystem",
        F.col("_dlt_id").alias("package_row_id"),
        "package__name",
        F.col("_dlt_parent_id").alias("advisory_row_id"),
    )
