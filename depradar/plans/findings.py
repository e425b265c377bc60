"""Findings whose declared version was compared with the vulnerable range.

Only an advisory's current revision counts: its ranges replace earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depradar.functions import ecosystem_from_manifest, matchable_ecosystems, package_purl
from depradar.functions.versions import holds_release, leading_verdict, release_cut, releases_within, version_verdict
from depradar.operators.manifests import explode_declarations
from depradar.operators.responses import distinct_responses, with_validation
from depradar.operators.sequence import with_following
from depradar.plans.reports import advisory_latest_revisions
from depradar.sources.storage import staged


def current_ranges(advisories: DataFrame, packages: DataFrame, with_patches: bool = False) -> DataFrame:
    """Vulnerable ranges per package (``name``, ``ecosystem`` as declared) and advisory, and ``first_patched_version`` if asked for."""
    patched = ["first_patched_version"] if with_patches else []
    current = advisory_latest_revisions(advisories).select(
        F.col("_dlt_id").alias("_dlt_parent_id"), F.col("ghsa_id").alias("advisory_id")
    )
    # The intervals come first, as a select with an explode loses the names of nested fields.
    named = packages.withColumn("vulnerable", releases_within(F.col("vulnerable_version_range"))).select(
        "_dlt_parent_id",
        F.col("package__name").alias("name"),
        F.explode(matchable_ecosystems(F.col("package__ecosystem"))).alias("ecosystem"),
        "vulnerable",
        *patched,
    )
    return named.join(current, "_dlt_parent_id").select("name", "ecosystem", "advisory_id", "vulnerable", *patched).distinct()


def version_checked_findings(
    relations: DataFrame, components: DataFrame, advisories: DataFrame, packages: DataFrame,
) -> DataFrame:
    """Per repository, declared package version and advisory: is that version affected?"""
    ranges = staged(current_ranges(advisories, packages), "vulnerable_ranges")
    nodes = components.select(F.col("id").alias("child_id"), "name", "ecosystem")
    nodes = nodes.join(ranges, ["name", "ecosystem"], "left_semi").distinct()
    known = staged(nodes.join(ranges, ["name", "ecosystem"]).select("child_id", "advisory_id", "vulnerable").distinct(), "vulnerable_packages")
    # Repeated sightings go first, so each version is read once per repository.
    edges = relations.select("parent_id", "child_id", "version").join(known, "child_id", "left_semi").distinct()
    checked = edges.withColumn("allowed", releases_within(F.col("version"), shorthand=True)).join(known, "child_id")
    verdict = version_verdict(F.col("allowed"), F.col("vulnerable"))
    return checked.groupBy(
        F.col("parent_id").alias("repo_id"), F.col("child_id").alias("dependency_id"), "version", "advisory_id"
    ).agg(leading_verdict(verdict).alias("verdict"))


def safe_releases(components: DataFrame, advisories: DataFrame, packages: DataFrame) -> DataFrame:
    """Per package node (``dependency_id``) the patched releases that no current advisory covers, lowest first (``safe``).

    An unknown range covers every release. A package has few advisories, so its ranges and releases are compared within its row.
    """
    ranges = current_ranges(advisories, packages, with_patches=True)
    nodes = components.select(F.col("id").alias("dependency_id"), "name", "ecosystem").join(ranges, ["name", "ecosystem"], "left_semi").distinct()
    release = F.struct(release_cut(F.col("first_patched_version")).alias("cut"), F.col("first_patched_version").alias("text"))
    known = nodes.join(ranges, ["name", "ecosystem"]).groupBy("dependency_id").agg(
        F.collect_set("vulnerable").alias("ranges"),
        F.max(F.col("vulnerable").isNull()).alias("unknown"),
        F.collect_set(F.when(release["cut"].isNotNull(), release)).alias("patched"),
    )
    uncovered = F.filter("patched", lambda p: ~F.exists("ranges", lambda r: holds_release(r, p["cut"])))
    return known.filter(~F.col("unknown")).select("dependency_id", F.array_sort(uncovered).alias("safe"))


def upgrade_plan(relations: DataFrame, components: DataFrame, advisories: DataFrame, packages: DataFrame) -> DataFrame:
    """Per repository and affected package version: the lowest patched release that no known advisory covers.

    A release below everything that the declared version allows would be a downgrade and
    isn't proposed. ``upgrade_to`` is NULL where no release is known to help.
    """
    findings = version_checked_findings(relations, components, advisories, packages).filter(F.col("verdict").isin("affected", "possible"))
    affected = findings.groupBy("repo_id", "dependency_id", "version").agg(F.count("*").alias("advisories"))
    safe = staged(safe_releases(components, advisories, packages), "safe_releases")
    placed = affected.withColumn("allowed", releases_within(F.col("version"), shorthand=True)).join(safe, "dependency_id", "left")
    upgrades = F.filter("safe", lambda p: F.col("allowed.lower") < p["cut"])
    return placed.select("repo_id", "dependency_id", "version", "advisories", F.get(upgrades, F.lit(0))["text"].alias("upgrade_to"))


def remediation_history(responses: DataFrame, advisories: DataFrame, packages: DataFrame) -> DataFrame:
    """When each repository first and last declared an affected version, and when a later fetch had none.

    ``closed_at`` is NULL while the latest accepted response still has the finding.
    """
    # Copies of a response change no first or last time, so they need not be removed here.
    declared = explode_declarations(
        with_validation(responses, parsed=True).filter("accepted"), keep=["owner", "repo", "response_id", "fetched_at"]
    ).withColumn("ecosystem", ecosystem_from_manifest(F.col("manifest"))).withColumnRenamed("packageName", "name")
    ranges = staged(current_ranges(advisories, packages), "vulnerable_ranges")
    allowed = releases_within(F.col("requirements"), shorthand=True)
    affected = (
        declared.join(ranges, ["name", "ecosystem"])
        .filter(version_verdict(allowed, F.col("vulnerable")) == "affected")
        .groupBy("owner", "repo", package_purl(F.col("ecosystem"), F.col("name")).alias("purl"), "advisory_id")
        .agg(F.min("fetched_at").alias("opened_at"), F.max(F.struct("fetched_at", "response_id")).alias("last_seen"))
    )
    fetches = distinct_responses(with_validation(responses).filter("accepted").select("owner", "repo", "fetched_at", "response_id"))
    later = with_following(fetches, ["owner", "repo"], ["fetched_at", "response_id"]).select(
        "response_id", F.col("following.fetched_at").alias("closed_at")
    )
    return affected.withColumn("response_id", F.col("last_seen.response_id")).join(later, "response_id").select(
        "owner", "repo", "purl", "advisory_id", "opened_at", F.col("last_seen.fetched_at").alias("last_seen_at"), "closed_at"
    )
