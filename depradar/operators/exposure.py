"""Known advisories over the dependencies that repositories declare.

Packages are matched by exact name and by registry; versions are not compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depradar.functions import (
    ecosystem_from_manifest,
    empty_to_null,
    label_for_rank,
    matchable_ecosystems,
    non_empty,
    package_purl,
    severity_label,
    severity_rank,
)
from depradar.operators.graph import latest_accepted_documents, latest_declarations
from depradar.operators.manifests import NESTED_LIMIT, manifest_nodes
from depradar.sources.storage import staged


def advisory_packages_by_name(advisories: DataFrame, packages: DataFrame) -> DataFrame:
    """One row per package (``packageName``, ``ecosystem`` as declared) and advisory that names it.

    ``rank``, ``score`` and ``has_patch`` are the highest of the advisory's revisions.
    """
    score = F.col("cvss__score")
    revisions = advisories.select(
        F.col("_dlt_id").alias("_dlt_parent_id"),
        F.col("ghsa_id").alias("advisory_id"),
        severity_rank(severity_label(F.col("severity"))).alias("rank"),
        F.when(~F.isnan(score), score).alias("score"),
    )
    named = packages.select(
        "_dlt_parent_id",
        F.col("package__name").alias("packageName"),
        F.explode(matchable_ecosystems(F.col("package__ecosystem"))).alias("ecosystem"),
        F.col("first_patched_version").isNotNull().cast("int").alias("has_patch"),
    )
    return named.join(revisions, "_dlt_parent_id").groupBy("packageName", "ecosystem", "advisory_id").agg(
        F.max("rank").alias("rank"), F.max("score").alias("score"), F.max("has_patch").alias("has_patch")
    )


def bills_of_materials(responses: DataFrame, advisories: DataFrame, packages: DataFrame) -> DataFrame:
    """Per repository: the packages and versions of its latest accepted response, and their advisories.

    Components are collected inside each row, as a response holds a bounded number of them.
    """
    docs = staged(latest_accepted_documents(responses), "latest_documents")

    def components(m: F.Column) -> F.Column:
        nodes = F.slice(m.getField("dependencies").getField("nodes"), 1, NESTED_LIMIT)
        ecosystem = ecosystem_from_manifest(m.getField("filename"))
        return F.transform(
            F.filter(nodes, lambda d: d.getField("packageName").isNotNull()),
            lambda d: F.struct(
                package_purl(ecosystem, d.getField("packageName")).alias("purl"),
                empty_to_null(d.getField("requirements")).alias("version"),
            ),
        )

    listed = F.flatten(F.array_compact(F.transform(manifest_nodes(F.col("doc")), components)))
    listed = F.sort_array(F.array_distinct(F.coalesce(listed, F.array().cast("array<struct<purl:string,version:string>>"))))
    declared = latest_declarations(docs).select("owner", "repo", "packageName", ecosystem_from_manifest(F.col("manifest")).alias("ecosystem")).distinct()
    known = declared.join(advisory_packages_by_name(advisories, packages), ["packageName", "ecosystem"])
    known = known.groupBy("owner", "repo").agg(F.sort_array(F.collect_set("advisory_id")).alias("advisory_ids"))
    return docs.select("owner", "repo", "response_id", "fetched_at", listed.alias("components")).join(known, ["owner", "repo"], "left").select(
        "owner", "repo", "response_id", "fetched_at", "components",
        F.coalesce("advisory_ids", F.array().cast("array<string>")).alias("advisory_ids"),
    )


def transitive_exposure(responses: DataFrame, advisories: DataFrame, packages: DataFrame) -> DataFrame:
    """Per repository that leads to a package with an advisory: the fewest steps to one, and the worst severity below it.

    What is known of a repository moves up to those that depend on it, one step a
    pass, until a pass changes nothing. Only repositories that changed send again.
    """
    declared = staged(
        latest_declarations(latest_accepted_documents(responses))
        .select("owner", "repo", "packageName", ecosystem_from_manifest(F.col("manifest")).alias("ecosystem"), "repo_owner", "repo_name")
        .distinct(),
        "declared_packages",
    )
    severities = advisory_packages_by_name(advisories, packages).groupBy("packageName", "ecosystem").agg(F.max("rank").alias("rank"))
    hits = declared.join(severities, ["packageName", "ecosystem"]).groupBy("owner", "repo").agg(F.max("rank").alias("rank"))
    state = staged(hits.select("owner", "repo", F.lit(0).alias("hops"), "rank", F.lit(True).alias("changed")), "exposure")
    links = staged(
        declared.filter(non_empty(F.col("repo_owner")) & non_empty(F.col("repo_name")))
        .select(F.col("owner").alias("up_owner"), F.col("repo").alias("up_repo"), F.col("repo_owner").alias("owner"), F.col("repo_name").alias("repo"))
        .distinct(),
        "dependents",
    )
    while not state.filter("changed").isEmpty():
        sent = state.filter("changed").join(links, ["owner", "repo"]).groupBy(F.col("up_owner").alias("owner"), F.col("up_repo").alias("repo"))
        sent = sent.agg((F.min("hops") + 1).alias("new_hops"), F.max("rank").alias("new_rank"))
        hops, rank = F.least("hops", "new_hops"), F.greatest("rank", "new_rank")
        changed = ~hops.eqNullSafe(F.col("hops")) | ~rank.eqNullSafe(F.col("rank"))
        merged = state.drop("changed").join(sent, ["owner", "repo"], "full")
        state = staged(merged.select("owner", "repo", hops.alias("hops"), rank.alias("rank"), changed.alias("changed")), "exposure")
    return state.select("owner", "repo", F.col("hops").cast("int").alias("hops"), label_for_rank(F.col("rank")).alias("worst_severity"))
