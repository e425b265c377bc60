"""One-level dependency graph from each repository's latest accepted response.

Nodes are repositories (``pkg:github/{owner}/{repo}``) and packages
(``pkg:{ecosystem}/{name}``, ecosystem from the manifest path); node ids are
version-5 UUIDs of the purl. Every declaration gives one package node row and
one repository-to-package edge, so repeated declarations repeat rows (bag
semantics, as the components and relations tables are append-only logs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depradar.functions import (
    ecosystem_from_manifest,
    empty_to_null,
    github_purl,
    github_url,
    non_empty,
    package_purl,
    uuid5_url,
)
from depradar.operators.manifests import NESTED_LIMIT, explode_declarations, manifest_nodes
from depradar.operators.responses import latest_responses

COMPONENT_COLUMNS = ["id", "purl", "name", "ecosystem", "github_url", "last_update"]
RELATION_COLUMNS = ["parent_id", "child_id", "version", "depth", "detected_at"]


def latest_accepted_documents(responses: DataFrame) -> DataFrame:
    """Per repository whose latest response is accepted: that response with its parsed body."""
    return (
        latest_responses(responses, parsed=True)
        .filter("accepted")
        .select("owner", "repo", "response_id", "fetched_at", "doc")
    )


def repository_node(owner: Column, repo: Column, seen_at: Column) -> list[Column]:
    purl = github_purl(owner, repo)
    return [
        uuid5_url(purl).alias("id"),
        purl.alias("purl"),
        repo.alias("name"),
        F.lit("github").alias("ecosystem"),
        github_url(owner, repo).alias("github_url"),
        seen_at.alias("last_update"),
    ]


def repo_components(documents: DataFrame) -> DataFrame:
    """One repository node per repository with an accepted latest response."""
    return documents.select(*repository_node(F.col("owner"), F.col("repo"), F.col("fetched_at")))


def latest_declarations(documents: DataFrame, limit: int = NESTED_LIMIT) -> DataFrame:
    """Declarations of the latest accepted responses, keyed by the declaring repository."""
    return explode_declarations(
        documents, keep=["owner", "repo", "response_id", "fetched_at"], limit=limit
    )


def with_graph_columns(declarations: DataFrame) -> DataFrame:
    """Add node and edge columns to declaration rows; ids are computed once per declaration."""
    ecosystem = ecosystem_from_manifest(F.col("manifest"))
    return (
        declarations.withColumn("ecosystem", ecosystem)
        .withColumn("purl", package_purl(F.col("ecosystem"), F.col("packageName")))
        .withColumn("child_id", uuid5_url(F.col("purl")))
        .withColumn("parent_id", uuid5_url(github_purl(F.col("owner"), F.col("repo"))))
        .withColumn(
            "package_url",
            F.when(
                non_empty(F.col("repo_owner")) & non_empty(F.col("repo_name")),
                github_url(F.col("repo_owner"), F.col("repo_name")),
            ),
        )
        .withColumn("version", empty_to_null(F.col("requirements")))
    )


def package_components(graph_rows: DataFrame) -> DataFrame:
    """One package node per declaration (columns of :func:`with_graph_columns` rows)."""
    return graph_rows.select(
        "response_id",
        "manifest_index",
        "dependency_index",
        F.col("child_id").alias("id"),
        "purl",
        F.col("packageName").alias("name"),
        "ecosystem",
        F.col("package_url").alias("github_url"),
        F.col("fetched_at").alias("last_update"),
    )


def relations(graph_rows: DataFrame, depth: Column | None = None) -> DataFrame:
    """One repository-to-package edge per declaration; ``depth`` is the parent's depth."""
    return graph_rows.select(
        "response_id",
        "manifest_index",
        "dependency_index",
        "parent_id",
        "child_id",
        "version",
        (depth if depth is not None else F.lit(1)).cast("int").alias("depth"),
        F.col("fetched_at").alias("detected_at"),
    )


def components_table(repo_nodes: DataFrame, package_nodes: DataFrame) -> DataFrame:
    """Repository and package nodes as one append-only components table (UNION ALL)."""
    return repo_nodes.select(*COMPONENT_COLUMNS).unionByName(package_nodes.select(*COMPONENT_COLUMNS))


def repo_dependency_counts(documents: DataFrame, limit: int = NESTED_LIMIT) -> DataFrame:
    """Manifests with declarations, declarations and distinct package names per repository.

    Counted inside each row with higher-order functions, so no shuffle is
    needed and a repository with no declarations gives 0, 0, 0.
    """

    def names(m: Column) -> Column:
        nodes = F.slice(m.getField("dependencies").getField("nodes"), 1, limit)
        kept = F.filter(nodes, lambda d: d.getField("packageName").isNotNull())
        return F.coalesce(
            F.transform(kept, lambda d: d.getField("packageName")), F.array().cast("array<string>")
        )

    per_manifest = F.coalesce(
        F.transform(manifest_nodes(F.col("doc"), limit), names),
        F.array().cast("array<array<string>>"),
    )
    return documents.select(
        "owner",
        "repo",
        F.size(F.filter(per_manifest, lambda a: F.size(a) > 0)).cast("bigint").alias("manifests"),
        F.aggregate(per_manifest, F.lit(0), lambda acc, a: acc + F.size(a)).cast("bigint").alias("declarations"),
        F.size(F.array_distinct(F.flatten(per_manifest))).cast("bigint").alias("distinct_packages"),
    )
