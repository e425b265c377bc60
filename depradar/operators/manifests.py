"""Flattening accepted responses into declarations, and per-manifest / per-repository reports.

A declaration is one dependency item of one manifest. Only the first
``limit`` manifests of a response and the first ``limit`` dependencies of a
manifest count (the API pages at 100 by 100 and the crawl does not follow
further pages). Items without a package name are dropped; positions are those
of the original lists, so drops leave gaps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depradar.functions import ecosystem_from_manifest, non_empty
from depradar.operators.responses import distinct_responses, with_validation
from depradar.operators.sequence import with_following

NESTED_LIMIT = 100

DECLARATION_COLUMNS = [
    "manifest_index",
    "dependency_index",
    "manifest",
    "packageName",
    "requirements",
    "hasDependencies",
    "repo_owner",
    "repo_name",
]


def manifest_nodes(doc: Column, limit: int = NESTED_LIMIT) -> Column:
    """The first ``limit`` manifests of a parsed body (NULL when any level is missing)."""
    nodes = doc.getField("data").getField("repository").getField("dependencyGraphManifests").getField("nodes")
    return F.slice(nodes, 1, limit)


def _count_items(doc: Column, limit: int, counts: Callable[[Column], Column]) -> Column:
    """Number of named dependencies of a parsed body that ``counts`` accepts, in place (no explode, no shuffle)."""

    def kept(m: Column) -> Column:
        nodes = m.getField("dependencies").getField("nodes")
        named = F.filter(F.slice(nodes, 1, limit), lambda d: d.getField("packageName").isNotNull() & counts(d))
        return F.when(nodes.isNull(), F.lit(0)).otherwise(F.size(named))

    per_manifest = F.transform(manifest_nodes(doc, limit), kept)
    return F.coalesce(F.aggregate(per_manifest, F.lit(0), lambda acc, x: acc + x), F.lit(0))


def declarations_in(doc: Column, limit: int = NESTED_LIMIT) -> Column:
    """Number of declarations of a parsed body."""
    return _count_items(doc, limit, lambda d: F.lit(True))


def references_in(doc: Column, limit: int = NESTED_LIMIT) -> Column:
    """Number of declarations of a parsed body that name a source repository."""

    def referring(d: Column) -> Column:
        source = d.getField("repository")
        return non_empty(source.getField("owner").getField("login")) & non_empty(source.getField("name"))

    return _count_items(doc, limit, referring)


def explode_declarations(df: DataFrame, doc_col: str = "doc", keep: list[str] | None = None,
                         limit: int = NESTED_LIMIT) -> DataFrame:
    """One row per declaration of each parsed body in ``doc_col``; ``keep`` columns are carried."""
    keep = keep or []
    manifests = df.select(
        *keep,
        F.posexplode(manifest_nodes(F.col(doc_col), limit)).alias("manifest_index", "m"),
    )
    deps = manifests.select(
        *keep,
        "manifest_index",
        F.col("m.filename").alias("manifest"),
        F.posexplode(F.slice(F.col("m.dependencies.nodes"), 1, limit)).alias("dependency_index", "d"),
    )
    return deps.filter(F.col("d.packageName").isNotNull()).select(
        *keep,
        F.col("manifest_index").cast("int").alias("manifest_index"),
        F.col("dependency_index").cast("int").alias("dependency_index"),
        "manifest",
        F.col("d.packageName").alias("packageName"),
        F.col("d.requirements").alias("requirements"),
        F.col("d.hasDependencies").alias("hasDependencies"),
        F.col("d.repository.owner.login").alias("repo_owner"),
        F.col("d.repository.name").alias("repo_name"),
    )


def accepted_documents(responses: DataFrame) -> DataFrame:
    """Distinct accepted responses with their parsed body in ``doc``.

    Bodies are parsed before copies are removed, so only the fields in use are shuffled.
    """
    return distinct_responses(with_validation(responses, parsed=True).filter("accepted").drop("body"))


def flatten_manifests(responses: DataFrame, limit: int = NESTED_LIMIT) -> DataFrame:
    """Declarations of every distinct accepted response."""
    docs = accepted_documents(responses)
    return explode_declarations(docs, keep=["response_id"], limit=limit)


def manifest_ecosystems(declarations: DataFrame) -> DataFrame:
    """Per distinct manifest path (NULL included): its registry and declaration count."""
    return declarations.groupBy("manifest").agg(F.count(F.lit(1)).alias("declarations")).select(
        "manifest", ecosystem_from_manifest(F.col("manifest")).alias("ecosystem"), "declarations"
    )


def expandable_dependencies(declarations: DataFrame, responses: DataFrame) -> DataFrame:
    """Source repositories that declarations point to, how often, and whether a response exists."""
    refs = (
        declarations.filter(non_empty(F.col("repo_owner")) & non_empty(F.col("repo_name")))
        .groupBy(F.col("repo_owner").alias("owner"), F.col("repo_name").alias("repo"))
        .agg(F.count(F.lit(1)).alias("references"))
    )
    fetched = responses.select("owner", "repo").distinct().withColumn("has_response", F.lit(True))
    return refs.join(fetched, ["owner", "repo"], "left").select(
        "owner", "repo", "references", F.coalesce("has_response", F.lit(False)).alias("has_response")
    )


def dependency_changes(responses: DataFrame) -> DataFrame:
    """Packages that a repository added, dropped or declared with other versions since its previous accepted response.

    Each response's packages are sent to the two comparisons it takes part in, as
    the later and as the earlier side, and meet there in one aggregation.
    """
    declared = explode_declarations(accepted_documents(responses), keep=["response_id"])
    versions = F.sort_array(F.collect_set(F.when(non_empty(F.col("requirements")), F.col("requirements"))))
    packages = declared.groupBy(
        "response_id", ecosystem_from_manifest(F.col("manifest")).alias("ecosystem"), F.col("packageName").alias("package_name")
    ).agg(versions.alias("versions"))

    checked = with_validation(responses).filter("accepted").select("response_id", "owner", "repo", "fetched_at")
    pairs = with_following(distinct_responses(checked), ["owner", "repo"], ["fetched_at", "response_id"]).filter("following IS NOT NULL")
    later = [F.col("following.response_id").alias("response_id"), F.col("following.fetched_at").alias("fetched_at")]
    sides = pairs.select("owner", "repo", F.explode(F.array(
        F.struct("response_id", F.struct(*later, F.lit(False).alias("is_later")).alias("side")),
        F.struct(later[0], F.struct(*later, F.lit(True).alias("is_later")).alias("side")),
    )).alias("pair")).select("owner", "repo", "pair.*")
    compared = (
        packages.join(sides, "response_id")
        .groupBy(F.col("side.response_id").alias("response_id"), "owner", "repo", F.col("side.fetched_at").alias("fetched_at"), "ecosystem", "package_name")
        .agg(
            F.max(F.when(~F.col("side.is_later"), F.col("versions"))).alias("before"),
            F.max(F.when(F.col("side.is_later"), F.col("versions"))).alias("after"),
        )
    )
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(F.col("before") != F.col("after"), "changed")
    none = F.array().cast("array<string>")
    return compared.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "response_id", "owner", "repo", "fetched_at", "ecosystem", "package_name", "change",
        F.coalesce("before", none).alias("versions_before"), F.coalesce("after", none).alias("versions_after"),
    )
