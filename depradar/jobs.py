"""Runnable jobs over a folder of input tables.

Each job takes ``(spark, root)``, where ``root`` holds one Parquet dataset per
input table (``crawl_requests``, ``manifest_responses``, ``component_sightings``,
``relation_sightings``, ``advisory_feed``, ``advisories``, ``advisory_cwes``,
``advisory_packages``), and returns a DataFrame. Jobs that write (bronze loads,
silver appends, gold rebuilds, streams) write into a new folder under the
session's workspace (``depradar.workspace.dir``, else the checkpoint folder)
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar import schemas
from depradar.operators import advisories as adv
from depradar.operators import crawl as crawl_ops
from depradar.operators import dependents, exposure, graph, manifests, responses
from depradar.operators.typed import typed_components as to_typed_components
from depradar.operators.typed import typed_relations as to_typed_relations
from depradar.plans import findings, gold, reports
from depradar.plans import refresh as refresh_plan
from depradar.plans.advisory_store import AdvisoryStore
from depradar.plans.crawl_job import run_dependency_crawl
from depradar.plans.gold_job import build_gold, ingest_silver
from depradar.plans.landing_job import LANDED_RELATIONS, run_landing_to_gold
from depradar.session import new_run_id, workspace
from depradar.sources import append_sorted, merge_bronze_loads, read_bronze_load, read_table, write_bronze_load
from depradar.sources.loads import append_load
from depradar.sources.storage import replace_table, staged
from depradar.sources.tables import stream_source
from depradar.streaming import start_advisory_feed_stream, start_bronze_ingest


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _silver(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (
        to_typed_components(_t(spark, root, "component_sightings")),
        to_typed_relations(_t(spark, root, "relation_sightings")),
    )


def _dim_dependency(spark: SparkSession, root: str) -> DataFrame:
    comps, rels = _silver(spark, root)
    return gold.dim_dependency(comps, rels)


def _dim_advisory(spark: SparkSession, root: str) -> DataFrame:
    return gold.dim_advisory(_t(spark, root, "advisories"), _t(spark, root, "advisory_cwes"))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    comps, rels = _silver(spark, root)
    return gold.fact_from_silver(rels, comps, _t(spark, root, "advisory_packages"), _dim_advisory(spark, root))


# --- advisories ----------------------------------------------------------------------------


def advisory_sync(spark: SparkSession, root: str) -> DataFrame:
    """New advisory revisions one incremental sync loads (root rows), computed without writing."""
    revisions = adv.new_revisions(_t(spark, root, "advisory_feed"), _t(spark, root, "advisories"))
    return adv.sync_root(revisions)


def _store(spark: SparkSession, root: str, where: str) -> AdvisoryStore:
    """A new store over the loaded advisory tables."""
    return AdvisoryStore(spark, where, base={name: _t(spark, root, name) for name in ("advisories", "advisory_cwes", "advisory_packages")})


def advisory_sync_cwes(spark: SparkSession, root: str) -> DataFrame:
    """Run one sync into a new store; return the CWE child rows it appended, linked by the new row id."""
    synced = _store(spark, root, workspace(spark, "advisory_store")).sync(_t(spark, root, "advisory_feed"))
    return synced.cwes.select("_dlt_parent_id", "ghsa_id", "updated_at", "_dlt_list_idx", "cwe_id")


def advisory_sync_packages(spark: SparkSession, root: str) -> DataFrame:
    """Run one sync into a new store; return the affected-package child rows it appended."""
    synced = _store(spark, root, workspace(spark, "advisory_store")).sync(_t(spark, root, "advisory_feed"))
    return synced.packages.select(
        "_dlt_parent_id", "ghsa_id", "updated_at", "_dlt_list_idx", "package__name", "package__ecosystem",
        "vulnerable_version_range", "first_patched_version",
    )


def advisory_cursor(spark: SparkSession, root: str) -> DataFrame:
    """The advisory cursor before and after one sync, with the number of revisions it adds."""
    return adv.advisory_cursor(_t(spark, root, "advisory_feed"), _t(spark, root, "advisories"))


def advisory_store_sync(spark: SparkSession, root: str) -> DataFrame:
    """Run one sync into a new store over the loaded tables (children, root, cursor record);
    return the appended root rows as stored."""
    store = _store(spark, root, workspace(spark, "advisory_store"))
    result = store.sync(_t(spark, root, "advisory_feed"))
    if result.load_id is None:
        return spark.createDataFrame([], schemas.ADVISORIES).select(*adv.ROOT_COLUMNS)
    appended = store.advisories().filter(F.col("_dlt_load_id") == F.lit(result.load_id))
    return appended.select(*adv.ROOT_COLUMNS)


def advisory_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed feed into a new store; return the root rows the stream appended."""
    where = workspace(spark, "advisory_feed_stream")
    store = _store(spark, root, f"{where}/store")
    source, glob = stream_source(spark, root, "advisory_feed")
    query = start_advisory_feed_stream(spark, source, store, f"{where}/checkpoint", fmt="parquet", glob=glob)
    query.awaitTermination()
    loaded = AdvisoryStore(spark, f"{where}/store").advisories()
    return loaded.select("ghsa_id", "updated_at", "cve_id", "severity", "summary", "cvss__score")


def feed_advisories(spark: SparkSession, root: str) -> DataFrame:
    """Every landed advisory revision as a flat row (no cursor), with its list sizes, for a full reload."""
    return adv.feed_advisories(_t(spark, root, "advisory_feed"))


def feed_advisory_cwes(spark: SparkSession, root: str) -> DataFrame:
    """The CWE list of every landed revision as child rows in list order."""
    return adv.cwe_rows(adv.feed_revisions(_t(spark, root, "advisory_feed")))


def feed_advisory_packages(spark: SparkSession, root: str) -> DataFrame:
    """The affected-package list of every landed revision as flat child rows in list order."""
    return adv.package_rows(adv.feed_revisions(_t(spark, root, "advisory_feed")))


def severity_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each raw severity spelling with its clean label, rank and number of revisions using it."""
    return reports.severity_labels(_t(spark, root, "advisories"))


def advisory_latest_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The current revision of every advisory, with how many revisions and rows it has."""
    return reports.advisory_latest_revisions(_t(spark, root, "advisories"))


def advisory_revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive revisions of an advisory whose clean severity or score changed."""
    return reports.advisory_revision_changes(_t(spark, root, "advisories"))


def advisory_cwe_lists(spark: SparkSession, root: str) -> DataFrame:
    """The sorted CWE list of every parent revision id in the CWE table."""
    return reports.advisory_cwe_lists(_t(spark, root, "advisory_cwes"))


def orphan_advisory_children(spark: SparkSession, root: str) -> DataFrame:
    """CWE and package rows whose parent revision is missing (left by unfinished loads)."""
    return reports.orphan_advisory_children(
        _t(spark, root, "advisories"), _t(spark, root, "advisory_cwes"), _t(spark, root, "advisory_packages")
    )


def cwe_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How many advisories, revisions and mentions cite each CWE."""
    return reports.cwe_frequency(_t(spark, root, "advisories"), _t(spark, root, "advisory_cwes"))


# --- crawl ---------------------------------------------------------------------------------


def _crawl(spark: SparkSession, root: str, unlimited: bool = False) -> crawl_ops.Crawl:
    return crawl_ops.crawl(
        _t(spark, root, "crawl_requests"), _t(spark, root, "manifest_responses"),
        state_dir=workspace(spark, "crawl"), unlimited=unlimited,
    )


def dependency_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Run the crawl job (quarantine, bronze loads, audit, per-level state) and return its edges."""
    run = run_dependency_crawl(
        _t(spark, root, "crawl_requests"), _t(spark, root, "manifest_responses"), workspace(spark, "crawl_job")
    )
    return run.edges


def crawl_components(spark: SparkSession, root: str) -> DataFrame:
    """Append the crawl's node rows, expanded repositories and their declarations, to a components table; return them."""
    nodes = staged(crawl_ops.crawl_components(_crawl(spark, root)), "crawl_components")
    write_bronze_load(nodes.drop("request_id"), f"{workspace(spark, 'crawl_components')}/dataset", "components", new_run_id("load"))
    return nodes


def crawl_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every repository each request reached, with minimum depth, outcome and declaration count."""
    return crawl_ops.crawl_visits(_crawl(spark, root))


def crawl_depth_counts(spark: SparkSession, root: str) -> DataFrame:
    """Repositories first reached per request and depth."""
    return crawl_ops.crawl_depth_counts(_crawl(spark, root))


def crawl_full_closure(spark: SparkSession, root: str) -> DataFrame:
    """Each request crawled with no depth limit: reach, deepest level and edges emitted."""
    return crawl_ops.crawl_reach(_crawl(spark, root, unlimited=True))


def crawl_request_summary(spark: SparkSession, root: str) -> DataFrame:
    """The crawl run report: seed outcome, repositories reached and expanded, edges and packages."""
    return crawl_ops.crawl_request_summary(_crawl(spark, root))


def crawl_frontier_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl request and level: the frontier, the candidates it yields and the new repositories among them."""
    return crawl_ops.crawl_frontier_growth(_crawl(spark, root))


def crawl_vulnerability_report(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl request: every advisory that names a package declared anywhere in the crawled graph."""
    return crawl_ops.crawl_vulnerability_report(
        _crawl(spark, root), _t(spark, root, "advisories"), _t(spark, root, "advisory_packages")
    )


# --- responses and manifests ---------------------------------------------------------------


def response_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed response, accepted or rejected with the reason; rejected ones go to a quarantine table."""
    checked = staged(responses.validated_responses(_t(spark, root, "manifest_responses")), "validated_responses")
    append_load(checked.filter(~F.col("accepted")), f"{workspace(spark, 'response_validation')}/quarantine", new_run_id("load"))
    return checked.select("response_id", "owner", "repo", "fetched_at", "accepted", "reason")


def latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """The response a crawl uses per repository (latest fetch), and whether it is accepted."""
    return responses.latest_responses(_t(spark, root, "manifest_responses"))


def scan_manifest_responses(spark: SparkSession, root: str) -> DataFrame:
    """What each landed response body holds: parsed, data present, manifests, dependencies, errors."""
    return responses.scan_manifest_responses(_t(spark, root, "manifest_responses"))


def crawl_failures(spark: SparkSession, root: str) -> DataFrame:
    """Rejected responses summarised by status and reason."""
    return responses.crawl_failures(_t(spark, root, "manifest_responses"))


def fetch_history(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: fetches, accepted fetches, first and last fetch, latest status."""
    return responses.fetch_history(_t(spark, root, "manifest_responses"))


def flatten_manifests(spark: SparkSession, root: str) -> DataFrame:
    """One row per manifest and declared dependency of every accepted response (100 by 100)."""
    return manifests.flatten_manifests(_t(spark, root, "manifest_responses"))


def manifest_ecosystems(spark: SparkSession, root: str) -> DataFrame:
    """Each manifest path with its package registry and declaration count."""
    return manifests.manifest_ecosystems(manifests.flatten_manifests(_t(spark, root, "manifest_responses")))


def expandable_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Source repositories declarations point to, how often, and whether a response exists."""
    raw = _t(spark, root, "manifest_responses")
    return manifests.expandable_dependencies(manifests.flatten_manifests(raw), raw)


def repo_dependency_counts(spark: SparkSession, root: str) -> DataFrame:
    """Manifests, declarations and distinct packages per repository's latest accepted response."""
    return graph.repo_dependency_counts(graph.latest_accepted_documents(_t(spark, root, "manifest_responses")))


def dependency_changes(spark: SparkSession, root: str) -> DataFrame:
    """Packages each repository added, dropped or re-pinned between consecutive accepted fetches."""
    return manifests.dependency_changes(_t(spark, root, "manifest_responses"))


def sbom_export(spark: SparkSession, root: str) -> DataFrame:
    """Write one bill of materials per repository as a JSON document, and return them as written."""
    bills = exposure.bills_of_materials(*(_t(spark, root, name) for name in ("manifest_responses", "advisories", "advisory_packages")))
    target = workspace(spark, "bills_of_materials")
    stamps = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    bills.write.options(ignoreNullFields="false", **stamps).json(target)
    return spark.read.schema(bills.schema).options(**stamps).json(target)


def transitive_exposure(spark: SparkSession, root: str) -> DataFrame:
    """How near the closest package with an advisory is to every repository, and the worst severity below it."""
    return exposure.transitive_exposure(*(_t(spark, root, name) for name in ("manifest_responses", "advisories", "advisory_packages")))


def transitive_dependents(spark: SparkSession, root: str) -> DataFrame:
    """How far a compromised repository would spread: its direct dependents, and an estimate of all."""
    return dependents.transitive_dependents(_t(spark, root, "manifest_responses"))


def remediation_history(spark: SparkSession, root: str) -> DataFrame:
    """When each repository first declared an affected package version, and when it stopped."""
    return findings.remediation_history(*(_t(spark, root, name) for name in ("manifest_responses", "advisories", "advisory_packages")))


def declaration_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of declarations per repository."""
    return reports.declaration_count_quantiles(repo_dependency_counts(spark, root))


def _graph_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    docs = graph.latest_accepted_documents(_t(spark, root, "manifest_responses"))
    return docs, graph.with_graph_columns(graph.latest_declarations(docs))


def flat_repo_components(spark: SparkSession, root: str) -> DataFrame:
    """One repository node per repository whose latest response is accepted."""
    docs, _ = _graph_rows(spark, root)
    return graph.repo_components(docs)


def flat_package_components(spark: SparkSession, root: str) -> DataFrame:
    """One package node per declaration of each repository's latest accepted response."""
    _, rows = _graph_rows(spark, root)
    return graph.package_components(rows)


def flat_relations(spark: SparkSession, root: str) -> DataFrame:
    """One repository-to-package edge per declaration of each latest accepted response."""
    _, rows = _graph_rows(spark, root)
    return graph.relations(rows)


def bronze_relations_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Append the one-level edges as a gzip JSON-lines bronze load and read that load back."""
    edges = flat_relations(spark, root).select(*graph.RELATION_COLUMNS)
    dataset = spark.conf.get("depradar.bronze.dir", None) or workspace(spark, "bronze").rsplit("/", 1)[0] + "/dataset"
    load_id = new_run_id("load")
    write_bronze_load(edges, dataset, "dependency_relations", load_id)
    landed = read_bronze_load(spark, dataset, "dependency_relations", load_id, LANDED_RELATIONS)
    return to_typed_relations(landed).withColumn("load_id", F.lit(load_id))


# --- silver --------------------------------------------------------------------------------


def typed_components(spark: SparkSession, root: str) -> DataFrame:
    """Bronze component sightings as typed silver rows."""
    return to_typed_components(_t(spark, root, "component_sightings"))


def typed_relations(spark: SparkSession, root: str) -> DataFrame:
    """Bronze relation sightings as typed silver rows."""
    return to_typed_relations(_t(spark, root, "relation_sightings"))


def silver_sorted_relations(spark: SparkSession, root: str) -> DataFrame:
    """Append typed relations clustered by (parent_id, child_id) and read the appended rows back."""
    target = workspace(spark, "silver") + "/dependency_relations"
    append_sorted(typed_relations(spark, root), target, ["parent_id", "child_id"])
    return spark.read.parquet(target)


def _stream_ingest(spark: SparkSession, root: str, bronze_table: str, table: str) -> DataFrame:
    where = workspace(spark, f"{table}_ingest")
    source, glob = stream_source(spark, root, bronze_table)
    query = start_bronze_ingest(spark, source, table, f"{where}/silver", f"{where}/checkpoint", fmt="parquet", glob=glob)
    query.awaitTermination()
    schema = schemas.SILVER_COMPONENTS if table == "components" else schemas.SILVER_RELATIONS
    return spark.read.schema(schema).parquet(f"{where}/silver")


def components_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed component sightings into a silver table and return it."""
    return _stream_ingest(spark, root, "component_sightings", "components")


def relations_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed relation sightings into a silver table and return it."""
    return _stream_ingest(spark, root, "relation_sightings", "dependency_relations")


# --- bronze audits -------------------------------------------------------------------------


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and time range per bronze load and table."""
    return reports.load_audit(_t(spark, root, "component_sightings"), _t(spark, root, "relation_sightings"))


def malformed_node_ids(spark: SparkSession, root: str) -> DataFrame:
    """Node ids that are not canonical lower-case UUID text, per table and column."""
    return reports.malformed_node_ids(_t(spark, root, "component_sightings"), _t(spark, root, "relation_sightings"))


def component_id_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per purl: the expected name-based id and how many sightings disagree with it."""
    return reports.component_id_audit(_t(spark, root, "component_sightings"))


def component_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """One current row per node id from repeated sightings."""
    return reports.component_latest_state(_t(spark, root, "component_sightings"))


def edge_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct edge and version with how often, in how many loads and when it was seen."""
    return reports.edge_history(_t(spark, root, "relation_sightings"))


def edges_by_depth(spark: SparkSession, root: str) -> DataFrame:
    """Sightings, distinct edges, parents and children per crawl depth."""
    return reports.edges_by_depth(_t(spark, root, "relation_sightings"))


def approx_dependents_per_package(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct declaring repositories per package (HyperLogLog++)."""
    return reports.approx_dependents_per_package(_t(spark, root, "relation_sightings"))


def heavy_hitter_packages(spark: SparkSession, root: str) -> DataFrame:
    """Packages holding at least one percent of all relation sightings."""
    return reports.heavy_hitter_packages(_t(spark, root, "relation_sightings"))


def most_depended_packages(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 packages by distinct declaring repositories."""
    return reports.most_depended_packages(_t(spark, root, "relation_sightings"), _t(spark, root, "component_sightings"))


def package_dependents(spark: SparkSession, root: str, name: str | None = None, ecosystem: str | None = None) -> DataFrame:
    """Reverse lookup for one package; by default the package with the most relation rows."""
    comps = _t(spark, root, "component_sightings")
    _, rels = _silver(spark, root)
    if name is None or ecosystem is None:
        top = (
            rels.groupBy("child_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("child_id")).limit(1)
            .join(comps.select(F.col("id").alias("child_id"), "name", "ecosystem"), "child_id")
            .orderBy("name", "ecosystem").first()
        )
        if top is None:
            return reports.package_dependents(comps, rels, "", "")
        name, ecosystem = top["name"], top["ecosystem"]
    return reports.package_dependents(comps, rels, name, ecosystem)


def lookalike_packages(spark: SparkSession, root: str) -> DataFrame:
    """Packages one typing slip away from a much more widely used one: typosquatting suspects."""
    return reports.lookalike_packages(_t(spark, root, "component_sightings"), _t(spark, root, "relation_sightings"))


def merged_component_loads(spark: SparkSession, root: str) -> DataFrame:
    """Component rows of the older and the newer loader in one table; columns a loader lacks are NULL."""
    return merge_bronze_loads([_t(spark, root, "component_loads_v1"), _t(spark, root, "component_loads_v2")])


def stale_gold_check(spark: SparkSession, root: str) -> DataFrame:
    """Which gold tables have not seen every load yet."""
    names = ("gold_builds", "component_sightings", "relation_sightings", "advisories")
    return reports.stale_gold_check(*(_t(spark, root, name) for name in names))


# --- gold ----------------------------------------------------------------------------------


def _replaced(df: DataFrame, name: str) -> DataFrame:
    """Replace gold table ``name`` as a whole and read it; the table lies in ``depradar.gold.dir``, if set."""
    spark = df.sparkSession
    where = spark.conf.get("depradar.gold.dir", None) or workspace(spark, "gold")
    return spark.read.schema(df.schema).parquet(replace_table(df, f"{where}/{name}"))


def dim_repository(spark: SparkSession, root: str) -> DataFrame:
    """Replace the repository dimension and return it."""
    comps, rels = _silver(spark, root)
    return _replaced(gold.dim_repository(comps, rels), "dim_repository")


def dim_dependency(spark: SparkSession, root: str) -> DataFrame:
    """Replace the dependency dimension, with its 64-bit key, and return it."""
    return _replaced(_dim_dependency(spark, root), "dim_dependency")


def dim_advisory(spark: SparkSession, root: str) -> DataFrame:
    """Replace the advisory dimension, clean severity and CWE list per revision, and return it."""
    return _replaced(_dim_advisory(spark, root), "dim_advisory")


def fact_vulnerability_scan(spark: SparkSession, root: str) -> DataFrame:
    """Replace the fact, every declared edge matched to every advisory naming its package, and return it."""
    return _replaced(_fact(spark, root), "fact_vulnerability_scan")


def package_advisory_matches(spark: SparkSession, root: str) -> DataFrame:
    """Declared packages matched to advisory package rows under the alias rule, versions ignored."""
    return gold.package_advisory_matches(_dim_dependency(spark, root), _t(spark, root, "advisory_packages"))


def alias_rule_misses(spark: SparkSession, root: str) -> DataFrame:
    """Same-name package and advisory rows whose ecosystems the alias rule does not pair."""
    comps, rels = _silver(spark, root)
    return gold.alias_rule_misses(gold.dim_dependency(comps, rels), _t(spark, root, "advisory_packages"), rels)


def case_only_advisory_misses(spark: SparkSession, root: str) -> DataFrame:
    """Package and advisory names that match only when letter case is ignored."""
    return gold.case_only_advisory_misses(_dim_dependency(spark, root), _t(spark, root, "advisory_packages"))


def ecosystem_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per ecosystem: declared packages, those with an advisory, and repositories declaring them."""
    comps, rels = _silver(spark, root)
    dim_dep = gold.dim_dependency(comps, rels)
    matches = gold.package_advisory_matches(dim_dep, _t(spark, root, "advisory_packages"))
    return reports.ecosystem_exposure(dim_dep, matches, rels)


def version_checked_findings(spark: SparkSession, root: str) -> DataFrame:
    """Declared versions compared with the vulnerable ranges of current advisory revisions."""
    comps, rels = _silver(spark, root)
    return findings.version_checked_findings(rels, comps, _t(spark, root, "advisories"), _t(spark, root, "advisory_packages"))


def upgrade_plan(spark: SparkSession, root: str) -> DataFrame:
    """The release each repository should move an affected package to, so that no known advisory applies."""
    comps, rels = _silver(spark, root)
    return findings.upgrade_plan(rels, comps, _t(spark, root, "advisories"), _t(spark, root, "advisory_packages"))


def repo_vulnerability_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: advisories, packages, findings, unpatched findings and worst severity."""
    return reports.repo_vulnerability_summary(_fact(spark, root))


def advisory_blast_radius(spark: SparkSession, root: str) -> DataFrame:
    """Per advisory: repositories and dependency versions reached, findings, worst severity."""
    return reports.advisory_blast_radius(_fact(spark, root))


def unpatched_findings(spark: SparkSession, root: str) -> DataFrame:
    """Repository, dependency and advisory combinations with no patched version."""
    return reports.unpatched_findings(_fact(spark, root))


def findings_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily findings by severity on the calendar."""
    return reports.findings_by_day(_fact(spark, root), gold.dim_date(spark))


def top_vulnerable_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Top 50 declared package versions with advisories by affected repositories."""
    return reports.top_vulnerable_dependencies(_fact(spark, root))


def scan_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys shared by several rows."""
    return reports.scan_id_collisions(_fact(spark, root))


def approx_repos_per_advisory(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct affected repositories per advisory (HyperLogLog++)."""
    return reports.approx_repos_per_advisory(_fact(spark, root))


def gold_build(spark: SparkSession, root: str, gold_root: str | None = None) -> DataFrame:
    """Finish silver ingestion of the landed sightings, then rebuild all five gold tables."""
    where = workspace(spark, "gold_build")
    landed = {"components": "component_sightings", "dependency_relations": "relation_sightings"}
    sources = {table: stream_source(spark, root, name) for table, name in landed.items()}
    comps, rels = ingest_silver(spark, {t: (path, "parquet", glob) for t, (path, glob) in sources.items()}, f"{where}/silver")
    return build_gold(
        spark, comps, rels, _t(spark, root, "advisories"), _t(spark, root, "advisory_cwes"),
        _t(spark, root, "advisory_packages"), gold_root or f"{where}/gold",
    )


def landing_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Crawl all requests, sync the feed and rebuild gold over old and new rows; return the fact without its row key."""
    where = workspace(spark, "landing_to_gold")
    landed = (_t(spark, root, name) for name in ("crawl_requests", "manifest_responses", "advisory_feed"))
    store = _store(spark, root, f"{where}/store")
    return run_landing_to_gold(*landed, store, *_silver(spark, root), where).drop("scan_id")


def vulnerability_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Sync the feed into a new store over the loaded tables, rebuild dim_advisory and the fact."""
    where = workspace(spark, "refresh")
    store = _store(spark, root, f"{where}/store")
    comps, rels = _silver(spark, root)
    return refresh_plan.run_vulnerability_refresh(_t(spark, root, "advisory_feed"), store, f"{where}/gold", comps, rels)


def new_findings_after_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Findings the revisions loaded by one sync add, for alerting."""
    comps, rels = _silver(spark, root)
    return refresh_plan.new_findings_after_refresh(
        _t(spark, root, "advisory_feed"), _t(spark, root, "advisories"), comps, rels
    )
