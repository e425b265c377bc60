"""From landed responses and advisory pages to finished findings, in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from depradar.operators.typed import typed_components, typed_relations
from depradar.plans.advisory_store import AdvisoryStore
from depradar.plans.crawl_job import run_dependency_crawl
from depradar.plans.gold_job import build_gold
from depradar.sources import read_bronze_load
from depradar.sources.storage import read_current, staged

LANDED_COMPONENTS = "id string, purl string, name string, ecosystem string, github_url string, last_update string"
LANDED_RELATIONS = "parent_id string, child_id string, version string, depth int, detected_at string"


def run_landing_to_gold(
    requests: DataFrame,
    responses: DataFrame,
    feed: DataFrame,
    store: AdvisoryStore,
    components: DataFrame,
    relations: DataFrame,
    out_root: str,
) -> DataFrame:
    """Crawl the requests, sync the advisories, then replace the gold tables; returns the new fact.

    ``components`` and ``relations`` are typed silver tables, to which the crawl's
    rows are added. Both loads are finished before the first gold table is built.
    """
    spark = requests.sparkSession
    root = out_root.rstrip("/")
    load_id = run_dependency_crawl(requests, responses, f"{root}/crawl_job").load_id
    store.sync(feed)
    bronze = f"{root}/crawl_job/dataset"
    nodes = typed_components(read_bronze_load(spark, bronze, "components", load_id, LANDED_COMPONENTS))
    edges = typed_relations(read_bronze_load(spark, bronze, "dependency_relations", load_id, LANDED_RELATIONS))
    build_gold(
        spark,
        components.unionByName(staged(nodes, "crawled_components")),
        relations.unionByName(staged(edges, "crawled_relations")),
        store.advisories(), store.cwes(), store.packages(), f"{root}/gold",
    )
    return read_current(spark, f"{root}/gold/fact_vulnerability_scan")
