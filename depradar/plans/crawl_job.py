"""The dependency-crawl job: crawl every request, land what it emits, and report it.

Outputs under ``out_root``, each a table to which every job appends one load:

* ``quarantine``: rejected responses with their reason (Parquet).
* ``dataset/components`` and ``dataset/dependency_relations``: the emitted node
  and edge rows as bronze JSON lines, stamped with the load id and a row id.
* ``audit``: rows written per load and table (Parquet).
* ``crawl/``: the crawl's per-level state, so a stopped crawl can resume.

A stopped job is run again with the same load id: levels and outputs that were
finished are kept, and the others are written anew. Rows that a stopped write had left are never read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depradar.operators import crawl as crawl_ops
from depradar.operators.responses import quarantine
from depradar.session import new_run_id
from depradar.sources import write_bronze_load
from depradar.sources.bronze import bronze_load
from depradar.sources.loads import append_load, read_loads


@dataclass
class CrawlRun:
    load_id: str
    edges: DataFrame
    components: DataFrame
    audit: DataFrame


def run_dependency_crawl(requests: DataFrame, responses: DataFrame, out_root: str,
                         load_id: str | None = None) -> CrawlRun:
    spark = requests.sparkSession
    root = out_root.rstrip("/")
    load_id = load_id or new_run_id("load")
    append_load(quarantine(responses).withColumn("load_id", F.lit(load_id)), f"{root}/quarantine", load_id)
    c = crawl_ops.crawl(requests, responses, state_dir=f"{root}/crawl/{load_id}")
    edges = crawl_ops.dependency_edges(c)
    components = crawl_ops.crawl_components(c)
    counts = {}
    for table, df in (("components", components), ("dependency_relations", edges)):
        load = bronze_load(spark, f"{root}/dataset", table, load_id)
        if load is None:
            stamped = df.drop("request_id").withColumns({"_dlt_load_id": F.lit(load_id), "_dlt_id": F.expr("uuid()")})
            load = write_bronze_load(stamped, f"{root}/dataset", table, load_id)
        counts[table] = load.parts[""].rows
    audit = spark.createDataFrame([(load_id, table, n) for table, n in counts.items()], "load_id string, table_name string, rows bigint")
    append_load(audit, f"{root}/audit", load_id)
    return CrawlRun(load_id=load_id, edges=edges, components=components, audit=read_loads(spark, f"{root}/audit").filter(F.col("load_id") == load_id))
