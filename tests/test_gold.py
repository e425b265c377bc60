import datetime as dt
import json

from pyspark.sql import functions as F

from depradar import schemas
from depradar.operators import graph
from depradar.operators.typed import typed_components
from depradar.plans import gold
from tests import plain_bfs as ref

RESPONSES = "response_id bigint, owner string, repo string, fetched_at timestamp, status int, body string"


def test_calendar_defaults(spark):
    cal = gold.dim_date(spark)
    rows = cal.orderBy("full_date").collect()
    assert len(rows) == 1500
    assert rows[0].full_date == dt.date(2024, 1, 1) and rows[0].day_name == "Monday"
    assert rows[-1].full_date == dt.date(2028, 2, 8) and rows[-1].date_id == 20280208
    assert sum(r.is_weekend for r in rows) == 428
    assert rows[0].month_name == "January" and rows[0].quarter == 1


def _silver_from_responses(spark, bodies):
    rows = [(i + 1, "o", repo, dt.datetime(2026, 5, 7, 23, 30), 200, body) for i, (repo, body) in enumerate(bodies)]
    responses = spark.createDataFrame(rows, RESPONSES)
    docs = graph.latest_accepted_documents(responses)
    graph_rows = graph.with_graph_columns(graph.latest_declarations(docs))
    components = graph.components_table(graph.repo_components(docs), graph.package_components(graph_rows))
    relations = graph.relations(graph_rows).drop("response_id", "manifest_index", "dependency_index")
    return components, relations


def _body(manifests):
    """A made-up dependency-graph response body for the test."""
    return json.dumps({"data": {"repository": {"dependencyGraphManifests": {"nodes": [
        {"filename": name, "dependencies": {"nodes": [
            {"packageName": p, "requirements": r, "hasDependencies": False, "repository": None} for p, r in deps]}}
        for name, deps in manifests]}}}})


def test_fact_edge_cases(spark):
    components, relations = _silver_from_responses(spark, [
        ("app", _body([
            ("requirements.txt", [("requests", "= 2.31.0"), ("flask", "")]),
            ("setup.py", [("requests", "= 2.31.0")]),
        ])),
        ("empty", json.dumps({"data": {"repository": None}})),
        ("nomanifests", _body([])),
    ])
    adv_rows = [("r1", "l", "GHSA-1", None, "High", "s", 9.8, dt.datetime(2026, 3, 1)),
                ("r2", "l", "GHSA-2", None, None, "s", None, dt.datetime(2026, 3, 1))]
    advisories = spark.createDataFrame(adv_rows, schemas.ADVISORIES)
    packages = spark.createDataFrame([
        ("r1", 0, "p1", "requests", "pip", "< 2.0", "2.0.0"),   # patched long ago: still flagged
        ("r2", 0, "p2", "flask", "pip", "< 9", None),
    ], schemas.ADVISORY_PACKAGES)
    cwes = spark.createDataFrame([], schemas.ADVISORY_CWES)
    dim_adv = gold.dim_advisory(advisories, cwes)
    assert {r.internal_id: r.cwe_list for r in dim_adv.collect()} == {"r1": [], "r2": []}
    dim_dep = gold.dim_dependency(components, relations)
    fact = gold.fact_vulnerability_scan(relations, dim_dep, packages, dim_adv).collect()
    one_pass = gold.fact_from_silver(relations, components, packages, dim_adv).collect()
    assert sorted(map(tuple, fact)) == sorted(map(tuple, one_pass))
    requests_rows = [r for r in fact if r.advisory_id == "GHSA-1"]
    assert len(requests_rows) == 2 and len({r.scan_id for r in requests_rows}) == 1
    assert all(r.has_patch == 1 and r.severity_label == "high" for r in requests_rows)
    flask = [r for r in fact if r.advisory_id == "GHSA-2"]
    assert len(flask) == 1 and flask[0].has_patch == 0 and flask[0].severity_label == "low"
    assert flask[0].dependency_key == dim_dep.filter(F.col("name") == "flask").first().unique_id
    assert all(r.date_id == 20260507 for r in fact)
    # Repositories without edges have nodes but are not in the repository dimension.
    repo_nodes = {r.name for r in components.filter(F.col("ecosystem") == "github").collect()}
    assert repo_nodes == {"app", "empty", "nomanifests"}
    assert [r.repo_name for r in gold.dim_repository(components, relations).collect()] == ["app"]
    assert relations.filter(F.col("version").isNull()).count() == 1


def test_repository_that_is_also_a_package_stays_in_dimension(spark):
    # A repository node also listed as a package id is kept: nothing excludes it.
    rid = ref.node_id("pkg:github/o/r")
    components = typed_components(spark.createDataFrame(
        [(rid, "pkg:github/o/r", "r", "github", "https://github.com/o/r", "2026-01-01T00:00:00Z", "l", "a")],
        schemas.BRONZE_COMPONENTS))
    relations = spark.createDataFrame([(rid, rid, None, 1, None)], schemas.SILVER_RELATIONS)
    assert gold.dim_repository(components, relations).count() == 1


def _as_folders(spark, scratch, names, root):
    """The tables stored as folders of three part files, the others as they are."""
    for name in names:
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_fact_follows_a_replaced_table_within_one_session(spark, scratch):
    from depradar import jobs
    from tests.conftest import data_root

    root = data_root("sf0.001")
    names = ["component_sightings", "relation_sightings", "advisories", "advisory_cwes", "advisory_packages"]
    _as_folders(spark, scratch, names, root)
    held = len(spark.sparkContext._jsc.getPersistentRDDs())
    before = jobs.fact_vulnerability_scan(spark, scratch).count()
    assert before == jobs.fact_vulnerability_scan(spark, root).count() > 0
    packages = spark.read.parquet(f"{root}/advisory_packages.parquet")
    packages.limit(0).write.mode("overwrite").parquet(f"{scratch}/advisory_packages.parquet")
    spark.catalog.refreshByPath(f"{scratch}/advisory_packages.parquet")
    assert jobs.fact_vulnerability_scan(spark, scratch).count() == 0
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == held


def test_streams_read_tables_stored_as_folders(spark, scratch):
    from collections import Counter

    from depradar import jobs
    from tests.conftest import data_root

    root = data_root("sf0.001")
    names = ["component_sightings", "relation_sightings", "advisory_feed", "advisories", "advisory_cwes", "advisory_packages"]
    _as_folders(spark, scratch, names, root)
    for job in (jobs.components_stream_ingest, jobs.relations_stream_ingest, jobs.advisory_feed_stream, jobs.gold_build):
        want = Counter(map(str, job(spark, root).collect()))
        assert want and Counter(map(str, job(spark, scratch).collect())) == want, job.__name__
