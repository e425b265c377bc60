import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from depradar import jobs
from depradar.plans import reports
from tests import plain_bfs as ref
from tests.compare import duckdb_connection, normalize
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_dependents_within_bound(spark, scale):
    root = data_root(scale)
    exact = dict(duckdb_connection(root).sql(
        "SELECT child_id, count(DISTINCT parent_id) FROM relation_sightings GROUP BY child_id").fetchall())
    got = {r.child_id: r.estimated_dependents for r in jobs.approx_dependents_per_package(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_repos_per_advisory_within_bound(spark):
    root = data_root("sf0.01")
    fact = jobs.fact_vulnerability_scan(spark, root)
    exact = {r.advisory_id: r.n for r in fact.groupBy("advisory_id").agg(F.count_distinct("repo_id").alias("n")).collect()}
    got = {r.advisory_id: r.estimated_repositories for r in jobs.approx_repos_per_advisory(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_declaration_quantiles_rank_bound(spark):
    root = data_root("sf0.01")
    values = sorted(r.declarations for r in jobs.repo_dependency_counts(spark, root).collect())
    n = len(values)
    row = jobs.declaration_count_quantiles(spark, root).first()
    assert row.repositories == n
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_flat_graph_is_every_repository_as_a_seed(spark):
    root = data_root("sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/manifest_responses.parquet").select(
        "response_id", "owner", "repo", "fetched_at", "status", "body").collect()]
    state = ref.latest_by_repo(rows)
    want_edges = Counter()
    want_repos = set()
    for key, (ok, fetched, decls) in state.items():
        if not ok:
            continue
        want_repos.add((ref.node_id(f"pkg:github/{key[0]}/{key[1]}"), key[1], f"https://github.com/{key[0]}/{key[1]}"))
        parent = ref.node_id(f"pkg:github/{key[0]}/{key[1]}")
        for manifest, name, req, _, _ in decls:
            want_edges[(parent, ref.node_id(f"pkg:{ref.ecosystem(manifest)}/{name}"), req or None, 1, fetched)] += 1
    repos = {(r.id, r.name, r.github_url) for r in jobs.flat_repo_components(spark, root).collect()}
    assert repos == want_repos
    edges = Counter(tuple(normalize(v) for v in (r.parent_id, r.child_id, r.version, r.depth, r.detected_at))
                    for r in jobs.flat_relations(spark, root).collect())
    assert edges == Counter({tuple(normalize(v) for v in k): n for k, n in want_edges.items()})
    packages = jobs.flat_package_components(spark, root)
    assert packages.count() == sum(want_edges.values())
    assert Counter(r.id for r in packages.select("id").collect()) == Counter(child for (_, child, *_), n in want_edges.items() for _ in range(n))


def test_package_dependents_matches_sql(spark):
    root = data_root("sf0.01")
    con = duckdb_connection(root)
    name, eco = con.sql(
        "SELECT name, ecosystem FROM component_sightings WHERE ecosystem <> 'github' "
        "GROUP BY name, ecosystem ORDER BY count(*) DESC, name LIMIT 1").fetchall()[0]
    want = Counter(tuple(normalize(v) for v in r) for r in con.sql(f"""
        WITH ids AS (SELECT DISTINCT id FROM component_sightings WHERE name = $${name}$$ AND ecosystem = '{eco}'),
        r AS (SELECT parent_id, version, CASE WHEN regexp_full_match(detected_at,
                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
                 THEN try_cast(detected_at AS TIMESTAMPTZ) END AS ts
              FROM relation_sightings WHERE child_id IN (SELECT id FROM ids)),
        names AS (SELECT id, max(name) AS repo_name FROM component_sightings WHERE ecosystem = 'github' GROUP BY id)
        SELECT r.parent_id, r.version, names.repo_name, count(*), max(r.ts)
        FROM r LEFT JOIN names ON names.id = r.parent_id GROUP BY r.parent_id, r.version, names.repo_name
    """).fetchall())
    got = Counter(tuple(normalize(v) for v in r) for r in jobs.package_dependents(spark, root, name, eco).collect())
    assert got == want and sum(want.values()) > 0


def test_sync_child_rows_follow_chosen_copy(spark):
    root = data_root("sf0.01")
    roots = {r._dlt_id: (r.ghsa_id, r.updated_at) for r in jobs.advisory_sync(spark, root).collect()}
    cwes = jobs.advisory_sync_cwes(spark, root).collect()
    pkgs = jobs.advisory_sync_packages(spark, root).collect()
    assert all(roots[r._dlt_parent_id] == (r.ghsa_id, r.updated_at) for r in cwes + pkgs)
    feed = {(r.ghsa_id, r.updated_at): (r.cwe_count, r.package_count)
            for r in jobs.feed_advisories(spark, root).collect()}
    per = Counter((r.ghsa_id, r.updated_at) for r in cwes)
    assert all(feed[k][0] == per.get(k, 0) for k in roots.values())


def test_lookalike_packages_finds_every_kind_of_slip(spark):
    # Made-up package names: each suspect is one slip away from "requests", or just misses it.
    suspects = {"request": True, "requestss": True, "reqvests": True, "reuqests": True, "Requets": True, "rqeuesst": False, "REQUESTS": False, "requ": False}
    stamp = "2026-01-01T00:00:00Z"
    names = ["requests", *suspects]
    components = spark.createDataFrame(
        [(f"id-{n}", f"pkg:pypi/{n}", n, "pypi", None, stamp, "1", f"row-{n}") for n in names]
        + [("id-other", "pkg:npm/request", "request", "npm", None, stamp, "1", "row-other")],
        "id string, purl string, name string, ecosystem string, github_url string, last_update string, _dlt_load_id string, _dlt_id string",
    )
    edges = [(f"repo-{i}", "id-requests") for i in range(3)] + [("repo-0", f"id-{n}") for n in suspects] + [("repo-0", "id-other")]
    found = reports.lookalike_packages(components, spark.createDataFrame(edges, "parent_id string, child_id string")).collect()
    assert {(r.suspect_name, r.target_name) for r in found} == {(n, "requests") for n, alike in suspects.items() if alike}
    assert len(found) == sum(suspects.values())
