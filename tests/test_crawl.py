import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from depradar import jobs
from depradar.operators import crawl as crawl_ops
from depradar.sources import read_bronze
from depradar.sources.loads import read_loads
from tests import plain_bfs as ref
from tests.compare import normalize
from tests.conftest import data_root

RESPONSES = "response_id bigint, owner string, repo string, fetched_at timestamp, status int, body string"
REQUESTS = "request_id bigint, owner string, repo string, max_depth int, requested_at timestamp"


def _body(deps_by_manifest):
    """A made-up dependency-graph response body for the test."""
    manifests = [
        {"filename": name, "dependencies": {"nodes": [
            {"packageName": pkg, "requirements": req, "hasDependencies": False,
             "repository": None if src is None else {"name": src[1], "owner": {"login": src[0]}}}
            for pkg, req, src in deps
        ]}}
        for name, deps in deps_by_manifest
    ]
    return json.dumps({"data": {"repository": {"dependencyGraphManifests": {"nodes": manifests}}}})


def _responses(spark, repos):
    import datetime as dt

    rows = []
    for i, (owner, repo, status, body) in enumerate(repos):
        rows.append((i + 1, owner, repo, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=i), status, body))
    return spark.createDataFrame(rows, RESPONSES)


def _requests(spark, seeds):
    import datetime as dt

    return spark.createDataFrame(
        [(i + 1, o, r, d, dt.datetime(2026, 2, 1)) for i, (o, r, d) in enumerate(seeds)], REQUESTS
    )


def _visits(spark, requests, responses, scratch, unlimited=False):
    c = crawl_ops.crawl(requests, responses, state_dir=scratch, unlimited=unlimited)
    rows = crawl_ops.crawl_visits(c).collect()
    return c, {(r.request_id, r.owner, r.repo): (r.depth, r.outcome, r.declarations) for r in rows}


def test_cycle_expands_each_repository_once(spark, scratch):
    responses = _responses(spark, [
        ("o", "A", 200, _body([("requirements.txt", [("b", "", ("o", "B")), ("a", "= 1", ("o", "A"))])])),
        ("o", "B", 200, _body([("requirements.txt", [("a", ">= 2", ("o", "A"))])])),
    ])
    c, visits = _visits(spark, _requests(spark, [("o", "A", 5)]), responses, scratch)
    assert visits == {(1, "o", "A"): (1, "ok", 2), (1, "o", "B"): (2, "ok", 1)}
    edges = crawl_ops.dependency_edges(c).collect()
    assert len(edges) == 3
    assert sorted(e.depth for e in edges) == [1, 1, 2]
    assert {e.version for e in edges} == {None, "= 1", ">= 2"}


def test_depth_limit_emits_edges_but_does_not_expand(spark, scratch):
    responses = _responses(spark, [
        ("o", "A", 200, _body([("setup.py", [("b", "", ("o", "B")), ("c", "", ("o", "C"))])])),
        ("o", "B", 200, _body([("setup.py", [("c", "", ("o", "C"))])])),
        ("o", "C", 200, _body([("setup.py", [("d", "", ("o", "D"))])])),
        ("o", "D", 200, _body([("setup.py", [("e", "", ("o", "E"))])])),
    ])
    c, visits = _visits(spark, _requests(spark, [("o", "A", 2)]), responses, scratch)
    assert {k[1:]: v[0] for k, v in visits.items()} == {("o", "A"): 1, ("o", "B"): 2, ("o", "C"): 2}
    children = {e.child_id for e in crawl_ops.dependency_edges(c).collect()}
    assert ref.node_id("pkg:pypi/d") in children
    assert ref.node_id("pkg:pypi/e") not in children


@pytest.mark.parametrize("max_depth", [0, 1])
def test_depth_zero_and_one_expand_only_the_seed(spark, scratch, max_depth):
    responses = _responses(spark, [
        ("o", "A", 200, _body([("setup.py", [("b", "", ("o", "B"))])])),
        ("o", "B", 200, _body([("setup.py", [("c", "", ("o", "C"))])])),
    ])
    _, visits = _visits(spark, _requests(spark, [("o", "A", max_depth)]), responses, scratch)
    assert list(visits) == [(1, "o", "A")]


def test_failed_and_missing_repositories_are_visited_without_rows(spark, scratch):
    responses = _responses(spark, [
        ("o", "A", 200, _body([("setup.py", [("b", "", ("o", "B")), ("c", "", ("o", "C")), ("x", "", ("", "C"))])])),
        ("o", "B", 502, "<html>bad gateway</html>"),
        ("o", "B", 200, json.dumps({"data": None, "errors": [{"message": "boom"}]})),
    ])
    c, visits = _visits(spark, _requests(spark, [("o", "A", None)]), responses, scratch)
    assert visits[(1, "o", "B")][1] == "failed"
    assert visits[(1, "o", "C")][1] == "missing"
    assert len(visits) == 3
    comps = crawl_ops.crawl_components(c).collect()
    assert sum(1 for r in comps if r.ecosystem == "github") == 1
    assert len(comps) == 4


def test_duplicate_requests_are_crawled_separately(spark, scratch):
    responses = _responses(spark, [("o", "A", 200, _body([("setup.py", [("b", "", None)])]))])
    c = crawl_ops.crawl(_requests(spark, [("o", "A", 2), ("o", "A", 2), ("o", "A", None)]), responses, state_dir=scratch)
    edges = crawl_ops.dependency_edges(c).groupBy("request_id").count().collect()
    assert sorted((r.request_id, r["count"]) for r in edges) == [(1, 1), (2, 1), (3, 1)]


def test_resume_reuses_finished_levels(spark, scratch):
    responses = _responses(spark, [
        ("o", "A", 200, _body([("setup.py", [("b", "", ("o", "B"))])])),
        ("o", "B", 200, _body([("setup.py", [("a", "", ("o", "A"))])])),
    ])
    requests = _requests(spark, [("o", "A", 3)])
    first = crawl_ops.crawl_visits(crawl_ops.crawl(requests, responses, state_dir=scratch)).collect()
    written = sorted(str(p) for p in Path(scratch).rglob("attempt-*"))
    again = crawl_ops.crawl_visits(crawl_ops.crawl(requests, responses, state_dir=scratch)).collect()
    assert sorted(first) == sorted(again)
    assert len(written) > 3
    assert sorted(str(p) for p in Path(scratch).rglob("attempt-*")) == written


@pytest.mark.parametrize("stop_at", ["components", "dependency_relations", "audit"])
def test_stopped_crawl_job_restarts_under_its_load_id(spark, scratch, monkeypatch, stop_at):
    from depradar.plans import crawl_job
    from depradar.sources import fs

    responses = _responses(spark, [
        ("o", "A", 200, _body([("setup.py", [("b", "", ("o", "B"))])])),
        ("o", "B", 200, _body([("setup.py", [("a", "", None)])])),
        ("o", "C", 500, None),
    ])
    requests = _requests(spark, [("o", "A", 3)])
    write = crawl_job.write_bronze_load

    def stopping(df, root, table, load_id):
        if table == stop_at:
            raise RuntimeError("stopped")
        return write(df, root, table, load_id)

    monkeypatch.setattr(crawl_job, "write_bronze_load", stopping)
    if stop_at != "audit":
        with pytest.raises(RuntimeError, match="stopped"):
            crawl_job.run_dependency_crawl(requests, responses, scratch, load_id="one")
        levels = {p: fs.list_dirs(spark, f"{scratch}/crawl/one/{p}") for p in fs.list_dirs(spark, f"{scratch}/crawl/one")}
    monkeypatch.setattr(crawl_job, "write_bronze_load", write)
    run = crawl_job.run_dependency_crawl(requests, responses, scratch, load_id="one")
    again = crawl_job.run_dependency_crawl(requests, responses, scratch, load_id="one")
    if stop_at != "audit":
        assert all(fs.list_dirs(spark, f"{scratch}/crawl/one/{p}") == seen for p, seen in levels.items())
    rows = {r.table_name: r["rows"] for r in again.audit.collect()}
    assert rows == {r.table_name: r["rows"] for r in run.audit.collect()} == {"components": 4, "dependency_relations": 2}
    assert read_bronze(spark, f"{scratch}/dataset", "dependency_relations", "parent_id string").count() == 2
    assert [r.repo for r in read_loads(spark, f"{scratch}/quarantine").collect()] == ["C"]


def test_crawl_job_repeats_no_row_after_a_write_that_stopped_while_files_were_moved(spark, scratch):
    from depradar.plans import crawl_job

    responses = _responses(spark, [("o", "A", 200, _body([("setup.py", [(f"p{i}", "", None) for i in range(50)])])), ("o", "C", 500, None)])
    requests = _requests(spark, [("o", "A", 3)])
    crawl_job.run_dependency_crawl(requests, responses, scratch, load_id="one")
    # As after a stop: files lie in place, but the loads were never finished.
    for table in ("quarantine", "audit", "dataset/components", "dataset/dependency_relations"):
        for name in (Path(scratch) / table / "_loads").iterdir():
            name.unlink()
        for attempt in (Path(scratch) / table).glob("attempt-*"):
            (attempt / "_SUCCESS").unlink()
    crawl_job.run_dependency_crawl(requests, responses, scratch, load_id="one")
    assert read_bronze(spark, f"{scratch}/dataset", "dependency_relations", "parent_id string").count() == 50
    assert read_bronze(spark, f"{scratch}/dataset", "components", "id string").count() == 51
    assert read_loads(spark, f"{scratch}/quarantine").count() == 1 and read_loads(spark, f"{scratch}/audit").count() == 2


def _expected(root, spark, unlimited=False):
    responses = spark.read.parquet(f"{root}/manifest_responses.parquet").select(
        "response_id", "owner", "repo", "fetched_at", "status", "body").collect()
    requests = spark.read.parquet(f"{root}/crawl_requests.parquet").collect()
    state = ref.latest_by_repo([tuple(r) for r in responses])
    visits, edges = {}, Counter()
    for req in requests:
        v, e = ref.crawl((req.owner, req.repo), req.max_depth, state, unlimited)
        for key, depth in v.items():
            ok = state.get(key)
            outcome = "missing" if ok is None else ("ok" if ok[0] else "failed")
            visits[(req.request_id, *key)] = (depth, outcome, len(ok[2]) if ok and ok[0] else 0)
        for edge, n in e.items():
            edges[(req.request_id, *edge)] += n
    return visits, edges


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_crawl_matches_plain_bfs(spark, scale):
    root = data_root(scale)
    want_visits, want_edges = _expected(root, spark)
    got_visits = {(r.request_id, r.owner, r.repo): (r.depth, r.outcome, r.declarations)
                  for r in jobs.crawl_visits(spark, root).collect()}
    assert got_visits == want_visits
    got_edges = Counter(tuple(normalize(v) for v in r) for r in jobs.dependency_crawl(spark, root).collect())
    want = Counter({tuple(normalize(v) for v in k): n for k, n in want_edges.items()})
    assert got_edges == want


def test_full_closure_matches_plain_bfs(spark):
    root = data_root("sf0.001")
    want_visits, want_edges = _expected(root, spark, unlimited=True)
    got = {r.request_id: (r.repositories, r.max_depth_reached, r.edges)
           for r in jobs.crawl_full_closure(spark, root).collect()}
    for request_id, (repos, deepest, edges) in got.items():
        mine = {k: v for k, v in want_visits.items() if k[0] == request_id}
        assert repos == len(mine)
        assert deepest == max(v[0] for v in mine.values())
        assert edges == sum(n for k, n in want_edges.items() if k[0] == request_id)


def test_depth_counts_and_summary_agree_with_visits(spark):
    root = data_root("sf0.001")
    visits = jobs.crawl_visits(spark, root)
    counts = jobs.crawl_depth_counts(spark, root)
    by_visits = visits.groupBy("request_id", "depth").agg(F.count(F.lit(1)).alias("repositories"))
    assert Counter(counts.collect()) == Counter(by_visits.select("request_id", "depth", "repositories").collect())
    summary = {r.request_id: r for r in jobs.crawl_request_summary(spark, root).collect()}
    edges = jobs.dependency_crawl(spark, root)
    for r in edges.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("child_id").alias("p")).collect():
        assert summary[r.request_id].edges == r.n
        assert summary[r.request_id].packages == r.p


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_and_summary_match_plain_bfs(spark, scale):
    root = data_root(scale)
    responses = spark.read.parquet(f"{root}/manifest_responses.parquet").select(
        "response_id", "owner", "repo", "fetched_at", "status", "body").collect()
    requests = spark.read.parquet(f"{root}/crawl_requests.parquet").collect()
    state = ref.latest_by_repo([tuple(r) for r in responses])
    want_components = Counter()
    want_summary = {}
    for req in requests:
        visits, edges = ref.crawl((req.owner, req.repo), req.max_depth, state)
        ok = [k for k in visits if k in state and state[k][0]]
        for owner, repo in ok:
            _, fetched, decls = state[(owner, repo)]
            purl = f"pkg:github/{owner}/{repo}"
            want_components[(req.request_id, ref.node_id(purl), purl, repo, "github",
                             f"https://github.com/{owner}/{repo}", fetched)] += 1
            for manifest, name, _, src_owner, src_name in decls:
                eco = ref.ecosystem(manifest)
                purl = f"pkg:{eco}/{name}"
                url = f"https://github.com/{src_owner}/{src_name}" if src_owner and src_name else None
                want_components[(req.request_id, ref.node_id(purl), purl, name, eco, url, fetched)] += 1
        seed = (req.owner, req.repo)
        outcome = "missing" if seed not in state else ("ok" if state[seed][0] else "failed")
        want_summary[req.request_id] = (
            2 if req.max_depth is None else req.max_depth, outcome, len(visits), len(ok),
            sum(edges.values()), len({e[1] for e in edges}),
        )
    got = Counter(tuple(normalize(v) for v in r) for r in jobs.crawl_components(spark, root).collect())
    assert got == Counter({tuple(normalize(v) for v in k): n for k, n in want_components.items()})
    summary = {r.request_id: (r.effective_depth, r.seed_outcome, r.repositories, r.expanded_ok, r.edges, r.packages)
               for r in jobs.crawl_request_summary(spark, root).collect()}
    assert summary == want_summary


def test_a_level_shuffles_only_its_candidates(spark, scratch, monkeypatch):
    plans = []
    step = crawl_ops.next_level

    def watched(*args):
        found = step(*args)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(crawl_ops, "next_level", watched)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        responses = _responses(spark, [("o", "A", 200, _body([("setup.py", [("b", "", ("o", "B"))])]))])
        crawl_ops.crawl(_requests(spark, [("o", "A", 3)]), responses, state_dir=scratch)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for plan in plans:
        # Combined candidates go to their buckets; links and reached rows are read where they lie.
        assert plan.count("Exchange") == 2 and plan.count("Bucketed: true") == 3
        assert plan.index("Exchange") < plan.index("SortMergeJoin") and "Exchange" not in plan[plan.index("SortMergeJoin") :]


def test_more_crawls_than_fit_one_word(spark, scratch):
    # A chain of made-up repositories, each requested at two depth limits.
    n = 150
    responses = _responses(spark, [("o", f"r{i}", 200, _body([("setup.py", [("p", "", ("o", f"r{i + 1}"))])])) for i in range(n)])
    requests = _requests(spark, [("o", f"r{i}", limit) for i in range(n) for limit in (2, 4)])
    found = crawl_ops.crawl(requests, responses, state_dir=scratch)
    visits = Counter((r.request_id, r.depth) for r in crawl_ops.crawl_visits(found).collect())
    want = {(2 * i + j + 1, d): 1 for i in range(n) for j, limit in enumerate((2, 4)) for d in range(1, limit + 1) if i + d - 1 <= n}
    assert visits == want
