"""Response and manifest jobs checked against plain-Python parsing of the same landed bodies."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from depradar import jobs
from depradar.operators import responses as responses_ops
from tests import plain_bfs as ref
from tests.conftest import data_root

RESPONSES = "response_id bigint, owner string, repo string, fetched_at timestamp, status int, body string"


def _rows(spark, root):
    return [tuple(r) for r in spark.read.parquet(f"{root}/manifest_responses.parquet").select(
        "response_id", "owner", "repo", "fetched_at", "status", "body").collect()]


def _reason(status, body):
    if status != 200:
        return "status"
    try:
        doc = json.loads(body) if body else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "unparsable"
    return "errors" if "errors" in doc else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_validation_latest_and_history(spark, scale):
    root = data_root(scale)
    rows = {r[0]: r for r in _rows(spark, root)}
    got = {r.response_id: (r.accepted, r.reason) for r in jobs.response_validation(spark, root).collect()}
    assert got == {rid: (_reason(r[4], r[5]) is None, _reason(r[4], r[5])) for rid, r in rows.items()}

    best = {}
    for rid, owner, repo, fetched, status, body in rows.values():
        if (owner, repo) not in best or (fetched, rid) > best[(owner, repo)][:2]:
            best[(owner, repo)] = (fetched, rid, status, _reason(status, body) is None)
    latest = {(r.owner, r.repo): (r.fetched_at, r.response_id, r.status, r.accepted)
              for r in jobs.latest_responses(spark, root).collect()}
    assert latest == best

    history = {(r.owner, r.repo): r for r in jobs.fetch_history(spark, root).collect()}
    for key, (fetched, rid, status, _) in best.items():
        mine = [r for r in rows.values() if (r[1], r[2]) == key]
        h = history[key]
        assert h.fetches == len(mine)
        assert h.accepted_fetches == sum(_reason(r[4], r[5]) is None for r in mine)
        assert (h.first_fetched_at, h.last_fetched_at, h.latest_status) == (min(r[3] for r in mine), fetched, status)

    failures = Counter()
    for r in rows.values():
        reason = _reason(r[4], r[5])
        if reason:
            failures[(r[4], reason)] += 1
    assert {(r.status, r.reason): r.responses for r in jobs.crawl_failures(spark, root).collect()} == dict(failures)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flatten_and_counts(spark, scale):
    root = data_root(scale)
    rows = {r[0]: r for r in _rows(spark, root)}
    want = Counter()
    for rid, _, _, _, status, body in rows.values():
        if _reason(status, body) is None:
            for manifest, name, req, owner, repo_name in ref.declarations(json.loads(body)):
                want[(rid, manifest, name, req, owner, repo_name)] += 1
    flat = jobs.flatten_manifests(spark, root).collect()
    assert Counter((r.response_id, r.manifest, r.packageName, r.requirements, r.repo_owner, r.repo_name)
                   for r in flat) == want
    assert len({(r.response_id, r.manifest_index, r.dependency_index) for r in flat}) == len(flat)

    ecosystems = {r.manifest: (r.ecosystem, r.declarations) for r in jobs.manifest_ecosystems(spark, root).collect()}
    per_manifest = Counter(k[1] for k in want.elements())
    assert ecosystems == {m: (ref.ecosystem(m), n) for m, n in per_manifest.items()}

    state = ref.latest_by_repo(rows.values())
    counts = {(r.owner, r.repo): (r.declarations, r.distinct_packages)
              for r in jobs.repo_dependency_counts(spark, root).collect()}
    assert counts == {k: (len(v[2]), len({d[1] for d in v[2]})) for k, v in state.items() if v[0]}


def test_scan_and_limits_on_made_up_bodies(spark):
    import datetime as dt

    many = {"filename": "requirements.txt", "dependencies": {"nodes": [
        {"packageName": f"p{i}", "requirements": "", "repository": None} for i in range(150)]}}
    # Made-up response bodies for the test: valid, truncated, errors with data, not an object.
    bodies = [
        (200, json.dumps({"data": {"repository": {"dependencyGraphManifests": {"nodes": [many, {"filename": None, "dependencies": None}]}}}, "extra": 1})),
        (200, '{"data":{"repository":{"dependencyGraphManifests":{"nodes":[{"filename":"a"'),
        (200, json.dumps({"data": {"repository": None}, "errors": [{"message": "m1"}, {"message": "m2"}]})),
        (200, "[1, 2]"),
        (429, json.dumps({"message": "API rate limit exceeded"})),
        (200, json.dumps({"data": {"repository": None}})),
        (200, None),
    ]
    rows = [(i, "o", f"r{i}", dt.datetime(2026, 1, 1), s, b) for i, (s, b) in enumerate(bodies)]
    responses = spark.createDataFrame(rows, RESPONSES)
    from depradar.operators import manifests, responses as resp

    scan = {r.response_id: r for r in resp.scan_manifest_responses(responses).collect()}
    assert (scan[0].parsed, scan[0].has_data, scan[0].manifests, scan[0].dependencies) == (True, True, 2, 150)
    assert (scan[1].parsed, scan[1].manifests, scan[1].error_messages) == (False, None, None)
    assert scan[2].error_messages == ["m1", "m2"] and scan[2].has_data is False
    assert scan[3].parsed is False
    assert (scan[4].parsed, scan[4].manifests, scan[4].error_messages) == (True, 0, [])
    assert scan[6].parsed is False
    reasons = {r.response_id: r.reason for r in resp.response_validation(responses).collect()}
    assert reasons == {0: None, 1: "unparsable", 2: "errors", 3: "unparsable", 4: "status", 5: None, 6: "unparsable"}
    flat = manifests.flatten_manifests(responses).collect()
    assert len(flat) == 100 and max(r.dependency_index for r in flat) == 99


def test_only_one_valid_json_object_is_accepted(spark):
    # Made-up bodies: valid objects, and texts that merely begin like one.
    good = ['{"a":1}', ' {"data":{"x":[1,"]"]}} ', "{}", '{"a":"}"}']
    bad = ['{"a":1} trailing', '{"a":1}{"errors":[]}', "{'a':1}", '{"a":"x\ty"}', "[1]", "1", "", None, '{"a":1', '{"a":1}]', '{"a":1},{"b":2}', "null", '{"a":1}}']
    bad += ["{}],[{}", "{},", '{"a":01}', '{"a":1,}', '{"a":"\\x"}']
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(good + bad)], "response_id long, status int, body string")
    found = responses_ops.with_validation(rows).orderBy("response_id").collect()
    assert [r.reason for r in found] == [None] * len(good) + ["unparsable"] * len(bad)


@pytest.mark.parametrize("report, parses", [
    ("response_validation", 1), ("quarantine", 1), ("latest_responses", 1), ("fetch_history", 1), ("crawl_failures", 1), ("scan_manifest_responses", 2),
])
def test_each_body_is_parsed_once(spark, report, parses):
    root = data_root("sf0.001")
    found = getattr(responses_ops, report)(spark.read.parquet(f"{root}/manifest_responses.parquet"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == parses


def test_validation_shuffles_no_bodies(spark, capsys):
    root = data_root("sf0.001")
    responses_ops.response_validation(spark.read.parquet(f"{root}/manifest_responses.parquet")).explain("formatted")
    plan = capsys.readouterr().out
    exchange = plan[plan.index(") Exchange\n") :]
    assert "body" not in exchange[: exchange.index("Arguments")]


def test_response_files_keep_every_body_as_received(spark, scratch):
    import json
    from pathlib import Path

    from depradar.operators.responses import read_response_files

    # Made-up bodies: formatted and truncated JSON, HTML, an empty one and none.
    bodies = ['{\n  "b": 1,\t"a": "\u00e9 \U0001f600"}\r\n', '{"data": {', "<html>\n502</html>", "", None]
    for i, body in enumerate(bodies):
        folder = Path(scratch, *["nested"] * i)
        folder.mkdir(exist_ok=True)
        row = {"response_id": i, "owner": "o", "repo": "r", "fetched_at": "2026-01-02T03:04:05.000006Z", "status": 200, "body": body}
        (folder / f"{i}.json").write_text(json.dumps(row, indent=i or None))
    rows = sorted(read_response_files(spark, scratch).collect())
    assert [r.body for r in rows] == [b or None for b in bodies]
    assert {(r.owner, r.repo, r.status, r.fetched_at.microsecond) for r in rows} == {("o", "r", 200, 6)}


def test_one_task_reads_many_small_response_files(spark, scratch):
    from pathlib import Path

    from depradar.operators.responses import read_response_files

    for i in range(60):
        Path(scratch, f"{i}.json").write_text(f'{{"response_id": {i}, "body": "{{}}"}}')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # So small that Spark plans a task for each file.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        rows = read_response_files(spark, scratch)
        assert rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert sorted(r.response_id for r in rows.collect()) == list(range(60))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
