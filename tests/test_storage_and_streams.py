from collections import Counter
import gzip
import json
import os
import time

from pyspark.sql import functions as F

from depradar import jobs, schemas
from depradar.sources import merge_bronze_loads, read_bronze, write_bronze_load
from depradar.sources.storage import append_sorted, read_current, replace_table
from depradar.streaming import start_bronze_ingest
from tests.compare import spark_bag
from tests.conftest import data_root


def _write_jsonl(path, rows, compress=False, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(json.dumps(r) + "\n" for r in rows).encode()
    if compress:
        data = gzip.compress(data)
    with open(path, "wb") as f:
        f.write(data)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def _relation(i, detected="2026-01-02T03:04:05Z", **extra):
    row = {"parent_id": f"p{i}", "child_id": f"c{i}", "version": None if i % 3 == 0 else f"= {i}",
           "depth": 1, "detected_at": detected, "_dlt_load_id": "l1", "_dlt_id": f"r{i}"}
    row.update(extra)
    return row


def test_relations_stream_takes_late_files_once_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    target, ckpt = os.path.join(scratch, "silver"), os.path.join(scratch, "ckpt")
    _write_jsonl(f"{landing}/a.jsonl", [_relation(i) for i in range(5)] + [_relation(0)])
    _write_jsonl(f"{landing}/b.jsonl.gz", [_relation(i, unknown_field="x") for i in range(5, 8)], compress=True)
    q = start_bronze_ingest(spark, landing, "dependency_relations", target, ckpt)
    q.awaitTermination()
    metrics = q.lastProgress["observedMetrics"]["dependency_relations_ingest"]
    assert int(metrics["rows"]) >= 1
    # A late file with a modification time far in the past, plus one unparsable time.
    _write_jsonl(f"{landing}/c.jsonl", [_relation(9, detected="31/03/2026 10:00")], mtime=time.time() - 400 * 86400)
    q = start_bronze_ingest(spark, landing, "dependency_relations", target, ckpt)
    q.awaitTermination()
    late = q.lastProgress["observedMetrics"]["dependency_relations_ingest"]
    assert (int(late["rows"]), int(late["unparsed_times"])) == (1, 1)
    got = spark.read.parquet(target)
    assert got.count() == 10
    assert got.filter(F.col("detected_at").isNull()).count() == 1
    assert got.filter(F.col("parent_id") == "p0").count() == 2
    assert got.columns == [f.name for f in schemas.SILVER_RELATIONS]


def test_stream_ingest_equals_batch_typing(spark):
    root = data_root("sf0.001")
    streamed = jobs.components_stream_ingest(spark, root)
    batch = jobs.typed_components(spark, root)
    assert Counter(streamed.collect()) == Counter(batch.collect())


def test_bronze_load_round_trip_appends(spark, scratch):
    root = data_root("sf0.001")
    spark.conf.set("depradar.bronze.dir", os.path.join(scratch, "dataset"))
    try:
        first = jobs.bronze_relations_jsonl(spark, root)
        second = jobs.bronze_relations_jsonl(spark, root)
    finally:
        spark.conf.unset("depradar.bronze.dir")
    edges = jobs.flat_relations(spark, root).select("parent_id", "child_id", "version", "depth", "detected_at")
    cols = edges.columns
    assert Counter(first.select(*cols).collect()) == Counter(edges.collect())
    assert Counter(second.select(*cols).collect()) == Counter(edges.collect())
    assert first.select("load_id").distinct().count() == 1
    assert first.first().load_id != second.first().load_id
    everything = read_bronze(spark, os.path.join(scratch, "dataset"), "dependency_relations",
                             "parent_id string, child_id string, version string, depth int, detected_at string")
    assert everything.count() == 2 * edges.count()


def test_schema_merge_fills_missing_columns(spark, scratch):
    old = spark.createDataFrame([("a", 1)], "id string, depth int")
    new = spark.createDataFrame([("b", 2, "x")], "id string, depth int, extra string")
    merged = merge_bronze_loads([old, new])
    assert merged.columns == ["id", "depth", "extra"]
    assert sorted(merged.collect()) == [("a", 1, None), ("b", 2, "x")]


def test_sorted_append_keeps_rows_and_earlier_data(spark, scratch):
    root = data_root("sf0.001")
    rels = jobs.typed_relations(spark, root)
    target = os.path.join(scratch, "rels")
    append_sorted(rels, target, ["parent_id", "child_id"], partitions=4)
    append_sorted(rels, target, ["parent_id", "child_id"], partitions=4)
    assert spark.read.parquet(target).count() == 2 * rels.count()
    files = [f for f in os.listdir(target) if f.endswith(".parquet")]
    for name in files:
        keys = [(r.parent_id, r.child_id) for r in spark.read.parquet(os.path.join(target, name)).collect()]
        assert keys == sorted(keys)


def test_replace_table_switches_versions_whole(spark, scratch):
    path = os.path.join(scratch, "gold", "t")
    replace_table(spark.range(3), path)
    assert read_current(spark, path).count() == 3
    # An unfinished version (no commit marker) is never read.
    os.makedirs(os.path.join(path, "v-99999999T999999999999-zzzzzzzz"))
    assert read_current(spark, path).count() == 3
    replace_table(spark.range(5), path)
    assert read_current(spark, path).count() == 5


def test_gold_build_writes_tables_that_match_the_jobs(spark, scratch):
    root = data_root("sf0.001")
    gold_root = os.path.join(scratch, "gold")
    counts = {r.table_name: r.rows for r in jobs.gold_build(spark, root, gold_root=gold_root).collect()}
    assert counts["dim_date"] == 1500
    for name in ("dim_repository", "dim_dependency", "dim_advisory", "fact_vulnerability_scan"):
        written = read_current(spark, os.path.join(gold_root, name))
        expected = getattr(jobs, name)(spark, root)
        assert counts[name] == written.count()
        assert spark_bag(written, expected.columns) == spark_bag(expected)


def test_dim_repository_fails_on_malformed_parent_id(spark):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from depradar.plans import gold

    bad = "55D8796A-C589-53F6-9488-5A96CBCFCD53"
    comps = spark.createDataFrame([(bad, "pkg:github/o/r", "r", "github", "https://github.com/o/r", None)],
                                  schemas.SILVER_COMPONENTS)
    rels = spark.createDataFrame([(bad, "c", None, 1, None)], schemas.SILVER_RELATIONS)
    with pytest.raises((PySparkException, Py4JJavaError)):
        gold.dim_repository(comps, rels).collect()
    good = comps.withColumn("id", F.lower("id"))
    assert gold.dim_repository(good, rels.withColumn("parent_id", F.lower("parent_id"))).count() == 1
