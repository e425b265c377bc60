"""Lists of loads: unfinished attempts, racing writers, compaction and columns that change. Rows are made up."""

import threading
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depradar.plans.advisory_store import AdvisoryStore
from depradar.sources import compact_bronze_loads, fs, read_bronze, read_bronze_evolving, read_bronze_load, write_bronze_load, write_bronze_loads
from depradar.sources import loads as loads_module
from depradar.sources.loads import Load, LoadList, Part, append_load, merged_schema, newest_of_like_size, read_loads

NO_COLUMNS = StructType([])


def _load(name, rows=1):
    return Load((name,), {"": Part(name, NO_COLUMNS, rows)})


def test_racing_writers_lose_no_load(spark, scratch):
    def add(i):
        LoadList(spark, scratch).add(_load(f"load-{i}"))

    threads = [threading.Thread(target=add, args=(i,)) for i in range(12)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert sorted(load.ids[0] for load in LoadList(spark, scratch).loads()) == sorted(f"load-{i}" for i in range(12))


def test_list_files_cut_off_while_they_were_written_are_passed_over(spark, scratch):
    loads = LoadList(spark, scratch)
    loads.add(_load("a"))
    for kind in ("load", "summary"):
        fs.create_text(spark, f"{scratch}/_loads/{kind}-9.json", '{"loads": [{"ids"')
    assert [load.ids for load in loads.loads()] == [("a",)]
    loads.add(_load("b"))
    assert [load.ids for load in loads.loads()] == [("a",), ("b",)]


def test_readers_open_few_files_after_many_loads(spark, scratch, monkeypatch):
    monkeypatch.setattr(loads_module, "SUMMARISE_AFTER", 5)
    loads = LoadList(spark, scratch)
    opened = []
    for i in range(40):
        loads.add(_load(f"{i:02d}"))
    read = fs.read_text
    monkeypatch.setattr(fs, "read_text", lambda *a: opened.append(a) or read(*a))
    assert [load.ids[0] for load in loads.loads()] == [f"{i:02d}" for i in range(40)]
    assert len(opened) <= 6


def test_the_first_of_two_attempts_at_a_load_counts(spark, scratch):
    first = append_load(spark.range(3), scratch, "one")
    assert append_load(spark.range(5), scratch, "one") == first
    assert LoadList(spark, scratch).add(_load("one")) == first
    assert read_loads(spark, scratch).count() == 3
    with pytest.raises(FileNotFoundError):
        read_loads(spark, f"{scratch}/nothing")


def test_bronze_write_after_a_stopped_one_gives_each_row_once(spark, scratch):
    rows = spark.range(40).select(F.col("id").cast("string").alias("_dlt_id"))
    write_bronze_load(rows, scratch, "t", "a")
    # A stop while finished files were moved into place leaves some of them, without a marker.
    rows.limit(17).withColumn("load_id", F.lit("b")).write.option("compression", "gzip").json(f"{scratch}/t/attempt-stopped")
    assert read_bronze(spark, scratch, "t", "_dlt_id string").count() == 40
    with pytest.raises(FileNotFoundError):
        read_bronze_load(spark, scratch, "t", "b", "_dlt_id string")
    write_bronze_load(rows, scratch, "t", "b")
    assert read_bronze(spark, scratch, "t", "_dlt_id string").groupBy("load_id").count().collect().__len__() == 2
    assert read_bronze_load(spark, scratch, "t", "b", "_dlt_id string").count() == 40
    with pytest.raises(FileExistsError):
        write_bronze_load(rows, scratch, "t", "b")


def test_columns_come_from_the_list_and_not_from_the_data(spark, scratch, monkeypatch):
    write_bronze_load(spark.sql("select 'a' id, 1 depth, timestamp'2026-01-02 03:04:05.123456' seen"), scratch, "t", "1")
    write_bronze_load(spark.sql("select 'b' id, 2L depth, array(struct('x' as name)) topics"), scratch, "t", "2")
    write_bronze_load(spark.sql("select 'c' id, 2.5D depth, cast(null as string) topics where false"), scratch, "t", "3")
    merged = read_bronze_evolving(spark, scratch, "t")
    assert merged.dtypes == [("id", "string"), ("depth", "double"), ("seen", "timestamp"), ("topics", "string"), ("load_id", "string")]
    rows = {r.id: r for r in merged.collect()}
    assert rows["a"].seen.microsecond == 123456 and rows["a"].topics is None
    assert rows["b"].topics == '[{"name":"x"}]' and rows["b"].load_id == "2" and len(rows) == 2


def test_merged_schema_goes_into_nested_columns():
    schemas = [StructType.fromDDL(ddl) for ddl in ("a struct<x:int>, b array<int>", "b array<bigint>, a struct<y:string>, c boolean")]
    assert merged_schema(schemas) == StructType.fromDDL("a struct<x:int,y:string>, b array<bigint>, c boolean")


def test_compaction_keeps_every_sighting_once(spark, scratch):
    schema = "_dlt_id string, version string, detected_at string"
    landed = [[("1", "", "None"), ("2", None, "t")], [("2", None, "t"), ("3", "v", "t"), (None, "v", "t"), (None, "v", "t")], []]
    for i, rows in enumerate(landed):
        write_bronze_load(spark.createDataFrame(rows, schema), scratch, "t", f"l{i}")
    want = sorted([("1", "", "None"), ("2", None, "t"), ("3", "v", "t"), (None, "v", "t"), (None, "v", "t")], key=str)

    def rows(df):
        return sorted(map(tuple, df.select("_dlt_id", "version", "detected_at").collect()), key=str)

    before = read_bronze(spark, scratch, "t", schema)
    assert rows(compact_bronze_loads(spark, scratch, "t")) == want
    assert before.count() == 6, "a reader that started earlier still finds its files"
    lists = fs.list_files(spark, f"{scratch}/t/_loads")
    assert rows(compact_bronze_loads(spark, scratch, "t")) == want and fs.list_files(spark, f"{scratch}/t/_loads") == lists
    write_bronze_load(spark.createDataFrame([("4", "v", "t")], schema), scratch, "t", "late")
    assert rows(read_bronze(spark, scratch, "t", schema)) == sorted([*want, ("4", "v", "t")], key=str)
    assert read_bronze_load(spark, scratch, "t", "l0", schema).filter("_dlt_id = '1'").count() == 1
    with pytest.raises(FileExistsError):
        write_bronze_load(spark.createDataFrame([], schema), scratch, "t", "l1")


def test_many_loads_are_written_in_one_job(spark, scratch):
    rows = spark.createDataFrame([(f"{i}", f"1767.{i % 3}:x/%", i) for i in range(30)], "_dlt_id string, crawl string, depth int")
    write_bronze_loads(rows.filter("depth < 2"), scratch, "t", "crawl")
    write_bronze_loads(rows, scratch, "t", "crawl")
    found = read_bronze_evolving(spark, scratch, "t")
    assert {r.load_id: r["count"] for r in found.groupBy("load_id").count().collect()} == {"1767.0:x/%": 1, "1767.1:x/%": 1, "1767.2:x/%": 10}
    assert found.filter("crawl <> load_id").count() == 0
    assert read_bronze_load(spark, scratch, "t", "1767.2:x/%", "depth int").count() == 10


def test_compaction_keeps_loads_that_were_added_meanwhile(spark, scratch):
    loads = LoadList(spark, scratch)
    old = [loads.add(_load(name)) for name in "ab"]
    loads.add(_load("c"))
    loads.replace(old, _load("ab"))
    loads.replace(old, _load("again"))
    assert [load.ids[0] for load in loads.loads()] == ["ab", "c"]


def test_large_loads_are_not_rewritten_for_small_ones():
    loads = [_load("big", 1000), _load("mid", 30), *(_load(str(i), 5) for i in range(10))]
    assert newest_of_like_size(loads) == loads[1:]
    assert newest_of_like_size(loads[:2]) == loads[1:2]


def test_store_reads_few_folders_after_many_syncs(spark, scratch, monkeypatch):
    import datetime as dt

    from depradar import schemas
    from depradar.plans import advisory_store

    monkeypatch.setattr(advisory_store, "COMPACT_AFTER", 3)
    store = AdvisoryStore(spark, scratch)
    start = dt.datetime(2026, 5, 1)
    for i in range(9):
        record = (f"GHSA-{i}", None, "low", "s", start + dt.timedelta(days=i), None, [("CWE-1", "n")], [], 1, start)
        names = [f.name for f in schemas.ADVISORY_FEED.fields]
        order = ["ghsa_id", "cve_id", "severity", "summary", "updated_at", "cvss", "cwes", "vulnerabilities", "page", "fetched_at"]
        store.sync(spark.createDataFrame([tuple(record[order.index(n)] for n in names)], schemas.ADVISORY_FEED))
    assert len(store.list.loads()) <= 4 and len(store.loads()) == 9
    assert sorted(r.ghsa_id for r in store.advisories().collect()) == [f"GHSA-{i}" for i in range(9)]
    assert store.cwes().count() == 9 and store.packages().count() == 0 and store.cursors().count() == 9


def test_each_of_many_loads_has_one_file_wherever_its_rows_lay(spark, scratch):
    rows = spark.range(400).repartition(8).select(F.col("id").cast("string").alias("_dlt_id"), (F.col("id") % 20).cast("string").alias("crawl"))
    write_bronze_loads(rows, scratch, "t", "crawl")
    folders = LoadList(spark, f"{scratch}/t").folders("")
    assert len(folders) == 20
    assert all(len([n for n in fs.list_files(spark, folder) if n.startswith("part-")]) == 1 for folder in folders)


def test_lists_of_very_many_loads_are_kept_in_little_time_and_space(spark, scratch):
    columns = StructType.fromDDL("a string, b string")
    old = [Load((str(i),), {"": Part(str(i), columns, 1)}) for i in range(20_000)]
    loads = LoadList(spark, scratch)
    begin = time.process_time()
    loads.add_all(old)
    loads.add_all(old[5:])
    assert loads.loads() == old
    loads.replace(old, Load(tuple(load.ids[0] for load in old), {"": Part("all", columns, len(old))}))
    assert time.process_time() - begin < 20
    assert [load.rows for load in loads.loads()] == [20_000]
    assert fs.read_text(spark, f"{scratch}/_loads/{fs.list_files(spark, f'{scratch}/_loads')[0]}").count('"fields"') == 1
