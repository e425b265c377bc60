from collections import Counter
import datetime as dt
import os

from pyspark.sql import functions as F

from depradar import jobs, schemas
from depradar.operators import advisories as adv
from depradar.plans.advisory_store import AdvisoryStore
from depradar.streaming import start_advisory_feed_stream
from tests.conftest import data_root

UTC = dt.timezone.utc
C = dt.datetime(2026, 3, 31, 12, 0)


def _feed_row(ghsa, updated, fetched, page=1, severity="high", cwes=("CWE-79",), pkgs=(("pip", "x", "2.0"),), summary="s"):
    return (
        ghsa, None, severity, summary, updated, (7.5, None),
        [(c, None) for c in cwes] if cwes is not None else None,
        [((eco, name), None, patched) for eco, name, patched in pkgs] if pkgs is not None else None,
        page, fetched,
    )


def _advisories(spark, rows):
    return spark.createDataFrame(rows, schemas.ADVISORIES)


def test_cursor_rule_boundary_and_older_records(spark):
    loaded = _advisories(spark, [("a1", "l1", "GHSA-1", None, "high", "s", 5.0, C)])
    feed = spark.createDataFrame([
        _feed_row("GHSA-1", C, dt.datetime(2026, 4, 1)),                      # repeat at the cursor: dropped
        _feed_row("GHSA-2", C, dt.datetime(2026, 4, 1)),                      # new record at the cursor: loaded
        _feed_row("GHSA-3", C - dt.timedelta(days=1), dt.datetime(2026, 4, 1)),  # older: ignored
        _feed_row("GHSA-1", C + dt.timedelta(hours=1), dt.datetime(2026, 4, 1)),  # newer revision: appended
    ], schemas.ADVISORY_FEED)
    rows = adv.sync_root(adv.new_revisions(feed, loaded)).collect()
    assert sorted((r.ghsa_id, r.updated_at) for r in rows) == [("GHSA-1", C + dt.timedelta(hours=1)), ("GHSA-2", C)]
    assert all(r._dlt_id.startswith(adv.ROW_ID_PREFIX) for r in rows)
    cursor = adv.advisory_cursor(feed, loaded).first()
    assert (cursor.cursor_before, cursor.cursor_after, cursor.new_revisions) == (C, C + dt.timedelta(hours=1), 2)


def test_copy_choice_and_child_rows(spark):
    empty = _advisories(spark, [])
    t = dt.datetime(2026, 2, 1)
    feed = spark.createDataFrame([
        _feed_row("GHSA-9", t, dt.datetime(2026, 4, 1), page=1, severity="low"),
        _feed_row("GHSA-9", t, dt.datetime(2026, 4, 1), page=2, severity="critical",
                  cwes=("CWE-1", "CWE-1"), pkgs=(("npm", "p", ""), ("npm", "q", None))),
        _feed_row("GHSA-8", t, dt.datetime(2026, 4, 2), cwes=None, pkgs=()),
    ], schemas.ADVISORY_FEED)
    revisions = adv.new_revisions(feed, empty)
    root = {r.ghsa_id: r for r in adv.sync_root(revisions).collect()}
    assert root["GHSA-9"].severity == "critical"
    cwes = adv.sync_cwes(revisions).collect()
    assert sorted((r.ghsa_id, r._dlt_list_idx, r.cwe_id) for r in cwes) == [("GHSA-9", 0, "CWE-1"), ("GHSA-9", 1, "CWE-1")]
    pkgs = sorted(adv.sync_packages(revisions).collect(), key=lambda r: r._dlt_list_idx)
    assert [(r.package__name, r.first_patched_version) for r in pkgs] == [("p", ""), ("q", None)]
    assert all(r._dlt_parent_id == root["GHSA-9"]._dlt_id for r in pkgs)


def test_store_sync_is_idempotent(spark, scratch):
    root = data_root("sf0.001")
    base = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("advisories", "advisory_cwes", "advisory_packages")}
    feed = spark.read.parquet(f"{root}/advisory_feed.parquet")
    store = AdvisoryStore(spark, scratch, base=base)
    first = store.sync(feed)
    expected = jobs.advisory_sync(spark, root)
    assert first.load_id is not None
    loaded = store.advisories().filter(F.col("_dlt_load_id") == first.load_id)
    assert Counter(loaded.select(*expected.columns).collect()) == Counter(expected.collect())
    n_cwes, n_pkgs = store.cwes().count(), store.packages().count()
    second = store.sync(feed)
    assert second.load_id is None
    assert store.advisories().count() == base["advisories"].count() + expected.count()
    assert (store.cwes().count(), store.packages().count()) == (n_cwes, n_pkgs)
    assert store.cursor() >= first.cursor_before


def test_unfinished_load_stays_invisible(spark, scratch):
    root = data_root("sf0.001")
    feed = spark.read.parquet(f"{root}/advisory_feed.parquet")
    store = AdvisoryStore(spark, scratch)
    revisions = adv.new_revisions(feed, store.advisories())
    # A crash after the children were written and before the root: children only.
    adv.sync_cwes(revisions).select("_dlt_parent_id", "_dlt_list_idx", F.lit("x").alias("_dlt_id"), "cwe_id") \
        .write.parquet(os.path.join(scratch, "advisory_cwes", "load_id=crashed", "attempt-1"))
    assert store.cwes().count() == 0
    store.sync(feed)
    assert store.advisories().count() == feed.select("ghsa_id", "updated_at").distinct().count()


def test_feed_stream_matches_batch_sync_for_any_split(spark, scratch):
    root = data_root("sf0.001")
    feed = spark.read.parquet(f"{root}/advisory_feed.parquet")
    landing = os.path.join(scratch, "landing")
    # Split the landed feed into several files, one per page, to drive several micro-batches.
    feed.repartition(4, "ghsa_id").write.parquet(landing)
    base = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("advisories", "advisory_cwes", "advisory_packages")}
    store_root = os.path.join(scratch, "store")
    store = AdvisoryStore(spark, store_root, base=base)
    q = start_advisory_feed_stream(spark, landing, store, os.path.join(scratch, "ckpt"),
                                   fmt="parquet", glob="*.parquet", max_files_per_trigger=1)
    q.awaitTermination()
    cols = ["ghsa_id", "updated_at", "cve_id", "severity", "summary", "cvss__score"]
    appended = AdvisoryStore(spark, store_root).advisories().select(*cols)
    expected = jobs.advisory_sync(spark, root).select(*cols)
    assert Counter(appended.collect()) == Counter(expected.collect())
    # A restart with nothing new loads nothing.
    q = start_advisory_feed_stream(spark, landing, store, os.path.join(scratch, "ckpt"), fmt="parquet", glob="*.parquet")
    q.awaitTermination()
    assert AdvisoryStore(spark, store_root).advisories().count() == expected.count()


def test_feed_stream_loads_older_revisions_that_land_after_a_restart(spark, scratch):
    root = data_root("sf0.001")
    feed = spark.read.parquet(f"{root}/advisory_feed.parquet")
    base = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("advisories", "advisory_cwes", "advisory_packages")}
    middle = feed.selectExpr("percentile_approx(unix_micros(updated_at), 0.5)").first()[0]
    newer = F.unix_micros("updated_at") > middle
    landing, store_root = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    for half in (newer, ~newer):
        feed.filter(half).write.mode("append").parquet(landing)
        store = AdvisoryStore(spark, store_root, base=base)
        start_advisory_feed_stream(spark, landing, store, os.path.join(scratch, "ckpt"), fmt="parquet").awaitTermination()
    keys = ["ghsa_id", "updated_at"]
    appended = AdvisoryStore(spark, store_root).advisories().select(*keys)
    assert Counter(appended.collect()) == Counter(jobs.advisory_sync(spark, root).select(*keys).collect())


def test_refresh_rerun_changes_nothing(spark, scratch):
    from depradar.operators.typed import typed_components, typed_relations
    from depradar.plans.refresh import run_vulnerability_refresh

    root = data_root("sf0.001")
    t = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in (
        "advisories", "advisory_cwes", "advisory_packages", "advisory_feed", "component_sightings", "relation_sightings")}
    store = AdvisoryStore(spark, os.path.join(scratch, "store"),
                          base={n: t[n] for n in ("advisories", "advisory_cwes", "advisory_packages")})
    comps, rels = typed_components(t["component_sightings"]), typed_relations(t["relation_sightings"])
    first = run_vulnerability_refresh(t["advisory_feed"], store, os.path.join(scratch, "gold"), comps, rels)
    n1 = first.count()
    again = run_vulnerability_refresh(t["advisory_feed"], store, os.path.join(scratch, "gold"), comps, rels)
    assert Counter(again.collect()) == Counter(first.collect())
    assert n1 == jobs.fact_vulnerability_scan(spark, root).count() + \
        jobs.new_findings_after_refresh(spark, root).agg(F.sum("findings")).first()[0]


def test_tied_copies_give_root_and_lists_from_one_copy(spark):
    t = dt.datetime(2026, 2, 1)
    fetched = dt.datetime(2026, 4, 1)
    feed = spark.createDataFrame([
        _feed_row("GHSA-7", t, fetched, page=3, severity="low", cwes=("CWE-1",), pkgs=(("npm", "a", None),)),
        _feed_row("GHSA-7", t, fetched, page=3, severity="high", cwes=("CWE-2", "CWE-3"), pkgs=(("npm", "b", "1"),)),
    ], schemas.ADVISORY_FEED)
    revisions = adv.new_revisions(feed, _advisories(spark, []))
    root = adv.sync_root(revisions).first()
    cwes = sorted(r.cwe_id for r in adv.sync_cwes(revisions).collect())
    pkgs = [r.package__name for r in adv.sync_packages(revisions).collect()]
    assert (root.severity, cwes, pkgs) in [("low", ["CWE-1"], ["a"]), ("high", ["CWE-2", "CWE-3"], ["b"])]


def test_sync_does_not_depend_on_time_zones(spark):
    import time as _time

    root = data_root("sf0.01")
    expected = Counter(r.ghsa_id for r in jobs.advisory_sync(spark, root).collect())
    before_tz = os.environ.get("TZ")
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        os.environ["TZ"] = "America/Los_Angeles"
        _time.tzset()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = Counter(r.ghsa_id for r in jobs.advisory_sync(spark, root).collect())
        cursor = jobs.advisory_cursor(spark, root).select(F.unix_micros("cursor_before")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", session_tz)
        if before_tz is None:
            os.environ.pop("TZ", None)
        else:
            os.environ["TZ"] = before_tz
        _time.tzset()
    assert got == expected
    assert cursor == (C.replace(tzinfo=UTC) - adv.EPOCH) // dt.timedelta(microseconds=1)
