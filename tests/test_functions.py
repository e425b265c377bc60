import datetime as dt
import hashlib
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depradar.functions import (
    date_key,
    ecosystem_from_manifest,
    is_canonical_uuid,
    md5_u64,
    parse_iso_instant,
    severity_label,
    severity_rank,
    utc_date,
    uuid5_url,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_uuid5_vectors(spark):
    cases = {
        "pkg:github/psf/requests": "55d8796a-c589-53f6-9488-5a96cbcfcd53",
        "pkg:pypi/requests": "4ccc2b4e-79ad-5041-ba91-6907ec3bbf2d",
        "pkg:githubactions/actions/checkout": "02e75c84-76bf-53a1-adbc-51c3b0f55111",
        "pkg:github/tovari/checkout-step": "a024b205-9def-5712-96e8-d3ee72114bc9",
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string").select("v", uuid5_url(F.col("v")).alias("u"))
    assert {r.v: r.u for r in df.collect()} == cases


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=40), min_size=1, max_size=20))
def test_uuid5_matches_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "v string").select("v", uuid5_url(F.col("v")).alias("u"))
    for r in df.collect():
        assert r.u == str(uuid.uuid5(uuid.NAMESPACE_URL, r.v))


def _md5_key(text: str) -> int:
    return int.from_bytes(hashlib.md5(text.encode("utf-8")).digest()[:8], "little")


def test_md5_key_vectors(spark):
    rows = [
        ("4ccc2b4e-79ad-5041-ba91-6907ec3bbf2d", None, None, 2924761341188848027),
        ("4ccc2b4e-79ad-5041-ba91-6907ec3bbf2d", "= 2.31.0", None, 6639004675647805089),
        ("55d8796a-c589-53f6-9488-5a96cbcfcd53", "02e75c84-76bf-53a1-adbc-51c3b0f55111", "adv-1", 17508267892698645307),
        ("3fed4d86-54a5-5402-839e-9ad82d3c0e5e", "= 2.3.1", None, 4594015771368637422),
        ("3fed4d86-54a5-5402-839e-9ad82d3c0e5e", None, None, 7281718811329225815),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "a string, b string, c string")
    got = [int(r.k) for r in df.select(md5_u64(F.col("a"), F.col("b"), F.col("c")).alias("k")).collect()]
    assert got == [r[3] for r in rows]
    assert df.select(md5_u64(F.col("a"), F.col("b"))).schema[0].dataType.simpleString() == "decimal(20,0)"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=20), st.one_of(st.none(), st.text(max_size=20))), min_size=1, max_size=20))
def test_md5_key_matches_hashlib(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string").select("a", "b", md5_u64(F.col("a"), F.col("b")).alias("k"))
    for r in df.collect():
        assert int(r.k) == _md5_key(r.a + (r.b or ""))


def test_ecosystem_rules(spark):
    cases = {
        "dev-requirements.txt": "pypi",
        "requirements-dev.txt": "unknown",
        "package-lock.json": "unknown",
        ".github/workflows/pyproject.yml": "pypi",
        "Pipfile.lock": "pypi",
        "web/package.json": "npm",
        "Gemfile.lock": "rubygems",
        "go.mod": "golang",
        ".github/workflows/ci.yml": "githubactions",
        "Cargo.toml": "unknown",
        "": "unknown",
        None: "unknown",
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string").select("v", ecosystem_from_manifest(F.col("v")).alias("e"))
    assert {r.v: r.e for r in df.collect()} == cases


def test_severity_labels_and_rank(spark):
    cases = {"MEDIUM": "moderate", "High": "high", "unknown": "low", None: "low", " high": "low", "critical": "critical"}
    df = spark.createDataFrame([(k,) for k in cases], "v string").select(
        "v", severity_label(F.col("v")).alias("l"), severity_rank(severity_label(F.col("v"))).alias("r"))
    got = {r.v: (r.l, r.r) for r in df.collect()}
    ranks = {"low": 1, "moderate": 2, "high": 3, "critical": 4}
    assert got == {k: (v, ranks[v]) for k, v in cases.items()}


def test_iso_instant_parsing(spark):
    cases = {
        "2026-05-07T23:30:00-02:00": dt.datetime(2026, 5, 8, 1, 30),
        "2025-12-30T19:23:18.652522+00:00": dt.datetime(2025, 12, 30, 19, 23, 18, 652522),
        "2025-12-30T19:26:40Z": dt.datetime(2025, 12, 30, 19, 26, 40),
        "2025-12-31T00:52:44.123+05:30": dt.datetime(2025, 12, 30, 19, 22, 44, 123000),
        "2026-01-01 00:00:00Z": None,
        "31/03/2026 10:00": None,
        "None": None,
        "": None,
        "2026-01-01T00:00:00.1234567Z": None,
        "2026-13-01T00:00:00Z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string").select("v", parse_iso_instant(F.col("v")).alias("t"))
    assert {r.v: r.t for r in df.collect()} == cases


def test_date_key_uses_utc_date(spark):
    df = spark.createDataFrame([("2026-05-07T23:30:00-02:00",)], "v string")
    assert df.select(date_key(utc_date(parse_iso_instant(F.col("v"))))).first()[0] == 20260508


def test_canonical_uuid(spark):
    cases = {
        "55d8796a-c589-53f6-9488-5a96cbcfcd53": True,
        "55D8796A-C589-53F6-9488-5A96CBCFCD53": False,
        "{55d8796a-c589-53f6-9488-5a96cbcfcd53}": False,
        "55d8796a-c589-53f6-9488-5a96cbcfcd53\n": False,
        "55d8796ac58953f694885a96cbcfcd53": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string").select("v", is_canonical_uuid(F.col("v")).alias("ok"))
    assert {r.v: r.ok for r in df.collect()} == cases
