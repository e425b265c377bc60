"""Landed dependency-graph responses: validation, latest-per-repository choice, fetch reports.

A response is *accepted* when its status is 200, its body is a JSON object
and that object has no top-level ``errors`` key (an ``errors`` key rejects
the response even when partial ``data`` is present). The reason for a
rejection is the first of ``status``, ``unparsable`` and ``errors`` that
applies.

Copies of one landing share a ``response_id``. Everything here aggregates
with map-side partial aggregation, so a repository fetched very often (one
hot key) does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar.functions import empty_to_null, parse_iso_instant
from depradar.schemas import RESPONSE_BODY

REASON_STATUS = "status"
REASON_UNPARSABLE = "unparsable"
REASON_ERRORS = "errors"
END_MARK = "end of body"
MERGED_SCANS = 32
"""Response files are read by one task where Spark plans this many."""


def read_response_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Landed responses from folders of JSON files, one response each, in subfolders of any depth.

    A file is an object with ``response_id``, ``owner``, ``repo``, ``fetched_at``
    (ISO-8601), ``status`` and ``body``, the document as received, as a string. So
    bodies that are no JSON keep their text; an empty one becomes NULL.
    """
    landed = spark.read.schema("response_id long, owner string, repo string, fetched_at string, status int, body string")
    files = landed.options(multiLine="true", recursiveFileLookup="true").json(list(folders))
    # Spark counts every file as some megabytes more than it has, so it plans a task for every few of these small ones.
    files = files.coalesce(max(spark.sparkContext.defaultParallelism, files.rdd.getNumPartitions() // MERGED_SCANS))
    return files.withColumns({"fetched_at": parse_iso_instant(F.col("fetched_at")), "body": empty_to_null(F.col("body"))})


def _parsed_object(body: Column) -> Column:
    """A list whose first item holds the keys of ``body`` when that is one valid JSON object, and more or less otherwise.

    Spark's JSON functions stop after the first value. Between brackets and with a mark behind
    it, a body that is more or less than one value leaves something else than itself and the mark.
    """
    marked = F.concat(F.lit("["), body, F.lit(f',{{"{END_MARK}":""}}]'))
    return F.from_json(marked, "array<map<string,string>>", {"allowSingleQuotes": "false"})


def _is_object(parsed: Column) -> Column:
    return F.coalesce((F.size(parsed) == 2) & F.map_contains_key(parsed[1], END_MARK) & parsed[0].isNotNull(), F.lit(False))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """A one-item list with ``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)


def parse_body(body: Column) -> Column:
    """The body parsed with the declared nested schema (unknown fields ignored)."""
    return F.from_json(body, RESPONSE_BODY)


def with_validation(responses: DataFrame, parsed: bool = False) -> DataFrame:
    """Add ``reason`` and ``accepted`` to response rows, and ``doc``, the parsed body of accepted ones, if ``parsed``.

    ``reason`` is NULL for an accepted response, else 'status', 'unparsable' or 'errors'. The columns
    come out of a generator, so Spark doesn't repeat the parsing for every filter and column that uses them.
    """

    def reason(found: Column) -> Column:
        return (
            F.when(F.col("status") != 200, F.lit(REASON_STATUS))
            .when(~_is_object(found), F.lit(REASON_UNPARSABLE))
            .when(F.map_contains_key(found[0], "errors"), F.lit(REASON_ERRORS))
        )

    def columns(why: Column) -> Column:
        doc = [F.when(why.isNull(), parse_body(F.col("body"))).alias("doc")] if parsed else []
        return F.struct(why.alias("reason"), why.isNull().alias("accepted"), *doc)

    # Bodies that came with another status need no parsing.
    candidate = F.when(F.coalesce(F.col("status") == 200, F.lit(True)), _parsed_object(F.col("body")))
    return responses.select("*", F.inline(_once(_once(candidate, reason)[0], columns)))


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; copies of a landing are identical rows."""
    return responses.dropDuplicates(["response_id"])


def validated_responses(responses: DataFrame) -> DataFrame:
    """Accepted or rejected, with the reason, per distinct response; only rejected ones keep their body."""
    checked = with_validation(responses)
    # Checked before copies are removed, so the bodies of accepted responses are not shuffled.
    return distinct_responses(checked.withColumn("body", F.when(~F.col("accepted"), F.col("body"))))


def response_validation(responses: DataFrame) -> DataFrame:
    """Accepted or rejected, with the reason, per distinct response."""
    return validated_responses(responses).select("response_id", "owner", "repo", "fetched_at", "accepted", "reason")


def quarantine(responses: DataFrame) -> DataFrame:
    """Rejected responses with their reason, body included, for the quarantine table."""
    return distinct_responses(with_validation(responses).filter(~F.col("accepted")))


def latest_responses(responses: DataFrame, parsed: bool = False) -> DataFrame:
    """The response a crawl uses per (owner, repo): greatest fetched_at, then greatest response_id.

    Any status counts; ``accepted`` tells whether a crawl can expand it, and ``doc`` is then its
    parsed body, if ``parsed``. Bodies ride along in the max-struct aggregation, which combines
    map-side, so only one per repository and map task crosses the shuffle.
    """
    if not parsed:
        checked = with_validation(responses).select("owner", "repo", F.struct("fetched_at", "response_id", "status", "accepted").alias("r"))
        chosen = checked.groupBy("owner", "repo").agg(F.max("r").alias("r")).select("owner", "repo", "r.*")
        return chosen.select("owner", "repo", "response_id", "fetched_at", "status", "accepted")
    latest = (
        responses.groupBy("owner", "repo")
        .agg(F.max(F.struct("fetched_at", "response_id", "status", "body")).alias("latest"))
        .select("owner", "repo", "latest.*")
    )
    return with_validation(latest, parsed=True).drop("body")


def fetch_history(responses: DataFrame) -> DataFrame:
    """Per repository: fetches, accepted fetches, first and last fetch, latest status.

    Copies are collapsed by grouping on (owner, repo, response_id) first; that
    shuffle spreads one very frequently fetched repository over many tasks,
    and the second aggregation combines map-side before its shuffle.
    """
    per_response = (
        with_validation(responses.select("owner", "repo", "response_id", "fetched_at", "status", "body"))
        .groupBy("owner", "repo", "response_id")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            F.max("status").alias("status"),
            F.max(F.col("accepted").cast("int")).alias("accepted"),
        )
    )
    return per_response.groupBy("owner", "repo").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum("accepted").cast("bigint").alias("accepted_fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.struct("fetched_at", "response_id", "status")).getField("status").alias("latest_status"),
    )


def crawl_failures(responses: DataFrame) -> DataFrame:
    """Rejected responses summarised by (status, reason)."""
    checked = with_validation(responses).filter(~F.col("accepted"))
    rejected = distinct_responses(checked.select("response_id", "owner", "repo", "fetched_at", "status", "reason"))
    return rejected.groupBy("status", "reason").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("owner", "repo").alias("repositories"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def _size0(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def scan_manifest_responses(responses: DataFrame) -> DataFrame:
    """Per distinct response: whether the body parses and what it holds (no 100-item limit)."""

    def columns(found: Column) -> Column:
        return F.struct(found.alias("parsed"), F.when(found, parse_body(F.col("body"))).alias("doc"))

    parsed = F.inline(_once(_once(_parsed_object(F.col("body")), _is_object)[0], columns))
    repo = F.col("doc.data.repository")
    manifests = repo.getField("dependencyGraphManifests").getField("nodes")
    dep_counts = F.transform(manifests, lambda m: _size0(m.getField("dependencies").getField("nodes")))
    total_deps = F.aggregate(dep_counts, F.lit(0), lambda acc, x: acc + x)
    messages = F.transform("doc.errors", lambda e: e.getField("message"))
    held = responses.select("response_id", "owner", "repo", "status", parsed).select(
        "response_id",
        "owner",
        "repo",
        "status",
        "parsed",
        (F.col("parsed") & repo.isNotNull()).alias("has_data"),
        F.when(F.col("parsed"), _size0(manifests)).alias("manifests"),
        F.when(F.col("parsed"), F.coalesce(total_deps, F.lit(0))).alias("dependencies"),
        F.when(F.col("parsed"), F.coalesce(messages, F.array().cast("array<string>"))).alias("error_messages"),
    )
    return distinct_responses(held)
