"""Breadth-first dependency crawl over landed responses.

Per crawl request the seed repository is expanded at depth 1; an expanded
repository whose latest response is accepted emits one edge per declaration,
and while its depth is below the request's limit it queues the source
repositories its declarations name, at depth + 1. Each repository is expanded
once per request, at its minimum depth; a repository without a response or
with a rejected one is visited but emits nothing.

Repositories and distinct crawls (seed and depth limit) are numbered once. What
crawls have reached is kept as rows of repository, 64 crawls and a bit for each of
them, so a repository that many crawls reach takes few small rows. Links and
reached rows lie in tables with the same buckets by repository. A level is

    newly reached --join links in place--> candidates --to their buckets-->
    --group with all reached rows in place, keep unseen bits--> next level

so only candidates are shuffled, after they were combined. A repository with very
many links that very many crawls reach stays in one bucket: at most its 10,000 links for each 64 crawls.

Only "is the new level empty?" returns to the Spark driver. Every level is
written to the crawl's state folder, which cuts the lineage and lets a
stopped crawl resume from its last finished level. Results fan out from crawls to
requests at the end; a seed requested thousands of times costs one crawl.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from depradar.functions import label_for_rank, non_empty
from depradar.operators.exposure import advisory_packages_by_name
from depradar.operators.graph import (
    latest_declarations,
    repository_node,
    with_graph_columns,
)
from depradar.operators.manifests import declarations_in, explode_declarations, references_in
from depradar.operators.responses import latest_responses
from depradar.session import new_run_id, workspace
from depradar.sources import fs

DEFAULT_MAX_DEPTH = 2
KEY = ["depth_limit", "word", "bit"]
"""A crawl: its depth limit, and the word and bit that stand for it in reached rows."""
NO_LIMIT = -1
BITS = 64

OUTCOME_OK = "ok"
OUTCOME_FAILED = "failed"
OUTCOME_MISSING = "missing"


def _committed_attempt(spark: SparkSession, path: str) -> str | None:
    for attempt in reversed(fs.list_dirs(spark, path)):
        if fs.exists(spark, f"{path}/{attempt}/_SUCCESS"):
            return f"{path}/{attempt}"
    return None


def _materialize(df: DataFrame, path: str, buckets: int | None = None) -> tuple[str, int | None]:
    """Write ``df`` under ``path`` unless a committed attempt is there; return that attempt.

    Each attempt writes its own folder and Spark marks it with ``_SUCCESS``
    on commit, so a half-written attempt of a stopped run is ignored, not
    overwritten. Also returns the row count when this call wrote it (counted
    during the write, with no extra pass), else ``None``. With ``buckets``, rows are
    bucketed by ``repository``.
    """
    spark = df.sparkSession
    done = _committed_attempt(spark, path)
    if done:
        return done, None
    target = f"{path}/{new_run_id('attempt')}"
    observation = Observation("rows_written")
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.format("parquet")
    if buckets:
        # Spark writes buckets only through its catalog; dropping the table leaves the files.
        name = _new_table_name()
        writer.bucketBy(buckets, "repository").option("path", target).saveAsTable(name)
        spark.sql(f"DROP TABLE {name}")
    else:
        writer.mode("errorifexists").save(target)
    return target, int(observation.get["rows"])


def _new_table_name() -> str:
    return new_run_id("crawl").replace("-", "_")


def _stored(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(_materialize(df, path)[0])


@dataclass
class CrawlGraph:
    """Per-repository inputs of a crawl, derived once from the responses."""

    repositories: DataFrame  # repository (number), owner, repo, accepted, fetched_at, declarations, references
    links: DataFrame  # repository -> next (numbers, distinct)
    documents: DataFrame  # accepted latest responses with their parsed body
    state_dir: str

    @cached_property
    def graph_rows(self) -> DataFrame:
        """One row per declaration of an accepted latest response, written when first asked for.

        Reports that only count repositories never pay for hashing and writing it.
        """
        return _stored(
            with_graph_columns(latest_declarations(self.documents)).select(
                "owner", "repo", "fetched_at", "parent_id", "child_id", "version",
                "purl", "packageName", "ecosystem", "package_url", "repo_owner", "repo_name",
            ),
            f"{self.state_dir}/declarations",
        )


def prepare_graph(requests: DataFrame, responses: DataFrame, state_dir: str) -> CrawlGraph:
    """Number every repository that is requested, fetched or named, and link them by number."""
    latest = _stored(latest_responses(responses, parsed=True), f"{state_dir}/latest")

    def counted(count: Column) -> Column:
        return F.when(F.col("accepted"), count).otherwise(F.lit(0)).cast("bigint")

    state = F.struct(
        "accepted",
        "fetched_at",
        counted(declarations_in(F.col("doc"))).alias("declarations"),
        counted(references_in(F.col("doc"))).alias("references"),
    )
    docs = latest.filter(F.col("accepted"))
    named = _stored(
        explode_declarations(docs, keep=["owner", "repo"])
        .filter(non_empty(F.col("repo_owner")) & non_empty(F.col("repo_name")))
        .select("owner", "repo", F.col("repo_owner").alias("next_owner"), F.col("repo_name").alias("next_repo"))
        .distinct(),
        f"{state_dir}/references",
    )
    others = requests.select("owner", "repo").unionByName(named.select(F.col("next_owner").alias("owner"), F.col("next_repo").alias("repo")))
    repositories = _stored(
        latest.select("owner", "repo", state.alias("state"))
        .unionByName(others, allowMissingColumns=True)
        .groupBy("owner", "repo")
        .agg(F.max("state").alias("state"))
        .select(F.monotonically_increasing_id().alias("repository"), "owner", "repo", "state.*"),
        f"{state_dir}/repositories",
    )
    numbers = repositories.select("repository", "owner", "repo")
    following = numbers.toDF("next", "next_owner", "next_repo")
    links = named.join(numbers, ["owner", "repo"]).join(following, ["next_owner", "next_repo"]).select("repository", "next")
    return CrawlGraph(repositories=repositories, links=links, documents=docs, state_dir=state_dir)


def crawl_keys(requests: DataFrame, state_dir: str, unlimited: bool = False) -> DataFrame:
    """Requests with the key of their crawl; requests with one seed and depth limit share it."""
    limit = (
        F.lit(NO_LIMIT)
        if unlimited
        else F.greatest(F.coalesce(F.col("max_depth"), F.lit(DEFAULT_MAX_DEPTH)), F.lit(1))
    )
    limited = requests.select("request_id", "owner", "repo", "max_depth", limit.cast("int").alias("depth_limit"))
    crawls = limited.select("owner", "repo", "depth_limit").distinct().sortWithinPartitions("depth_limit")
    number = F.monotonically_increasing_id()
    # Numbers are dense within a partition, so crawls with one limit fill their words.
    numbered = crawls.withColumns({"word": F.floor(number / BITS), "bit": (number % BITS).cast("int")})
    return limited.join(_stored(numbered, f"{state_dir}/crawls"), ["owner", "repo", "depth_limit"])


def _bucket_count(spark: SparkSession, state_dir: str) -> int:
    """Buckets of the state in this folder; a crawl that resumes must keep them."""
    found = [d.removeprefix("buckets-") for d in fs.list_dirs(spark, state_dir) if d.startswith("buckets-")]
    return int(found[0] if found else spark.conf.get("spark.sql.shuffle.partitions"))


def next_level(reached: DataFrame, links: DataFrame, depth: int, buckets: int) -> DataFrame:
    """Repositories that crawls reach at ``depth`` + 1, from the rows reached up to ``depth``.

    Both tables are bucketed by ``repository``, so neither is shuffled.
    """
    frontier = reached.filter((F.col("depth") == depth) & ((F.col("depth_limit") == NO_LIMIT) | (F.col("depth_limit") > depth)))
    candidates = (
        frontier.join(links, "repository")
        .groupBy(F.col("next").alias("repository"), "depth_limit", "word")
        .agg(F.bit_or("bits").alias("new"))
        .repartition(buckets, "repository")
    )
    seen = reached.select("repository", "depth_limit", "word", F.col("bits").alias("old"))
    unseen = F.coalesce(F.bit_or("new"), F.lit(0)).bitwiseAND(F.bitwise_not(F.coalesce(F.bit_or("old"), F.lit(0))))
    return (
        candidates.withColumn("old", F.lit(None).cast("long"))
        .unionByName(seen.withColumn("new", F.lit(None).cast("long")))
        .groupBy("repository", "depth_limit", "word")
        .agg(unseen.alias("bits"))
        .filter("bits <> 0")
        .withColumn("depth", F.lit(depth + 1))
    )


def traverse(crawls: DataFrame, graph: CrawlGraph, state_dir: str) -> DataFrame:
    """Repositories reached, with the bits of the crawls that first reach them at each depth.

    Levels are written under ``state_dir``; finished levels found there are reused, so
    re-running after a failure continues where it stopped.
    """
    spark = crawls.sparkSession
    buckets = _bucket_count(spark, state_dir)
    where = f"{state_dir}/buckets-{buckets}"
    seeds = (
        crawls.join(graph.repositories.select("repository", "owner", "repo"), ["owner", "repo"])
        .groupBy("repository", "depth_limit", "word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
        .withColumn("depth", F.lit(1))
    )

    def level_path(depth: int) -> str:
        return f"{where}/levels/depth={depth:05d}"

    stored = [_materialize(graph.links.repartition(buckets, "repository"), f"{where}/links", buckets)[0]]
    paths = [_materialize(seeds.repartition(buckets, "repository"), level_path(1), buckets)[0]]
    links, reached = _new_table_name(), _new_table_name()
    clustered = f"CLUSTERED BY (repository) INTO {buckets} BUCKETS LOCATION"
    spark.sql(f"CREATE TABLE {links} (repository long, next long) USING parquet {clustered} '{stored[0]}'")
    spark.sql(
        f"CREATE TABLE {reached} (repository long, depth_limit int, word long, bits long, depth int) "
        f"USING parquet PARTITIONED BY (depth) {clustered} '{where}/levels'"
    )
    try:
        while True:
            depth = len(paths)
            spark.sql(f"ALTER TABLE {reached} ADD PARTITION (depth={depth}) LOCATION '{paths[-1]}'")
            fresh = next_level(spark.table(reached), spark.table(links), depth, buckets)
            target, written = _materialize(fresh, level_path(depth + 1), buckets)
            if written == 0 or (written is None and spark.read.schema(fresh.schema).parquet(target).isEmpty()):
                return spark.read.schema(fresh.schema).parquet(*paths)
            paths.append(target)
    finally:
        spark.sql(f"DROP TABLE {links}")
        spark.sql(f"DROP TABLE {reached}")


def per_crawl(rows: DataFrame) -> DataFrame:
    """Rows with the ``bits`` of several crawls as one row for each of them."""
    numbers = F.expr(f"filter(sequence(0, {BITS - 1}), i -> (shiftrightunsigned(bits, i) & 1) = 1)")
    return rows.withColumn("bit", F.explode(numbers)).drop("bits")


@dataclass
class Crawl:
    """Results of a crawl at the grain of distinct crawls, with the requests to fan them out to."""

    requests: DataFrame  # request_id, owner, repo, max_depth + crawl key
    reached: DataFrame  # depth_limit, word, bits, owner, repo, depth, outcome, fetched_at, declarations, references
    graph: CrawlGraph

    @property
    def visits(self) -> DataFrame:
        """One row per crawl and repository it reached."""
        return per_crawl(self.reached)

    def _expanded(self) -> DataFrame:
        return self.reached.filter(F.col("outcome") == OUTCOME_OK).select("depth_limit", "word", "bits", "owner", "repo", "depth", "fetched_at")

    def keyed_edges(self) -> DataFrame:
        """Edges per crawl: every declaration of every expanded accepted repository."""
        declared = self.graph.graph_rows.select("owner", "repo", "parent_id", "child_id", "version")
        return per_crawl(self._expanded().join(declared, ["owner", "repo"])).select(
            *KEY, "parent_id", "child_id", "version", "depth", F.col("fetched_at").alias("detected_at")
        )

    def keyed_components(self) -> DataFrame:
        """Node rows per crawl: one per expanded accepted repository and one per declaration."""
        ok = self._expanded()
        repo_nodes = per_crawl(ok).select(*KEY, *repository_node(F.col("owner"), F.col("repo"), F.col("fetched_at")))
        package_nodes = per_crawl(ok.drop("fetched_at").join(self.graph.graph_rows, ["owner", "repo"])).select(
            *KEY,
            F.col("child_id").alias("id"),
            "purl",
            F.col("packageName").alias("name"),
            "ecosystem",
            F.col("package_url").alias("github_url"),
            F.col("fetched_at").alias("last_update"),
        )
        return repo_nodes.unionByName(package_nodes)

    def fan_out(self, keyed: DataFrame) -> DataFrame:
        """Attach request ids to rows computed per crawl."""
        return self.requests.select("request_id", *KEY).join(keyed, KEY).drop(*KEY)


def crawl(requests: DataFrame, responses: DataFrame, state_dir: str | None = None,
          unlimited: bool = False) -> Crawl:
    """Run the breadth-first crawl for every request (depth limits ignored when ``unlimited``)."""
    spark = requests.sparkSession
    state_dir = state_dir or workspace(spark, "crawl")
    graph = prepare_graph(requests, responses, state_dir)
    keyed = crawl_keys(requests, state_dir, unlimited)
    reached = traverse(keyed.select("owner", "repo", *KEY).distinct(), graph, state_dir)
    described = reached.join(graph.repositories, "repository").select(
        "depth_limit",
        "word",
        "bits",
        "owner",
        "repo",
        "depth",
        F.when(F.col("accepted").isNull(), F.lit(OUTCOME_MISSING))
        .when(F.col("accepted"), F.lit(OUTCOME_OK))
        .otherwise(F.lit(OUTCOME_FAILED))
        .alias("outcome"),
        "fetched_at",
        F.coalesce(F.col("declarations"), F.lit(0)).alias("declarations"),
        F.coalesce(F.col("references"), F.lit(0)).alias("references"),
    )
    return Crawl(requests=keyed, reached=described, graph=graph)


# --- reports over a crawl -------------------------------------------------------------------


def dependency_edges(c: Crawl) -> DataFrame:
    """One edge per declaration of every repository each request expanded."""
    return c.fan_out(c.keyed_edges()).select(
        "request_id", "parent_id", "child_id", "version", "depth", "detected_at"
    )


def crawl_components(c: Crawl) -> DataFrame:
    """Node rows the crawl appends to the components table, per request."""
    return c.fan_out(c.keyed_components()).select(
        "request_id", "id", "purl", "name", "ecosystem", "github_url", "last_update"
    )


def crawl_visits(c: Crawl) -> DataFrame:
    """Every repository each request reached, with minimum depth, outcome and declarations."""
    return c.fan_out(c.visits).select("request_id", "owner", "repo", "depth", "outcome", "declarations")


def crawl_depth_counts(c: Crawl) -> DataFrame:
    """Repositories first reached per request and depth."""
    per_key = c.visits.groupBy(*KEY, "depth").agg(F.count(F.lit(1)).alias("repositories"))
    return c.fan_out(per_key).select("request_id", "depth", "repositories")


def crawl_reach(c: Crawl) -> DataFrame:
    """Per request: repositories reached, deepest level and edges emitted (for unlimited crawls)."""
    per_key = c.visits.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("repositories"),
        F.max("depth").cast("int").alias("max_depth_reached"),
        F.sum(F.when(F.col("outcome") == OUTCOME_OK, F.col("declarations")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("edges"),
    )
    return c.fan_out(per_key).select("request_id", "repositories", "max_depth_reached", "edges")


def crawl_request_summary(c: Crawl) -> DataFrame:
    """The crawl job's run report: seed outcome and what each request reached and emitted."""
    per_key = c.visits.groupBy(*KEY).agg(
        F.max(F.when((F.col("depth") == 1), F.col("outcome"))).alias("seed_outcome"),
        F.count(F.lit(1)).alias("repositories"),
        F.sum((F.col("outcome") == OUTCOME_OK).cast("int")).cast("bigint").alias("expanded_ok"),
        F.sum(F.when(F.col("outcome") == OUTCOME_OK, F.col("declarations")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("edges"),
    )
    packages = c.keyed_edges().groupBy(*KEY).agg(F.count_distinct("child_id").alias("packages"))
    per_key = per_key.join(packages, KEY, "left")
    return c.requests.join(per_key, KEY).select(
        "request_id",
        "owner",
        "repo",
        F.coalesce(F.col("max_depth"), F.lit(DEFAULT_MAX_DEPTH)).cast("int").alias("effective_depth"),
        "seed_outcome",
        "repositories",
        "expanded_ok",
        "edges",
        F.coalesce(F.col("packages"), F.lit(0)).cast("bigint").alias("packages"),
    )


def crawl_frontier_growth(c: Crawl) -> DataFrame:
    """Per request and level: its frontier, the candidates that yields and the repositories new among them.

    What a level finds new is the frontier of the next one, so no link is joined again.
    """
    # A key has as many rows here as it has levels.
    levels = Window.partitionBy(*KEY).orderBy("depth")
    per_key = c.visits.groupBy(*KEY, "depth").agg(
        F.count(F.lit(1)).alias("frontier"), F.sum("references").alias("references")
    )
    expands = (F.col("depth_limit") == NO_LIMIT) | (F.col("depth") < F.col("depth_limit"))
    grown = per_key.select(
        *KEY,
        F.col("depth").alias("level"),
        "frontier",
        F.when(expands, F.col("references")).otherwise(F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce(F.lead("frontier").over(levels), F.lit(0)).cast("bigint").alias("new_repositories"),
    )
    return c.fan_out(grown).select("request_id", "level", "frontier", "candidates", "new_repositories")


def crawl_vulnerability_report(c: Crawl, advisories: DataFrame, packages: DataFrame) -> DataFrame:
    """Per request: every advisory that names a package declared anywhere in its crawled graph.

    Advisories are matched once per repository and package, before requests that
    share a repository are fanned out.
    """
    named = advisory_packages_by_name(advisories, packages)
    declared = c.graph.graph_rows.select("owner", "repo", "parent_id", "purl", "packageName", "ecosystem").distinct()
    findings = declared.join(named, ["packageName", "ecosystem"]).drop("packageName", "ecosystem")
    ok = c.reached.filter(F.col("outcome") == OUTCOME_OK).select("depth_limit", "word", "bits", "owner", "repo", "depth")
    per_key = per_crawl(ok.join(findings, ["owner", "repo"])).groupBy(*KEY, "purl", "advisory_id").agg(
        F.min("depth").cast("int").alias("min_depth"),
        F.count_distinct("parent_id").alias("repositories"),
        label_for_rank(F.max("rank")).alias("worst_severity"),
        F.max("score").alias("max_score"),
        F.max("has_patch").alias("has_patch"),
    )
    return c.fan_out(per_key).select(
        "request_id", "purl", "advisory_id", "min_depth", "repositories", "worst_severity", "max_score", "has_patch"
    )
