"""Reports over the star schema, the advisory store and the bronze sightings.

All are grouped aggregations that combine map-side before shuffling; counts
of distinct values use Spark's two-level distinct aggregation, which
shuffles on (group, value) first so a hot group is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depradar.functions import (
    is_canonical_uuid,
    label_for_rank,
    parse_iso_instant,
    severity_label,
    severity_rank,
    uuid5_url,
)
from depradar.sources.storage import staged


def worst_severity(label_col: str = "severity_label") -> F.Column:
    """Aggregate: highest label by the order low < moderate < high < critical."""
    return label_for_rank(F.max(severity_rank(F.col(label_col))))


# --- advisory store ------------------------------------------------------------------------


def severity_labels(advisories: DataFrame) -> DataFrame:
    """Each raw severity spelling (NULL included) with its clean label, rank and usage."""
    counts = advisories.groupBy("severity").agg(F.count(F.lit(1)).alias("revisions"))
    label = severity_label(F.col("severity"))
    return counts.select("severity", label.alias("severity_label"), severity_rank(label).alias("severity_rank"), "revisions")


def advisory_latest_revisions(advisories: DataFrame) -> DataFrame:
    """Current revision per advisory: greatest updated_at, ties to the smallest row id."""
    order = F.struct((-F.unix_micros("updated_at")).alias("newest_first"), F.col("_dlt_id"))
    current = F.min_by(F.struct("_dlt_id", "updated_at", "cve_id", "severity", "cvss__score"), order)
    grouped = advisories.groupBy("ghsa_id").agg(
        current.alias("cur"),
        F.count_distinct("updated_at").alias("revisions"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.select(
        "ghsa_id",
        F.col("cur._dlt_id").alias("_dlt_id"),
        F.col("cur.updated_at").alias("updated_at"),
        F.col("cur.cve_id").alias("cve_id"),
        severity_label(F.col("cur.severity")).alias("severity_label"),
        F.col("cur.cvss__score").alias("cvss__score"),
        "revisions",
        "rows",
    )


def advisory_revision_changes(advisories: DataFrame) -> DataFrame:
    """Consecutive revisions of an advisory whose clean severity or score differ."""
    revisions = advisories.groupBy("ghsa_id", "updated_at").agg(
        F.min_by(F.struct("severity", "cvss__score"), F.col("_dlt_id")).alias("r")
    ).select(
        "ghsa_id", "updated_at",
        severity_label(F.col("r.severity")).alias("label"),
        F.col("r.cvss__score").alias("score"),
    )
    w = Window.partitionBy("ghsa_id").orderBy("updated_at")
    paired = revisions.select(
        "ghsa_id",
        F.lag("updated_at").over(w).alias("from_updated_at"),
        F.col("updated_at").alias("to_updated_at"),
        F.lag("label").over(w).alias("from_label"),
        F.col("label").alias("to_label"),
        F.lag("score").over(w).alias("from_score"),
        F.col("score").alias("to_score"),
    ).filter(F.col("from_updated_at").isNotNull())
    changed = ~F.col("from_label").eqNullSafe(F.col("to_label")) | ~F.col("from_score").eqNullSafe(F.col("to_score"))
    return paired.filter(changed)


def advisory_cwe_lists(cwes: DataFrame) -> DataFrame:
    """Sorted CWE list and its length per parent revision id, parent present or not."""
    return cwes.groupBy("_dlt_parent_id").agg(
        F.sort_array(F.collect_list("cwe_id")).alias("cwe_list"),
        F.count(F.lit(1)).alias("cwes"),
    )


def orphan_advisory_children(advisories: DataFrame, cwes: DataFrame, packages: DataFrame) -> DataFrame:
    """Child rows whose parent revision is missing (left by unfinished loads)."""
    parents = advisories.select(F.col("_dlt_id").alias("_dlt_parent_id")).distinct()
    cwe_orphans = cwes.join(parents, "_dlt_parent_id", "left_anti").select(
        F.lit("advisory_cwes").alias("table_name"), "_dlt_id", "_dlt_parent_id", F.col("cwe_id").alias("value")
    )
    package_orphans = packages.join(parents, "_dlt_parent_id", "left_anti").select(
        F.lit("advisory_packages").alias("table_name"), "_dlt_id", "_dlt_parent_id",
        F.col("package__name").alias("value"),
    )
    return cwe_orphans.unionByName(package_orphans)


def cwe_frequency(advisories: DataFrame, cwes: DataFrame) -> DataFrame:
    """Per CWE: advisories, revisions and mentions citing it (orphan rows ignored)."""
    pairs = cwes.select("_dlt_parent_id", "cwe_id").join(
        advisories.select(F.col("_dlt_id").alias("_dlt_parent_id"), "ghsa_id"), "_dlt_parent_id"
    )
    return pairs.groupBy("cwe_id").agg(
        F.count_distinct("ghsa_id").alias("advisories"),
        F.count_distinct("_dlt_parent_id").alias("revisions"),
        F.count(F.lit(1)).alias("mentions"),
    )


# --- bronze sightings ----------------------------------------------------------------------


def malformed_node_ids(components: DataFrame, relations: DataFrame) -> DataFrame:
    """Node ids that are not canonical lower-case UUID text, per table and column."""
    values = (
        components.select(F.lit("components").alias("table_name"), F.lit("id").alias("column_name"), F.col("id").alias("value"))
        .unionByName(relations.select(F.lit("dependency_relations"), F.lit("parent_id"), F.col("parent_id")).toDF("table_name", "column_name", "value"))
        .unionByName(relations.select(F.lit("dependency_relations"), F.lit("child_id"), F.col("child_id")).toDF("table_name", "column_name", "value"))
    )
    bad = values.filter(F.col("value").isNull() | ~is_canonical_uuid(F.col("value")))
    return bad.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def component_id_audit(components: DataFrame) -> DataFrame:
    """Per purl: the expected name-based id, sightings, mismatching sightings and distinct ids.

    Sightings are first counted per (purl, id), so the UUID is computed once
    per distinct pair rather than once per row.
    """
    pairs = components.groupBy("purl", "id").agg(F.count(F.lit(1)).alias("n"))
    expected = uuid5_url(F.col("purl"))
    checked = pairs.withColumn("expected_id", expected)
    return checked.groupBy("purl", "expected_id").agg(
        F.sum("n").cast("bigint").alias("sightings"),
        F.sum(F.when(~F.col("id").eqNullSafe(F.col("expected_id")), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("mismatched"),
        F.count("id").alias("ids"),
    )


def component_latest_state(components: DataFrame) -> DataFrame:
    """One current row per node id from repeated sightings.

    Latest = greatest parsed last_update (unparsable lowest), then greatest
    load id, then greatest row id. The URL is the latest non-NULL one.
    """
    ts = parse_iso_instant(F.col("last_update"))
    order = F.struct(ts.isNotNull().alias("parsed"), F.coalesce(F.unix_micros(ts), F.lit(0)).alias("t"),
                     F.col("_dlt_load_id"), F.col("_dlt_id"))
    rows = components.select("id", "purl", "name", "ecosystem", "github_url", "_dlt_load_id",
                             ts.alias("ts"), order.alias("order"))
    grouped = rows.groupBy("id").agg(
        F.max_by(F.struct("purl", "name", "ecosystem", "ts"), F.col("order")).alias("latest"),
        F.max_by(F.col("github_url"), F.when(F.col("github_url").isNotNull(), F.col("order"))).alias("github_url"),
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("_dlt_load_id").alias("loads"),
    )
    return grouped.select(
        "id",
        F.col("latest.purl").alias("purl"),
        F.col("latest.name").alias("name"),
        F.col("latest.ecosystem").alias("ecosystem"),
        "github_url",
        F.col("latest.ts").alias("last_update"),
        "sightings",
        "loads",
    )


def edge_history(relations: DataFrame) -> DataFrame:
    """One row per distinct (parent, child, version), NULL version its own value."""
    ts = parse_iso_instant(F.col("detected_at"))
    return relations.withColumn("ts", ts).groupBy("parent_id", "child_id", "version").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("_dlt_load_id").alias("loads"),
        F.min("depth").cast("int").alias("min_depth"),
        F.min("ts").alias("first_detected"),
        F.max("ts").alias("last_detected"),
    )


def edges_by_depth(relations: DataFrame) -> DataFrame:
    """Per crawl depth: sightings, distinct edges, distinct parents and distinct children."""
    return relations.groupBy("depth").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct(F.struct("parent_id", "child_id", "version")).alias("edges"),
        F.count_distinct("parent_id").alias("parents"),
        F.count_distinct("child_id").alias("children"),
    )


def load_audit(components: DataFrame, relations: DataFrame) -> DataFrame:
    """Rows, distinct rows and time range per bronze load and table."""
    rows = components.select(
        F.col("_dlt_load_id").alias("load_id"), F.lit("components").alias("table_name"), "_dlt_id",
        parse_iso_instant(F.col("last_update")).alias("at"),
    ).unionByName(
        relations.select(
            F.col("_dlt_load_id").alias("load_id"), F.lit("dependency_relations").alias("table_name"), "_dlt_id",
            parse_iso_instant(F.col("detected_at")).alias("at"),
        )
    )
    return rows.groupBy("load_id", "table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_dlt_id").alias("distinct_rows"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )


def most_depended_packages(relations: DataFrame, components: DataFrame, top: int = 100) -> DataFrame:
    """Top packages by distinct declaring repositories, then declarations, then id.

    The top-k runs per partition before merging; the k ids are a bounded set,
    so they are broadcast to pick their sightings.
    """
    per_package = relations.groupBy("child_id").agg(
        F.count_distinct("parent_id").alias("dependents"),
        F.count(F.lit(1)).alias("declarations"),
    )
    leaders = per_package.orderBy(F.desc("dependents"), F.desc("declarations"), F.asc("child_id")).limit(top)
    ranked = leaders.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("dependents"), F.desc("declarations"), F.asc("child_id"))).cast("int"),
    )
    sightings = components.join(F.broadcast(leaders.select(F.col("child_id").alias("id"))), "id", "left_semi")
    state = component_latest_state(sightings).select(F.col("id").alias("child_id"), "purl", "name", "ecosystem")
    return ranked.join(F.broadcast(state), "child_id", "left").select(
        "rank", "child_id", "purl", "name", "ecosystem", "dependents", "declarations"
    )


def package_dependents(components: DataFrame, relations: DataFrame, name: str, ecosystem: str) -> DataFrame:
    """Repositories declaring package (name, ecosystem), per declared version.

    ``relations`` are typed rows; ``components`` bronze or typed sightings.
    """
    ids = components.filter((F.col("name") == F.lit(name)) & (F.col("ecosystem") == F.lit(ecosystem))).select(
        F.col("id").alias("child_id")
    ).distinct()
    declared = relations.join(ids, "child_id", "left_semi")
    per_version = declared.groupBy("parent_id", "version").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.max("detected_at").alias("last_detected"),
    )
    repo_names = (
        components.filter(F.col("ecosystem") == F.lit("github"))
        .join(declared.select(F.col("parent_id").alias("id")).distinct(), "id", "left_semi")
        .groupBy(F.col("id").alias("parent_id"))
        .agg(F.max("name").alias("repo_name"))
    )
    return per_version.join(repo_names, "parent_id", "left").select(
        "parent_id", "version", "repo_name", "sightings", "last_detected"
    )


def lookalike_packages(components: DataFrame, relations: DataFrame, times: int = 3) -> DataFrame:
    """Packages whose name is one typing slip away from one used ``times`` as much in the same registry.

    A slip inserts, drops or replaces a character or swaps two neighbours. Names
    one slip apart share a spelling once at most one character is dropped from
    each, so they meet on hashes of those spellings instead of in all pairs.
    """
    dependents = relations.groupBy(F.col("child_id").alias("id")).agg(F.count_distinct("parent_id").alias("dependents"))
    folded = F.lower("name")
    named = staged(
        component_latest_state(components).join(dependents, "id").select("id", "ecosystem", "name", folded.alias("folded"), "dependents"),
        "declared_packages",
    )
    dropped = F.expr("transform(sequence(0, length(folded)), i -> xxhash64(if(i = 0, folded, concat(left(folded, i - 1), substr(folded, i + 1)))))")
    spelt = named.withColumn("spelling", F.explode(F.array_distinct(dropped)))

    def side(prefix: str) -> DataFrame:
        return spelt.select("ecosystem", "spelling", *[F.col(c).alias(f"{prefix}_{c}") for c in ("id", "name", "folded", "dependents")])

    swapped = F.expr("""exists(sequence(1, length(suspect_folded)), i -> target_folded = concat(
        left(suspect_folded, i - 1), substr(suspect_folded, i + 1, 1), substr(suspect_folded, i, 1), substr(suspect_folded, i + 2)))""")
    edits = F.levenshtein("suspect_folded", "target_folded", 2)
    met = side("suspect").join(side("target"), ["ecosystem", "spelling"]).filter(
        (F.col("target_dependents") >= times * F.col("suspect_dependents")) & (F.col("suspect_folded") != F.col("target_folded"))
    )
    close = met.filter((edits == 1) | ((edits == 2) & (F.length("suspect_folded") == F.length("target_folded")) & swapped))
    return close.dropDuplicates(["suspect_id", "target_id"]).select(
        "suspect_id", "target_id", "ecosystem", "suspect_name", "target_name", "suspect_dependents", "target_dependents"
    )


def stale_gold_check(builds: DataFrame, components: DataFrame, relations: DataFrame, advisories: DataFrame) -> DataFrame:
    """Per gold table: loads that no successful build has read, the newest of them and the time of the last build."""
    silver = components.select("_dlt_load_id").union(relations.select("_dlt_load_id")).distinct()
    needed = {"dim_repository": silver, "dim_dependency": silver, "dim_advisory": advisories, "fact_vulnerability_scan": silver.union(advisories.select("_dlt_load_id"))}
    loads = reduce(DataFrame.union, [rows.select(F.lit(table).alias("table_name"), F.col("_dlt_load_id").alias("load_id")) for table, rows in needed.items()])
    built = builds.filter(F.col("status") == "success")
    seen = built.select("table_name", F.explode("load_ids").alias("load_id")).distinct()
    unseen = loads.filter(F.col("load_id").isNotNull()).distinct().join(seen, ["table_name", "load_id"], "left_anti")
    unseen = unseen.groupBy("table_name").agg(F.count(F.lit(1)).alias("unseen_loads"), F.max("load_id").alias("newest_unseen_load"))
    last = built.groupBy("table_name").agg(F.max("finished_at").alias("last_built_at"))
    tables = builds.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, needed))).alias("table_name"))
    count = F.coalesce("unseen_loads", F.lit(0)).cast("bigint")
    return tables.join(last, "table_name", "left").join(unseen, "table_name", "left").select(
        "table_name", "last_built_at", count.alias("unseen_loads"), "newest_unseen_load", (count > 0).alias("rebuild_due")
    )


# --- fact reports --------------------------------------------------------------------------


def repo_vulnerability_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("repo_id").agg(
        F.count_distinct("advisory_id").alias("advisories"),
        F.count_distinct("dependency_key").alias("packages"),
        F.count(F.lit(1)).alias("findings"),
        F.sum((F.col("has_patch") == 0).cast("int")).cast("bigint").alias("unpatched"),
        worst_severity().alias("worst_severity"),
        F.max("severity_score").alias("max_score"),
    )


def advisory_blast_radius(fact: DataFrame) -> DataFrame:
    return fact.groupBy("advisory_id").agg(
        F.count_distinct("repo_id").alias("repositories"),
        F.count_distinct("dependency_key").alias("dependencies"),
        F.count(F.lit(1)).alias("findings"),
        worst_severity().alias("worst_severity"),
        F.max("has_patch").cast("int").alias("patched"),
    )


def unpatched_findings(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("has_patch") == 0).groupBy("repo_id", "dependency_key", "advisory_id").agg(
        F.count(F.lit(1)).alias("rows"),
        worst_severity().alias("worst_severity"),
        F.max("detected_at").alias("last_detected"),
    )


def findings_by_day(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily findings by severity; the calendar is small and fixed in size, so it is broadcast."""
    days = F.broadcast(calendar.select("date_id", "day_name", "is_weekend"))
    return fact.join(days, "date_id").groupBy("date_id", "severity_label", "day_name", "is_weekend").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("repo_id").alias("repositories"),
        F.sum((F.col("has_patch") == 0).cast("int")).cast("bigint").alias("unpatched"),
    )


def top_vulnerable_dependencies(fact: DataFrame, top: int = 50) -> DataFrame:
    per_key = fact.groupBy("dependency_key").agg(
        F.count_distinct("repo_id").alias("repositories"),
        F.count_distinct("advisory_id").alias("advisories"),
        F.count(F.lit(1)).alias("findings"),
    )
    order = [F.desc("repositories"), F.desc("findings"), F.asc("dependency_key")]
    leaders = per_key.orderBy(*order).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "dependency_key", "repositories", "advisories", "findings",
    )


def scan_id_collisions(fact: DataFrame) -> DataFrame:
    grouped = fact.groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("dependency_key").alias("dependency_keys"),
        F.count_distinct("detected_at").alias("detected_times"),
        F.min("repo_id").alias("repo_id"),
    )
    return grouped.filter(F.col("rows") > 1).select("scan_id", "repo_id", "rows", "dependency_keys", "detected_times")


def ecosystem_exposure(dim_dep: DataFrame, matches: DataFrame, relations: DataFrame) -> DataFrame:
    """Per ecosystem: declared packages, those with an advisory, and repositories declaring those."""
    packages = dim_dep.groupBy("ecosystem").agg(F.count_distinct("dependency_id").alias("packages"))
    matched = matches.select("dependency_id", "ecosystem").distinct()
    matched_counts = matched.groupBy("ecosystem").agg(F.count(F.lit(1)).alias("matched_packages"))
    repos = (
        relations.select("child_id", "parent_id").join(matched, F.col("child_id") == matched["dependency_id"])
        .select("ecosystem", "parent_id").distinct()
        .groupBy("ecosystem").agg(F.count(F.lit(1)).alias("repositories"))
    )
    return packages.join(matched_counts, "ecosystem", "left").join(repos, "ecosystem", "left").select(
        "ecosystem",
        "packages",
        F.coalesce("matched_packages", F.lit(0)).cast("bigint").alias("matched_packages"),
        F.coalesce("repositories", F.lit(0)).cast("bigint").alias("repositories"),
    )


# --- sketches ------------------------------------------------------------------------------

RELATIVE_SD = 0.01


def approx_dependents_per_package(relations: DataFrame) -> DataFrame:
    """Estimate of distinct declaring repositories per package.

    The sketch starts small and grows with what it counts, as most packages have
    few dependents; 2**14 registers keep the relative deviation below 1%.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("parent_id", F.lit(14)))
    return relations.groupBy("child_id").agg(sketch.cast("double").alias("estimated_dependents"))


def approx_repos_per_advisory(fact: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """HyperLogLog++ estimate of distinct affected repositories per advisory."""
    return fact.groupBy("advisory_id").agg(
        F.approx_count_distinct("repo_id", rsd).cast("double").alias("estimated_repositories")
    )


def declaration_count_quantiles(counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of declarations per repository (rank error <= n/accuracy)."""
    q = F.percentile_approx("declarations", [0.5, 0.9, 0.99], accuracy)
    return counts.agg(F.count(F.lit(1)).alias("repositories"), q.alias("q")).select(
        "repositories",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitter_packages(relations: DataFrame, share: float = 0.01) -> DataFrame:
    """Packages holding at least ``share`` of all relation rows, with their counts.

    One aggregation over the relations (combined map-side) gives exact
    per-package counts; it is checkpointed, so the total comes from the
    aggregated rows and the raw table is read once.
    """
    from depradar.session import checkpoint_dir

    checkpoint_dir(relations.sparkSession)
    per_package = relations.groupBy("child_id").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = per_package.agg(F.sum("n")).first()[0] or 0
    return per_package.filter(F.col("n") >= F.lit(share * total)).select(
        "child_id", F.col("n").cast("double").alias("estimated_rows")
    )
