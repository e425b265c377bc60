"""How many repositories depend on a repository, directly or through others.

The exact set of all dependents of every repository would take the square of the
graph's size. Instead, each repository has a sketch of the distinct ones that
lead to it. Sketches travel along the links until none grows any more. A pass
sends only sketches that grew in the last one, and stores only those that grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depradar.operators.crawl import prepare_graph
from depradar.session import workspace
from depradar.sources.storage import replace_table_counted, staged

SKETCH_BITS = 12
"""2**12 registers: a standard error of 1.6 %; a few hundred dependents are counted nearly exactly."""


def _size(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))


def reaching_sketches(links: DataFrame) -> DataFrame:
    """For every repository that is linked to, a sketch of all that lead to it over any number of links (``repository`` -> ``next``)."""
    spark = links.sparkSession
    where = workspace(spark, "dependents")
    grown = links.groupBy(F.col("next").alias("repository")).agg(F.hll_sketch_agg("repository", SKETCH_BITS).alias("sketch"))
    passes: list[str] = []
    while True:
        target, rows = replace_table_counted(grown.select("repository", "sketch", F.lit(len(passes)).alias("pass")), f"{where}/passes")
        if not rows:
            break
        passes.append(target)
        schema = "repository long, sketch binary, pass int"
        # The sketch of a repository is its last one; each contains those before.
        known = spark.read.schema(schema).parquet(*passes).groupBy("repository").agg(F.max_by("sketch", "pass").alias("sketch"))
        sent = spark.read.schema(schema).parquet(target).join(links, "repository").groupBy("next").agg(F.hll_union_agg("sketch").alias("more"))
        merged = F.hll_union("sketch", "more")
        grown = (
            known.join(sent, F.col("repository") == F.col("next"))
            .select("repository", "sketch", merged.alias("merged"))
            .filter(_size(F.col("merged")) > _size(F.col("sketch")))
            .select("repository", F.col("merged").alias("sketch"))
        )
    if not passes:
        return spark.createDataFrame([], "repository long, sketch binary")
    return known


def transitive_dependents(responses: DataFrame) -> DataFrame:
    """Direct and estimated total dependents of every repository that an accepted latest response names.

    A repository is never its own dependent: where it is in its own sketch, which adding it
    once more leaves as it is, it is taken off again.
    """
    graph = prepare_graph(responses, responses, workspace(responses.sparkSession, "dependency_graph"))
    links = staged(graph.links, "links")
    others = links.filter("repository <> next")
    direct = links.groupBy(F.col("next").alias("repository")).agg(F.sum((F.col("repository") != F.col("next")).cast("long")).alias("direct_dependents"))
    sketches = reaching_sketches(others)
    itself = others.select(F.col("next").alias("repository")).distinct().groupBy("repository").agg(F.hll_sketch_agg("repository", SKETCH_BITS).alias("own"))
    total = sketches.join(itself, "repository").select(
        "repository", (_size(F.col("sketch")) - (_size(F.hll_union("sketch", "own")) == _size(F.col("sketch"))).cast("long")).alias("total")
    )
    counted = direct.join(total, "repository", "left").join(graph.repositories.select("repository", "owner", "repo"), "repository")
    # An estimate can't be below what is counted exactly.
    estimate = F.greatest(F.coalesce("total", F.lit(0)), "direct_dependents").cast("double")
    return counted.select("owner", "repo", "direct_dependents", estimate.alias("estimated_dependents"))
