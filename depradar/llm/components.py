"""Connected components of large graphs, and streaming over sorted groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar.llm.text import staged


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (``a``, ``b``: long) that is not the smallest of its component, with that smallest one.

    Alternates two star contractions until the edges stop changing; each step
    joins edges to the smallest neighbour of a node, found by an aggregation, so
    a node with many edges is never gathered in one task. Edges are written to
    shared storage after each round.
    """
    links = staged(spark, _down(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "components")
    before = None
    while (state := _fingerprint(links)) != before and state[0]:
        before = state
        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _down(both.join(near, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        links = staged(spark, _down(small), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _down(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("a") > F.col("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows with equal values in the first ``keys`` columns (integers without NULLs), one table a group."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy() for i in range(keys)]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        change[0] = last is not None and last != tuple(c[0] for c in columns)
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and (a or change[0]):
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Disjoint sets over the rows of one group."""

    def __init__(self, size: int) -> None:
        self.label = np.arange(size)

    def join(self, rows: np.ndarray) -> None:
        """Merge the sets of all ``rows``."""
        labels = np.unique(self.label[rows])
        if len(labels) > 1:
            self.label[np.isin(self.label, labels[1:])] = labels[0]
