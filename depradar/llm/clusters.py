"""Exact similarity links between many items without comparing all pairs.

Items that share a bucket key meet, and short sketches can decide which of them
are likely to be linked; likely links make families. Each item's full content
is then sent once to its family, where links are decided exactly. Only enough
links to connect the linked items are returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar.llm.components import Forest, connected_components, sorted_groups
from depradar.llm.text import staged

BUCKET_ROWS = 4096
"""Items of a bucket compared in one block."""
FAMILY_BYTES = 12 << 20
"""Content of a family compared in one block."""

Near = Callable[[int], np.ndarray]
"""For an item's number, the numbers of the items near to it."""


def linked_components(spark: SparkSession, likely: DataFrame, contents: Callable[[DataFrame], DataFrame], linked: Callable[[list[bytes]], Near]) -> DataFrame:
    """Every item that is not the smallest of its component (``node``), with that smallest one (``component``).

    ``likely`` has the links (``a``, ``b``) to decide, or others that connect
    the same items. ``contents`` gets the items to compare (``id``, ``family``)
    and adds their ``content``. Large families are cut into blocks that meet in
    pairs, so a task holds two blocks at most.
    """
    families = connected_components(spark, likely)
    rows = families.select(F.col("node").alias("id"), F.col("component").alias("family"))
    rows = staged(spark, rows.union(rows.select("family", "family").distinct()), "families")
    members = staged(spark, contents(rows).select("id", "family", "content"), "family_members")
    sizes = members.groupBy("family").agg(F.ceil((F.sum(F.octet_length("content")) + 1) / FAMILY_BYTES).alias("blocks"))
    return connected_components(spark, _links(members.join(sizes, "family"), linked))


def alike_in_buckets(spark: SparkSession, buckets: DataFrame, sketches: DataFrame, alike: Callable[[list[bytes]], Near]) -> DataFrame:
    """Links (``a``, ``b``) between items of a bucket whose sketches are alike.

    ``buckets`` has a row (``bucket``, ``id``) for each key of an item and may
    repeat rows; ``sketches`` has ``id`` and ``sketch``. Large buckets are cut
    into blocks that meet in pairs.
    """
    crowded = staged(spark, _by_bucket(buckets).mapInArrow(_crowded, "bucket long, id long"), "crowded")
    sizes = crowded.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("blocks"))
    met = crowded.join(sizes, "bucket").join(sketches.select("id", F.col("sketch").alias("content")), "id")
    return _links(met.withColumnRenamed("bucket", "family"), alike)


def met_in_buckets(buckets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) from every item of a bucket to the smallest one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = first = None
        for batch in batches:
            if batch.num_rows:
                keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                starts = np.flatnonzero(np.concatenate([[keys[0] != bucket], keys[1:] != keys[:-1]]))
                heads = np.append(ids[starts], 0)[np.searchsorted(starts, np.arange(len(ids)), "right") - 1]
                if not len(starts) or starts[0]:
                    heads[: starts[0] if len(starts) else len(heads)] = first
                bucket, first = keys[-1], heads[-1]
                yield pa.RecordBatch.from_arrays([pa.array(ids[ids != heads]), pa.array(heads[ids != heads])], names=["a", "b"])

    return _by_bucket(buckets).mapInArrow(run, "a long, b long")


def _by_bucket(buckets: DataFrame) -> DataFrame:
    return buckets.select("bucket", "id").repartition("bucket").sortWithinPartitions("bucket", "id")


def _crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct rows of buckets with two items or more, from rows sorted by bucket and item."""
    held: np.ndarray | None = None
    shared = False
    for batch in batches:
        rows = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], 1)
        if held is not None:
            rows = np.concatenate([held, rows])
        if len(rows) > 1:
            rows = rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)])]
        if not len(rows):
            continue
        same = rows[1:, 0] == rows[:-1, 0]
        keep = np.concatenate([[shared], same]) | np.concatenate([same, [False]])
        # The last row waits for the next batch, which may hold its equals.
        held, shared = rows[-1:], bool(keep[-1])
        yield _rows(rows[:-1][keep[:-1]])
    if held is not None and shared:
        yield _rows(held)


def _rows(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], names=["bucket", "id"])


def _links(members: DataFrame, near: Callable[[list[bytes]], Near]) -> DataFrame:
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")), lambda j: j != own)
    pairs = F.transform(others, lambda j: F.least(j, own).cast("long") * (1 << 31) + F.greatest(j, own))
    meeting = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(pairs)
    dealt = members.select("family", F.explode(meeting).alias("pair"), "id", "content").repartition("family", "pair")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, waiting = [], [], 0
        for group in sorted_groups(batches, 2):
            if group.num_rows > 1:
                ids = group.column("id").to_numpy()
                label = _joined(len(ids), near(group.column("content").to_pylist()))
                _, first, inverse = np.unique(label, return_index=True, return_inverse=True)
                heads = ids[first[inverse]]
                a.append(ids[heads != ids])
                b.append(heads[heads != ids])
                waiting += len(a[-1])
            if waiting >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])
                a, b, waiting = [], [], 0
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return dealt.sortWithinPartitions("family", "pair", "id").mapInArrow(run, "a long, b long")


def _joined(size: int, near: Near) -> np.ndarray:
    """Set labels after joining each item with the items near to it.

    An item that is already in the first one's set needs no comparison of its
    own: every pair with an item outside that set is seen from the outside.
    """
    forest = Forest(size)
    for i in range(size):
        if i == 0 or forest.label[i] != forest.label[0]:
            forest.join(near(i))
    return forest.label
