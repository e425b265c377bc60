"""Vector compression by product quantisation, trained by Lloyd's method on cover trees.

Components become integers and vectors are cut into parts, each with a codebook.
Vectors are held in blocks, and every block has a cover tree for each part. A
subtree is a range of the tree's points, so cumulative sums give its total. By
the triangle inequality a subtree whose centre is nearer to one entry than to any
other by more than twice its radius belongs to that entry as a whole; only the
other subtrees descend, at last to exact comparisons of single points.

Trees are built and stored once, and read again in every pass over the vectors. Of a
pass, only one total for each entry reaches the Spark driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from depradar.llm.text import staged

SCALE = 256
PARTS = 16
ENTRIES = 64
PASSES = 2
BLOCK_VECTORS = 16_384
LEAF_POINTS = 16


class CoverTree(NamedTuple):
    """Nodes level by level; each covers the points from ``begin`` to ``end`` within ``radius`` of its centre."""

    points: np.ndarray
    """Points in tree order."""
    order: np.ndarray
    """Number of each of them in the block."""
    center: np.ndarray
    radius: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    child: np.ndarray
    """First child of each node; its children follow each other."""
    children: np.ndarray


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b).astype(np.float64) ** 2).sum(axis=-1))


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each ``begin`` to its ``end``, one range after the other."""
    size = end - begin
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)


def _cover(points: np.ndarray, own: np.ndarray, owner: np.ndarray, center: np.ndarray, reach: float) -> np.ndarray:
    """For each point ``own``, a centre within ``reach``; the node's centre first, then points that no other covers.

    Points of one node (``owner``) follow each other; centres of a node are more than ``reach`` apart.
    """
    leader = center.copy()
    rest = np.flatnonzero(_distance(points[own], points[center]) > reach)
    while len(rest):
        heads = np.concatenate([[True], owner[rest[1:]] != owner[rest[:-1]]])
        nearest = own[rest[heads]][np.cumsum(heads) - 1]
        near = _distance(points[own[rest]], points[nearest]) <= reach
        leader[rest[near]] = nearest[near]
        rest = rest[~near]
    return leader


def cover_tree(points: np.ndarray) -> CoverTree:
    """Cover tree of one point or more; the reach of centres halves from level to level."""
    order = np.arange(len(points))
    levels = []
    center, begin, end = np.array([0]), np.array([0]), np.array([len(points)])
    reach, nodes = np.inf, 1
    while len(center):
        rows = _ranges(begin, end)
        owner = np.repeat(np.arange(len(center)), end - begin)
        radius = np.maximum.reduceat(_distance(points[order[rows]], points[center[owner]]), np.cumsum(end - begin) - (end - begin))
        split = (end - begin > LEAF_POINTS) & (radius > 0)
        reach = min(reach, radius[split].max(initial=0)) / 2
        open_rows = split[owner]
        rows, owner = rows[open_rows], owner[open_rows]
        own = order[rows]
        leader = _cover(points, own, owner, center[owner], reach)
        sort = np.lexsort((leader, owner))
        order[rows] = own[sort]
        leader, owner = leader[sort], owner[sort]
        first = np.flatnonzero(np.concatenate([[True], (leader[1:] != leader[:-1]) | (owner[1:] != owner[:-1])])) if len(rows) else np.zeros(0, int)
        children = np.bincount(owner[first], minlength=len(center))
        levels.append((center, radius, begin, end, nodes + np.cumsum(children) - children, children))
        nodes += len(first)
        center, begin = leader[first], rows[first]
        end = begin + np.diff(np.append(first, len(rows)))
    center, radius, begin, end, child, children = (np.concatenate(c) for c in zip(*levels))
    return CoverTree(points[order], order, points[center], radius, begin, end, child, children)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to each entry, in whole numbers."""
    return sum((points[:, j, None] - entries[None, :, j]) ** 2 for j in range(points.shape[1]))


def nearest_entries(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of the tree's points and the entry nearest to all of each range; the first of equally near ones."""
    found = []
    nodes = np.zeros(1, int)
    while len(nodes):
        squares = squared_distances(tree.center[nodes], entries)
        entry = squares.argmin(axis=1)
        two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(np.float64)) if len(entries) > 1 else np.array([[0, np.inf]])
        # The margin is far above the rounding of the roots.
        sure = (two[:, 1] - two[:, 0] > 2 * tree.radius[nodes] * (1 + 1e-9) + 1e-6 * (1 + two[:, 0])) | (tree.radius[nodes] == 0)
        found.append((tree.begin[nodes[sure]], tree.end[nodes[sure]], entry[sure]))
        nodes = nodes[~sure]
        leaves = nodes[tree.children[nodes] == 0]
        single = _ranges(tree.begin[leaves], tree.end[leaves])
        found.append((single, single + 1, squared_distances(tree.points[single], entries).argmin(axis=1)))
        nodes = _ranges(tree.child[nodes], tree.child[nodes] + tree.children[nodes])
    begin, end, entry = (np.concatenate(c) for c in zip(*found))
    return begin, end, entry


def entry_totals(tree: CoverTree, entries: np.ndarray) -> np.ndarray:
    """For each entry, the number of points nearest to it and their componentwise sum."""
    begin, end, entry = nearest_entries(tree, entries)
    counted = np.column_stack([np.ones(len(tree.points), np.int64), tree.points])
    sums = np.concatenate([np.zeros((1, counted.shape[1]), np.int64), np.cumsum(counted, axis=0)])
    totals = np.zeros((len(entries), counted.shape[1]), np.int64)
    np.add.at(totals, entry, sums[end] - sums[begin])
    return totals


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is neither NULL nor empty and holds only finite numbers."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.filter((F.size(column) > 0) & finite)


def _whole_numbers(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of integers, the components scaled and rounded down."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64)
    if len(flat) % len(vectors) or len(set(vectors.value_lengths().to_pylist())) > 1:
        raise ValueError("vectors differ in length")
    return flat.reshape(len(vectors), -1)


def _first_vectors(vectors: DataFrame, key: str, column: str, n: int) -> np.ndarray:
    """Vectors of the ``n`` smallest keys; of rows with one key the smallest vector, and NULL after all other keys."""
    keys = vectors.select(key).distinct().orderBy(F.col(key).asc_nulls_last()).limit(n)
    rows = vectors.select(F.col(key).alias("k"), F.col(column).alias("v"))
    chosen = rows.join(F.broadcast(keys), F.col("k").eqNullSafe(F.col(key)), "left_semi").groupBy("k").agg(F.min("v").alias("v"))
    found = chosen.orderBy(F.col("k").asc_nulls_last()).toArrow().column("v").combine_chunks()
    return _whole_numbers(found) if len(found) else np.zeros((0, 0), np.int64)


def _blocks(vectors: DataFrame, column: str, parts: int) -> DataFrame:
    """Vectors in blocks: all other columns as ``rows``, and a cover tree for each part as ``trees``."""
    others = [f for f in vectors.schema if f.name != column]
    held = StructType([StructField(f"_{i}", f.dataType) for i, f in enumerate(others)] + [StructField("_", StringType())])
    schema = StructType([StructField("rows", ArrayType(held)), StructField("trees", BinaryType())])

    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        points = _whole_numbers(table.column("v").combine_chunks())
        if points.shape[1] % parts:
            raise ValueError(f"vectors of {points.shape[1]} components can't be cut into {parts} parts")
        trees = pickle.dumps([cover_tree(p) for p in np.split(points, parts, axis=1)])
        rows = pa.StructArray.from_arrays([table.column(f.name).combine_chunks() for f in held], names=held.names)
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.array([trees], pa.binary())], names=["rows", "trees"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_back: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                held_back.append(batch.slice(at, BLOCK_VECTORS))
                if sum(b.num_rows for b in held_back) >= BLOCK_VECTORS:
                    yield block(held_back)
                    held_back = []
        if held_back:
            yield block(held_back)

    named = [F.col(f"`{f.name}`").alias(f"_{i}") for i, f in enumerate(others)]
    return vectors.select(*named, F.lit(None).cast("string").alias("_"), F.col(column).alias("v")).mapInArrow(build, schema)


def _updated(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the rounded-down mean of the parts nearest to it; unused entries stay."""
    parts, entries, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for trees in batch.column(0):
                held += np.stack([entry_totals(t, c) for t, c in zip(pickle.loads(trees.as_py()), codebooks)])
        slot = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(held.ravel()[slot])], names=["slot", "total"])

    sums = blocks.select("trees").mapInArrow(totals, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    held = np.zeros((parts, entries, width + 1), np.int64)
    held.ravel()[sums["slot"].to_numpy()] = sums["total"].to_numpy()
    count = held[:, :, :1]
    return np.where(count > 0, held[:, :, 1:] // np.maximum(count, 1), codebooks)


def compress(
    spark: SparkSession,
    vectors: DataFrame,
    key: str = "vec_id",
    column: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    passes: int = PASSES,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, component) that they refer to.

    Codebooks start as the vectors of the smallest keys and are improved by ``passes``
    rounds of Lloyd's method. Instead of ``column``, the result has ``code``, two hex
    digits for the entry of each part, and ``error``, the squared distance between the
    scaled vector and what its code stands for. Rows whose vector is NULL, empty or
    has a NULL or non-finite component are left out. Repeated rows stay, and other columns too,
    but for those named ``code`` or ``error``. Vectors of different lengths raise an error.
    """
    if entries > 256:
        raise ValueError("two hex digits hold 256 entries at most")
    vectors = usable(vectors, column)
    vectors = vectors.drop(*[c for c in vectors.columns if c.lower() in ("code", "error")])
    blocks = staged(spark, _blocks(vectors, column, parts), "vector_blocks")
    first = _first_vectors(vectors, key, column, entries)
    codebooks = first.reshape(len(first), parts, -1).transpose(1, 0, 2) if len(first) else np.zeros((parts, 0, 0), np.int64)
    for _ in range(passes if len(first) else 0):
        codebooks = _updated(blocks, codebooks)
    return _codes(blocks, [f for f in vectors.schema if f.name != column], codebooks), codebooks


def _codes(blocks: DataFrame, others: list[StructField], codebooks: np.ndarray) -> DataFrame:
    hex_digits = np.frombuffer(b"".join(b"%02x" % i for i in range(256)), "S2")
    fields = [*(StructField(f"_{i}", f.dataType) for i, f in enumerate(others)), StructField("code", StringType()), StructField("error", LongType())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                rows = batch.column(0).slice(at, 1).flatten()
                codes = np.empty((len(rows), len(codebooks)), np.int64)
                error = np.zeros(len(rows), np.int64)
                for part, (tree, entries) in enumerate(zip(pickle.loads(batch.column(1)[at].as_py()), codebooks)):
                    begin, end, entry = nearest_entries(tree, entries)
                    own = tree.order[_ranges(begin, end)]
                    codes[own, part] = np.repeat(entry, end - begin)
                    error[tree.order] += ((tree.points - entries[codes[tree.order, part]]) ** 2).sum(axis=1)
                text = hex_digits[codes].view(f"S{2 * len(codebooks)}").ravel().astype(str)
                yield pa.RecordBatch.from_arrays([*rows.flatten()[:-1], pa.array(text), pa.array(error)], names=[f.name for f in fields])

    coded = blocks.mapInArrow(encode, StructType(fields))
    return coded.select(*[F.col(f"_{i}").alias(f.name) for i, f in enumerate(others)], "code", "error")
