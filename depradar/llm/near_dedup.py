"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Each permutation of the shingle
hashes gives two signature values, the minimum and the maximum, so half as many
permutations are evaluated as with minima alone. Documents that agree in a band
of signature values meet in a bucket; there, signatures are compared to form
families of likely copies. Within a family, links are decided on the full
shingle sets.

At a likeness of 0.8, the chance that no band agrees is below one in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar.llm.clusters import Near, alike_in_buckets, linked_components
from depradar.llm.text import NON_SPACE, grams, mix, slices, staged, words

SHINGLE_WORDS = 5
THRESHOLD = 80
"""Least likeness of a link, in percent."""
_PERMUTATIONS, _ROWS = 75, 5
_VALUES = 2 * _PERMUTATIONS
_BANDS = _VALUES // _ROWS
_SLACK = 0.18
"""How far below the threshold an estimate may lie: over five standard deviations of ``_VALUES`` values."""
_FACTORS = np.random.default_rng(7).integers(1 << 62, 1 << 63, _PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer than ``size`` words is one shingle."""
    found = words(texts, NON_SPACE)
    every = grams(found.hashes, size)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= size:
            yield np.unique(every[a : b - size + 1])
        else:
            yield grams(found.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the shingle hashes under each permutation."""
    out = np.empty(_VALUES, np.uint64)
    for k, factor in enumerate(_FACTORS):
        moved = shingles * factor
        out[2 * k], out[2 * k + 1] = moved.min(), moved.max()
    return out


def _signatures(size: int):
    names = ["id", "n", "set_a", "set_b", "sketch", "buckets"]
    bands = np.arange(_BANDS, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                counts, keys, sketches, buckets = [], [], [], []
                for shingles in shingle_sets(part.column(1), size):
                    counts.append(len(shingles))
                    keys.append((int(shingles.sum()), int(mix(shingles.copy()).sum())))
                    if len(shingles):
                        values = mix(signature(shingles))
                        sketches.append((values & np.uint64(255)).astype(np.uint8).tobytes())
                        buckets.append(grams(np.append(values, np.uint64(0)), _ROWS)[: _BANDS * _ROWS : _ROWS] + bands)
                    else:
                        sketches.append(None)
                        buckets.append(np.zeros(0, np.uint64))
                sums = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
                offsets = np.cumsum([0, *map(len, buckets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), pa.array(counts, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array(sketches, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(buckets).view(np.int64))),
                    ],
                    names=names,
                )

    return run


def _likely(sketches: list[bytes], threshold: int) -> Near:
    """Signatures that agree in nearly ``threshold`` percent or more."""
    values = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), _VALUES)
    least = (threshold / 100 - _SLACK) * _VALUES
    return lambda i: np.flatnonzero((values == values[i]).sum(1) >= least)


def _linked(contents: list[bytes], threshold: int) -> Near:
    """Shingle sets alike by ``threshold`` percent or more."""
    sets = [np.frombuffer(s, np.uint64) for s in contents]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    wanted = np.zeros(len(distinct), bool)

    def near(i: int) -> np.ndarray:
        own = codes[starts[i] : starts[i] + sizes[i]]
        wanted[own] = True
        common = np.add.reduceat(wanted[codes], starts, dtype=np.int64)
        wanted[own] = False
        return np.flatnonzero(100 * common >= threshold * (sizes + sizes[i] - common))

    return near


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: int = THRESHOLD, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by links) and ``kept``.

    Two documents are linked if their shingle sets are alike by ``threshold``
    percent or more. Documents without words are linked with nothing. ``key``
    holds integers; rows with a NULL key are left out of groups and kept. Equal
    sets are compared once.
    """
    signed = staged(
        spark,
        docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
            _signatures(shingle_words), "id long, n long, set_a long, set_b long, sketch binary, buckets array<long>"
        ),
        "signatures",
    )
    known = signed.filter("n > 0 and id is not null")
    ids = known.groupBy("set_a", "set_b", "n").agg(F.min("id").alias("head"))
    heads = staged(spark, known.join(ids.select(F.col("head").alias("id")), "id", "left_semi").dropDuplicates(["id"]), "heads")

    def contents(rows: DataFrame) -> DataFrame:
        # Families grow with the corpus, so they are never broadcast: the join has one plan at every size.
        texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(rows.hint("merge"), "id")
        return texts.select("id", "text", "family").mapInArrow(_sets(shingle_words), "id long, content binary, family long")

    buckets = heads.select("id", F.explode("buckets").alias("bucket"))
    likely = alike_in_buckets(spark, buckets, heads, partial(_likely, threshold=threshold))
    found = linked_components(spark, likely, contents, partial(_linked, threshold=threshold))
    reached = found.select(F.col("node").alias("head"), "component")

    groups = ids.join(reached, "head", "left").select("set_a", "set_b", "n", F.coalesce("component", "head").alias("component_id"))
    out = signed.select("id", "n", "set_a", "set_b").join(groups, ["set_a", "set_b", "n"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                sets = pa.array([s.tobytes() for s in shingle_sets(part.column(1), size)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), sets, part.column(2)], names=["id", "content", "family"])

    return run
