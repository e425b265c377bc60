"""Removal of lines that repeat across documents, edited copies included.

Lines within ``EDITS`` edits of each other are found by a segment join: a line
is cut into ``EDITS + 1`` segments, one of which every such copy holds unchanged
and nearly in place. Each line looks up its segments and those substrings of
its own that could be a segment of a shorter or equally long line. Lines that
meet are compared by a bit-parallel edit distance limited to the band that
``EDITS`` allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar.llm.clusters import Near, linked_components, met_in_buckets
from depradar.llm.text import slices, staged

EDITS = 2
MIN_CHARS = 20
"""Shorter lines repeat by nature and are left alone."""
CROWD = 64
"""Lines that are compared with each other without looking for further segments in common."""
SHORT = 8
"""Remainders up to this length are matched by leaving characters out, as segments of them say little."""


def line_id(line: str) -> int:
    """Signed 64-bit hash of a line."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(line.encode())).view(np.int64))


@lru_cache(maxsize=65536)
def probes(length: int, edits: int) -> tuple[tuple[int, int, int], ...]:
    """Substrings (begin, end, seed) a line of ``length`` characters looks up; the seed names segment and indexed length."""
    found = []
    for other in range(max(length - edits, edits + 1), length + 1):
        short, longer = divmod(other, edits + 1)
        gap, start = length - other, 0
        for i in range(edits + 1):
            size = short + (i > edits - longer)
            left, right = i, edits - i
            low, high = max(0, start - left, start + gap - right), min(length - size, start + left, start + gap + right)
            found += [(at, at + size, other * (edits + 1) + i) for at in range(low, high + 1)]
            start += size
    return tuple(found)


def edit_distance(a: str, b: str, most: int) -> int:
    """Edit distance of two strings, or ``most + 1`` if it is larger.

    One bit vector per distance covers the ``2 * most + 1`` diagonals that the
    limit allows, so a column costs a few operations on small integers however
    long the strings are.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > most:
        return most + 1
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    a, b = a[start:], b[start:]
    same = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), len(a))
    a, b = a[: len(a) - same], b[: len(b) - same]
    # reached[d] has bit k if the part of a so far turns into that of b on diagonal k - most with d edits.
    span = 2 * most + 1
    mask = (1 << span) - 1
    reached = [0] * (most + 1)
    for d in range(most + 1):
        reached[d] = ((1 << (d + 1)) - 1) << most & mask
    for i, x in enumerate(a):
        equal = 0
        for k in range(span):
            j = i + k - most
            if 0 <= j < len(b) and b[j] == x:
                equal |= 1 << k
        before = reached[:]
        reached[0] = before[0] & equal
        for d in range(1, most + 1):
            now = before[d] & equal | before[d - 1] | before[d - 1] >> 1
            reached[d] = (now | reached[d - 1] << 1 | reached[d - 1]) & mask
        if not reached[most]:
            return most + 1
    end = 1 << (len(b) - len(a) + most)
    return next((d for d in range(most + 1) if reached[d] & end), most + 1)


def _lines(texts: pa.Array, min_chars: int) -> set[str]:
    return {x for t in texts.to_pylist() if t for x in t.split("\n") if len(x) >= min_chars}


def _keyed(edits: int, min_chars: int):
    """Bucket keys of the distinct lines of each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                ids, ends, keys = [], [0], []
                for line in _lines(part.column(0), min_chars):
                    # The low byte of each character: equal characters stay equal, and lines are compared in full later.
                    folded = line.encode("utf-32-le")[::4]
                    ids.append(line_id(line))
                    keys += {xxhash.xxh3_64_intdigest(folded[a:b], seed) for a, b, seed in probes(len(folded), edits)}
                    ends.append(len(keys))
                buckets = np.array(keys, np.uint64).view(np.int64)
                owners = np.repeat(np.array(ids, np.int64), np.diff(ends))
                yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(owners)], names=["bucket", "id"])

    return run


def _contents(min_chars: int):
    """Distinct lines of each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                lines = list(_lines(part.column(0), min_chars))
                yield pa.RecordBatch.from_arrays([pa.array([line_id(x) for x in lines], pa.int64()), pa.array([x.encode() for x in lines], pa.binary())], names=["id", "content"])

    return run


def _variants(text: str, edits: int) -> set[str]:
    """``text`` and what is left of it without up to ``edits`` characters."""
    found = last = {text}
    for _ in range(edits):
        last = {t[:i] + t[i + 1 :] for t in last for i in range(len(t))}
        found = found | last
    return found


def _remainders(texts: list[str], begins: list[int], size: int) -> list[str]:
    """What is left of texts with an equal segment of ``size`` characters, without what all have next to it or at their ends."""
    left, right = [t[:a] for t, a in zip(texts, begins)], [t[a + size :] for t, a in zip(texts, begins)]

    def without_common(parts: list[str]) -> list[str]:
        for _ in range(2):
            n = len(commonprefix(parts))
            parts = [p[n:][::-1] for p in parts]
        return parts

    return [f"{a}\0{b}" for a, b in zip(without_common(left), without_common(right))]


def candidate_groups(texts: list[str], edits: int, crowd: int = CROWD, depth: int = 8) -> list[np.ndarray]:
    """Groups of numbers of texts, at least one of which holds both texts of each pair within ``edits`` edits.

    Texts that share a segment meet. Where more than ``crowd`` do, such as lines with one
    beginning, what remains of them without their common parts must share a segment again.
    Cutting an equal segment out of two copies leaves copies, so none is lost.
    """
    if len(texts) <= crowd or not depth:
        return [np.arange(len(texts))]
    keys, owners, begins, sizes = [], [], [], []
    for n, t in enumerate(texts):
        own = {hash((seed, t[a:b])): (a, b - a) for a, b, seed in probes(len(t), edits)} if len(t) > SHORT else {}
        if len(t) <= SHORT + edits:
            own.update(dict.fromkeys(map(hash, _variants(t, edits)), (0, 0)))
        keys += own
        owners += [n] * len(own)
        begins += [a for a, _ in own.values()]
        sizes += [size for _, size in own.values()]
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    sorted_keys = np.array(keys, np.int64)[order]
    edges = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1], [True]]))
    owner = np.array(owners)
    found, seen = [], set()
    shared = np.flatnonzero(np.diff(edges) > 1)
    for a, b in zip(edges[shared].tolist(), edges[shared + 1].tolist()):
        group = owner[order[a:b]]
        size = sizes[order[a]]
        if b - a > crowd and size > 1:
            rest = _remainders([texts[n] for n in group], [begins[x] for x in order[a:b]], size)
            mark = hash((group.tobytes(), *rest))
            if mark not in seen:
                seen.add(mark)
                found += [group[g] for g in candidate_groups(rest, edits, crowd, depth - 1)]
        else:
            found.append(group)
    return found


def near_lines(contents: list[bytes], edits: int) -> Near:
    """For a line's number, those of all lines within ``edits`` edits of it."""
    lines = [c.decode() for c in contents]
    groups = candidate_groups(lines, edits)
    member = np.concatenate([np.zeros(0, np.int64), *groups])
    group = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    order = np.argsort(member, kind="stable")
    first = np.searchsorted(member[order], np.arange(len(lines) + 1))

    def near(i: int) -> np.ndarray:
        met = np.unique(np.concatenate([[i], *(groups[g] for g in group[order[first[i] : first[i + 1]]])]))
        return np.array([j for j in met.tolist() if edit_distance(lines[i], lines[j], edits) <= edits])

    return near


def line_classes(spark: SparkSession, docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS, text: str = "text") -> DataFrame:
    """Lines (``line``, a hash) that are an edited copy of others, with the smallest hash of their class (``line_class``)."""
    texts = docs.select(text)

    def contents(rows: DataFrame) -> DataFrame:
        lines = texts.mapInArrow(_contents(min_chars), "id long, content binary")
        return lines.join(rows.hint("merge"), "id").dropDuplicates(["id"])

    likely = met_in_buckets(texts.mapInArrow(_keyed(edits, min_chars), "bucket long, id long"))
    found = linked_components(spark, likely, contents, partial(near_lines, edits=edits))
    return found.select(F.col("node").alias("line"), F.col("component").alias("line_class"))


def remove_repeated_lines(
    spark: SparkSession,
    docs: DataFrame,
    edits: int = EDITS,
    min_chars: int = MIN_CHARS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, with ``n_lines`` and ``n_removed``.

    Of each class of lines the first one stays, by ``key`` and position. A text
    that only repeats earlier lines ends up without any.
    Shorter lines than ``min_chars`` always stay, as do NULL texts and texts
    without repeats, which come back unchanged. Of repeated keys, all rows lose
    the lines that any of them repeats.
    """
    places = docs.select(F.col(key).cast("long").alias("_doc"), F.col(text).alias("text")).mapInArrow(_places(min_chars), "line long, doc long, at int")
    places = staged(spark, places, "line_places")
    classes = line_classes(spark, docs, edits, min_chars, text)
    placed = places.join(classes, "line", "left").select(F.coalesce("line_class", "line").alias("line_class"), "doc", "at")
    first = placed.groupBy("line_class").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = placed.join(first, "line_class").filter(F.struct("doc", "at") != F.col("first"))
    repeats = later.groupBy("doc").agg(F.sort_array(F.collect_set("at")).alias("_lines"))

    out = docs.join(repeats.withColumnRenamed("doc", "_doc").hint("merge"), F.col(key).cast("long") == F.col("_doc"), "left")
    removed = F.when(F.col("_lines").isNotNull(), F.size("_lines")).otherwise(0).cast("long")
    lines = F.split(text, "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_lines", i)), "\n")
    out = out.withColumns({"n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"), "n_removed": removed})
    return out.withColumn(text, F.when(F.col("n_removed") > 0, kept).otherwise(F.col(text))).drop("_doc", "_lines")


def _places(min_chars: int):
    """Every line with its document and position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                rows = [
                    (line_id(line), doc, at)
                    for doc, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                    if value and doc is not None
                    for at, line in enumerate(value.split("\n"))
                    if len(line) >= min_chars
                ]
                types = [pa.int64(), pa.int64(), pa.int32()]
                columns = zip(*rows) if rows else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["line", "doc", "at"])

    return run
