"""Removal of benchmark passages from training text.

Every run of ``SIZE`` words of a benchmark item is a window. The windows are
broadcast as a hash set, in blocks of a fixed number, and each document's word
runs are looked up in it. Hits are confirmed word by word, so a hash collision
never marks clean text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar.llm.text import ALPHANUMERIC, Words, grams, slices, staged, whole, with_text_columns, words

SIZE = 10
BLOCK_WINDOWS = 200_000
"""Windows broadcast at once; a larger benchmark takes several passes over the documents."""
_FILTER_BITS = 22
SPANS = "array<struct<first:int,last:int>>"


def benchmark_windows(benchmark: DataFrame, size: int = SIZE, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows with the ids of the items that hold them.

    An item of fewer than ``size`` words is one window; one without words has
    none. Items with a NULL id keep their windows but are not listed.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                found = words(part.column(1), ALPHANUMERIC)
                out: list[tuple] = []
                for name, a, b in zip(part.column(0).to_pylist(), found.first[:-1], found.first[1:]):
                    out += [(name, min(size, b - a), found.text(i, min(i + size, b))) for i in range(a, max(a + 1, b - size + 1)) if b > a]
                types = [pa.string(), pa.int32(), pa.binary()]
                columns = zip(*out) if out else [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["item", "n", "words"])

    rows = benchmark.select(F.col(item).cast("string"), text).mapInArrow(cut, "item string, n int, words binary")
    return rows.groupBy("n", "words").agg(F.sort_array(F.collect_set("item")).alias("items"))


class WindowSet:
    """Windows of a benchmark by hash, for each length in words."""

    def __init__(self, windows: list[tuple[int, bytes, list[str]]]) -> None:
        self.items = {w: items for _, w, items in windows}
        self.filters: dict[int, np.ndarray] = {}
        for n in sorted({n for n, _, _ in windows}):
            texts = pa.array([w.decode() for m, w, _ in windows if m == n], pa.string())
            marks = np.zeros(1 << _FILTER_BITS, bool)
            marks[self._slot(grams(words(texts, ALPHANUMERIC).hashes, n)[::n])] = True
            self.filters[n] = marks

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - _FILTER_BITS)

    def hits(self, found: Words) -> Iterator[tuple[int, int, list[str]]]:
        """First word, length and items of every window that occurs in the texts."""
        for n, marks in self.filters.items():
            maybe = marks[self._slot(grams(found.hashes, n))]
            for at in np.flatnonzero(maybe & whole(found.first, n)).tolist():
                items = self.items.get(found.text(at, at + n))
                if items is not None:
                    yield at, n, items


@lru_cache(maxsize=1)
def _window_set(shared: Broadcast) -> WindowSet:
    return WindowSet(shared.value)


def mark_contamination(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, size: int = SIZE, block: int = BLOCK_WINDOWS, text: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``hit_spans`` (first word, word after the last) and ``hit_items``.

    A word is hit if it lies in any occurrence of a benchmark window. NULL
    texts have no words. Without benchmark windows nothing is hit.
    """
    windows = staged(spark, benchmark_windows(benchmark, size), "benchmark_windows")
    blocks = max(1, -(-windows.count() // block))
    out = with_text_columns(docs, text, f"n_words long, hit_spans {SPANS}, hit_items array<string>", _marker(spark, windows, 0, blocks))
    for k in range(1, blocks):
        out = with_text_columns(out, text, f"_words long, _spans {SPANS}, _items array<string>", _marker(spark, windows, k, blocks))
        out = out.withColumns({"hit_spans": F.concat("hit_spans", "_spans"), "hit_items": F.array_union("hit_items", "_items")}).drop("_words", "_spans", "_items")
    return out.withColumn("hit_spans", merged("hit_spans")).withColumn(
        "n_hit", F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    )


def merged(spans: str) -> Column:
    """Overlapping and touching spans joined, in order."""
    return F.expr(f"""
        aggregate(array_sort({spans}), cast(array() as {SPANS}), (out, s) ->
          if(size(out) > 0 and element_at(out, -1).last >= s.first,
             concat(slice(out, 1, size(out) - 1),
                    array(named_struct('first', element_at(out, -1).first, 'last', greatest(element_at(out, -1).last, s.last)))),
             concat(out, array(s))))""")


def _marker(spark: SparkSession, windows: DataFrame, k: int, blocks: int):
    part = windows.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k)
    shared = spark.sparkContext.broadcast([(r.n, bytes(r.words), r["items"]) for r in part.collect()])
    schema = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = words(texts, ALPHANUMERIC)
        edges = np.zeros(len(found.hashes) + 1, np.int32)
        items: list[set[str]] = [set() for _ in range(len(texts))]
        for at, n, names in _window_set(shared).hits(found):
            edges[at] += 1
            edges[at + n] -= 1
            items[int(np.searchsorted(found.first, at, "right")) - 1].update(names)
        hit = np.cumsum(edges)[:-1] > 0
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        if hit.any():
            for i in np.flatnonzero(np.maximum.reduceat(np.append(hit, False), found.first[:-1]) & (np.diff(found.first) > 0)).tolist():
                a, b = found.first[i], found.first[i + 1]
                turns = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]])))
                spans[i] = [{"first": x, "last": y} for x, y in turns.reshape(-1, 2).tolist()]
        return [pa.array(np.diff(found.first), pa.int64()), pa.array(spans, schema), pa.array([sorted(s) for s in items], pa.list_(pa.string()))]

    return compute


def cut_spans(docs: DataFrame, text: str = "text", spans: str = "hit_spans") -> DataFrame:
    """``docs`` with the words of ``spans`` cut out of the text, up to the next word; other texts stay as they are."""
    hit = docs.filter(F.size(spans) > 0)
    clean = docs.filter(F.coalesce(F.size(spans), F.lit(0)) <= 0)

    @F.pandas_udf("string")
    def without(texts, marked):
        import pandas as pd

        out = []
        for value, cuts in zip(texts, marked):
            found = words(pa.array([value], pa.string()), ALPHANUMERIC)
            raw, kept, at = value.encode(), [], 0
            for cut in cuts:
                kept.append(raw[at : found.starts[cut["first"]]])
                at = found.starts[cut["last"]] if cut["last"] < len(found.starts) else len(raw)
            out.append(b"".join([*kept, raw[at:]]).decode())
        return pd.Series(out)

    return hit.withColumn(text, without(text, spans)).unionByName(clean)
