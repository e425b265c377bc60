"""Shared text helpers: words as 64-bit hashes, computed for whole Arrow batches at once.

The per-row work of the corpus operators runs in ``mapInArrow`` over small
slices of a batch, so a task's memory is bounded by one slice (or by one text,
where a single text is larger than a slice).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from depradar.session import workspace

SLICE_BYTES = 4 << 20
"""Bytes of text handled at once by the batch helpers."""

_HASH_BYTES = 1 << 18
_MASK64 = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_GRAM = np.uint64(0xD6E8FEB86659FD93)

_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32

ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
"""Word bytes: ASCII letters and digits and every non-ASCII character."""
NON_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
"""Word bytes: everything but ASCII white space."""
TOKENS = np.where(ALPHANUMERIC, 1, np.where(NON_SPACE, 2, 0)).astype(np.uint8)
"""Words and runs of punctuation as separate tokens."""


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared workspace and read it back, which cuts its lineage."""
    path = workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Words(NamedTuple):
    """The words of a column of texts, in order, without text boundaries between them."""

    data: np.ndarray
    """UTF-8 bytes of all texts, one after the other."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    """Number of the first word of each text, and the total at the end."""

    def text(self, begin: int, end: int) -> bytes:
        """The words ``begin`` to ``end`` in ASCII lower case, separated by single spaces."""
        return b" ".join(self.data[s:e].tobytes().lower() for s, e in zip(self.starts[begin:end], self.ends[begin:end]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits, in place."""
    x ^= x >> np.uint64(32)
    x *= _GRAM
    x ^= x >> np.uint64(29)
    return x


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial base and of its inverse, modulo 2**64."""
    with np.errstate(over="ignore"):
        up = np.full(_HASH_BYTES + 1, _BASE, np.uint64)
        down = np.full(_HASH_BYTES + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        return np.cumprod(up), np.cumprod(down)


def _long_word(data: np.ndarray, letters: np.ndarray) -> int:
    up, _ = powers()
    total = 0
    for at in range(0, len(data), _HASH_BYTES):
        part = letters[data[at : at + _HASH_BYTES]].astype(np.uint64) + np.uint64(1)
        total += int((part * up[: len(part)]).sum()) * pow(_BASE, at, 1 << 64)
    return total & _MASK64


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray) -> np.ndarray:
    up, down = powers()
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        low = starts[a]
        b = int(np.searchsorted(ends, low + _HASH_BYTES, "right"))
        if b <= a:
            out[a] = _long_word(data[low : ends[a]], letters)
            a += 1
            continue
        part = letters[data[low : ends[b - 1]]].astype(np.uint64)
        part += np.uint64(1)
        part *= up[: len(part)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part)])
        s = starts[a:b] - low
        out[a:b] = (sums[ends[a:b] - low] - sums[s]) * down[s]
        a = b
    return mix(out)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offset of each text in them; NULL counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, at - at[0]


def words(column: pa.Array, classes: np.ndarray, ignore_case: bool = True) -> Words:
    """Split every text into its maximal runs of bytes of one class other than 0, and hash them, by default with ASCII case ignored."""
    data, offsets = utf8(column)
    inside = classes[data]
    begins, stops = inside > 0, inside > 0
    turns = inside[1:] != inside[:-1]
    begins[1:] &= turns
    stops[:-1] &= turns
    heads, tails = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    begins[heads] = inside[heads] > 0
    stops[tails] = inside[tails] > 0
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, _word_hashes(data, starts, ends, _LOWER if ignore_case else _SAME), np.searchsorted(starts, offsets))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, text boundaries ignored."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for j in range(1, n):
        out *= _GRAM
        out += hashes[j : j + count]
    return mix(out)


def whole(first: np.ndarray, n: int) -> np.ndarray:
    """For every gram of ``n`` words, whether it lies within one text."""
    total = int(first[-1])
    stop = np.repeat(first[1:], np.diff(first))
    return np.arange(n, total + 1) <= stop[: max(0, total - n + 1)]


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about ``size`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(edges[:-1], edges[1:]):
        yield batch.slice(a, b - a)


def with_text_columns(
    df: DataFrame,
    column: str,
    added: str,
    compute: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """``df`` with columns computed from the texts of ``column``.

    ``added`` is a DDL schema; ``compute`` maps a slice of texts to one array
    per added column. Columns of ``df`` with an added name are replaced.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new} - {column.lower()}
    fields = [f for f in df.schema if f.name.lower() not in taken]
    at = next(i for i, f in enumerate(fields) if f.name.lower() == column.lower())
    marked = [StructField(f"_{i}", f.dataType) for i, f in enumerate([*fields, *new])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                arrays = [*part.columns, *compute(part.column(at))]
                yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in marked])

    out = df.select(*[f"`{f.name}`" for f in fields]).mapInArrow(run, StructType(marked))
    keep = [(f"_{i}", f.name) for i, f in enumerate([*fields, *new]) if i != at or column.lower() not in {n.name.lower() for n in new}]
    return out.select(*[out[a].alias(b) for a, b in keep])
