"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed; of each ``window`` consecutive
hashes the smallest is kept, the rightmost on ties, with its position. Two
texts that share a passage of at least ``gram + window - 1`` characters share a
fingerprint entry, and passages shorter than ``gram`` never match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from depradar.llm.text import mix, powers, slices

GRAM = 16
WINDOW = 8
SLICE_BYTES = 1 << 19
"""Bytes of text compared at once; the fingerprints of a text take several times its size."""
_LOW = np.uint64(0xFFFFFFFF)


def _gram_hashes(points: np.ndarray, gram: int) -> np.ndarray:
    up, down = powers()
    step = len(up) - 1 - gram
    out = []
    for at in range(0, len(points) - gram + 1, step):
        part = points[at : at + step + gram - 1].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[: len(part)])])
        out.append((sums[gram:] - sums[:-gram]) * down[: len(part) - gram + 1])
    return mix(np.concatenate(out))


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """Fingerprint of a text: (32-bit hash, position) pairs by position, packed as ``hash << 32 | ~position``.

    A text shorter than ``gram`` is hashed as a whole; NULL and empty texts have no entries.
    """
    points = np.frombuffer((text or "").encode("utf-32-le"), "<u4")
    if not len(points):
        return np.zeros(0, np.uint64)
    hashes = _gram_hashes(points, min(gram, len(points)))
    keys = (hashes >> np.uint64(32) << np.uint64(32)) | (_LOW - np.arange(len(hashes), dtype=np.uint64))
    window, span = min(window, len(keys)), 1
    while span * 2 <= window:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    if span < window:
        keys = np.minimum(keys[: len(keys) - (window - span)], keys[window - span :])
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])]


def positions(fingerprint: np.ndarray) -> np.ndarray:
    """Character positions of the fingerprint's entries."""
    return (_LOW - (fingerprint & _LOW)).astype(np.int64)


def encode(fingerprint: np.ndarray) -> str:
    """Sixteen hex digits for each entry: eight of its hash, eight of its position."""
    pairs = np.empty((len(fingerprint), 2), ">u4")
    pairs[:, 0] = fingerprint >> np.uint64(32)
    pairs[:, 1] = positions(fingerprint)
    return pairs.tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of distinct hashes that two fingerprints have in common (Dice); 1 for two empty ones."""
    x, y = np.unique(a >> np.uint64(32)), np.unique(b >> np.uint64(32))
    if not len(x) + len(y):
        return 1.0
    both = np.sort(np.concatenate([x, y]))
    return 2.0 * int((both[1:] == both[:-1]).sum()) / (len(x) + len(y))


def fingerprint_texts(df: DataFrame, column: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``df`` with a column ``fingerprint``; NULL texts count as empty."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: encode(winnow(t, gram, window)))

    return df.drop("fingerprint").withColumn("fingerprint", of(F.col(f"`{column}`")))


def compare_texts(df: DataFrame, text: str, others: list[str], gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint several texts of each row and compare the first with the others.

    The text columns are replaced by ``<name>_fingerprint`` each, and by
    ``near_<name>``, the likeness to ``text``, for each of ``others``. NULL texts
    count as empty; an empty table gives an empty result. A text that stands in
    neighbouring rows too is fingerprinted once.
    """
    texts = [text, *others]
    rest = [f for f in df.schema if f.name not in texts]
    added = [*[StructField(f"{c}_fingerprint", StringType()) for c in texts], *[StructField(f"near_{c}", DoubleType()) for c in others]]
    schema = StructType([*[StructField(f"_{i}", f.dataType) for i, f in enumerate(rest)], *added])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = lru_cache(maxsize=2 * len(texts))(lambda t: winnow(t, gram, window))
        for batch in batches:
            for part in slices(batch, len(rest), SLICE_BYTES):
                found = [[of(t.as_py()) for t in part.column(len(rest) + i)] for i in range(len(texts))]
                codes = [pa.array([encode(f) for f in column], pa.string()) for column in found]
                near = [pa.array([likeness(a, b) for a, b in zip(found[0], column)], pa.float64()) for column in found[1:]]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(rest)], *codes, *near], names=schema.names)

    out = df.select(*[f"`{f.name}`" for f in rest], *[f"`{c}`" for c in texts]).mapInArrow(compare, schema)
    return out.select(*[out[f"_{i}"].alias(f.name) for i, f in enumerate(rest)], *[out[f.name] for f in added])
