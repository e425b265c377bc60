"""Packing of tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared document lengths). A document goes to the open sequence that fits it
best under all three, judged by the weighted norm of what would stay free or by
the weighted dot product of its size and what is free.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar.llm.text import staged, with_text_columns

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
"""Id appended to every document."""
WEIGHTS = (1.0, 0.5, 0.5)
"""What free tokens, places for documents and attention cost count when a sequence is chosen."""
GROUP_PIECES = 16_384
"""Pieces packed together by one task; each such group leaves a few sequences part-empty at most."""
PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """Encoder of a byte-level BPE given as the text of a ``tokenizers`` JSON file.

    Gives the ids of the ``tokenizers`` library, several times faster. Ids must
    follow the order of the merges. The file's added tokens, such as an end-of-text
    marker, keep their own ids where a text spells them out.
    """
    described = json.loads(vocabulary)
    model = described["model"]
    added = {t["content"]: t["id"] for t in described.get("added_tokens") or ()}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = [model["vocab"][a + b] for a, b in merges]
    if ids != sorted(ids):
        raise ValueError("the ids of this vocabulary do not follow the order of its merges")
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte for c in token) and token not in added}
    return tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_ids(text: str | None, encoding: tiktoken.Encoding) -> np.ndarray:
    """Ids of a text and the id that ends it; NULL counts as empty."""
    return np.append(np.asarray(encoding.encode_to_numpy(text or "", allowed_special="all"), "<u4"), np.uint32(END_OF_TEXT)).astype("<u4")


def tokenized_pieces(spark: SparkSession, docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS, text: str = "text") -> DataFrame:
    """``docs`` without the text, one row for each piece: ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document of at most ``capacity`` ids is one piece. A longer one is cut
    into full pieces, with the remainder first. The vocabulary file, of a few
    megabytes, is read by the Spark driver and broadcast.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoding = encoder(vocabulary.value)
        ends, rows = [0], []
        for value in texts.to_pylist():
            ids = token_ids(value, encoding)
            head = len(ids) % capacity or capacity
            edges = [0, *range(head, len(ids) + 1, capacity)]
            rows += [(i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]
            ends.append(len(rows))
        fields = [pa.array(c, f.type) for c, f in zip(zip(*rows), kind)]
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(kind)))]

    added = {"_pieces", "piece", "start", "length", "ids_crc32", text.lower()}
    out = with_text_columns(docs, text, f"_pieces {PIECES}", compute)
    return out.select(*[f"`{c}`" for c in out.columns if c.lower() not in added], F.inline("_pieces"))


def best_fit(lengths: np.ndarray, capacities: tuple[int, int, int], weights: tuple[float, float, float], rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, the longest placed first."""
    full = np.array(capacities, float)
    sizes = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / full
    if len(lengths) and (sizes > 1).any():
        raise ValueError("a piece is larger than a sequence")
    weight = np.array(weights)
    free = np.ones((max(1, len(lengths)), 3))
    used = np.zeros(len(free), np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    smallest = sizes.min(0) - 1e-12 if len(sizes) else None
    open_, count = np.zeros(0, np.int64), 0
    for step, i in enumerate(order):
        if step % 64 == 0 and len(open_):
            open_ = open_[(free[open_] >= smallest).all(1)]
        left = free[open_] - sizes[i]
        fits = np.flatnonzero((left >= -1e-12).all(1))
        if len(fits):
            cost = (left[fits] ** 2) @ weight if rule == "norm" else -(free[open_[fits]] * sizes[i]) @ weight
            chosen = open_[fits[np.argmin(cost)]]
        else:
            chosen, count = count, count + 1
            open_ = np.append(open_, chosen)
        free[chosen] -= sizes[i]
        sequence[i], offset[i] = chosen, used[chosen]
        used[chosen] += lengths[i]
    return sequence, offset


def pack(
    spark: SparkSession,
    pieces: DataFrame,
    tokens: int = SEQUENCE_TOKENS,
    documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = WEIGHTS,
    rule: str = "norm",
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``documents`` and ``attention`` default to what ``tokens`` allows anyway.
    Pieces are dealt at random to groups of about ``GROUP_PIECES``, each packed
    by one task; their number grows with the input. An empty table stays empty.
    """
    capacities = (tokens, documents or tokens, attention or tokens * tokens)
    pieces = staged(spark, pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    deal: Column = F.pmod(F.xxhash64("ids_crc32", "length", "start", *[c for c, t in pieces.dtypes if t in ("bigint", "int", "string")]), F.lit(groups))
    at = pieces.columns.index("length")

    def place(group: pa.Table) -> pa.Table:
        sequence, offset = best_fit(group.column(at).to_numpy(), capacities, weights, rule)
        first = group.column(len(group.columns) - 1).to_numpy() * (1 << 32)
        return group.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.withColumn("_group", deal).groupBy("_group").applyInArrow(place, f"{schema}, sequence_id long, offset long")
