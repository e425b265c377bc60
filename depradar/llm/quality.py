"""Quality selection by importance resampling.

Two generative models of hashed words and word pairs are counted: one of target
text, known to be good, and one of all raw text. A document's importance weight
is the ratio of the two over the whole document, for its length, and again over
its least likely words and passage, so that a few bad words weigh as much in a
long document as in a short one. Text as likely as good text has weight 1.
Documents are sampled in proportion to their weights by adding Gumbel noise to
the logarithms and taking the top ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar.llm.text import TOKENS, slices, with_text_columns, words

SLOTS = 1 << 20
"""Hash slots of the models, half for words and half for word pairs."""
LABELLED = 20_000
"""Most labelled documents, of good and of bad ones each, that the target model and the cut-offs are fitted on."""
PASSAGE = 8
"""Tokens of a passage."""
SHARPNESS = 10.0
"""How fast a document's log weight falls per unit of log ratio below the cut-off."""
STEADY = 32
"""Tokens of no evidence that are added to each document, so that the ratio of a short one is not left to chance."""
_PRIOR = 1.0
_HALF = SLOTS // 2
_EVIDENCE = ("_whole", "_word", "_passage")


class QualityModel(NamedTuple):
    """What scoring needs: at most 1.5 times ``SLOTS`` ratios, whatever the size of the corpus."""

    by_count: np.ndarray
    """Log ratio of target to raw probability of each slot, counting every token."""
    by_document: np.ndarray
    """The same for words, counting documents that hold the word."""
    cuts: tuple[float, ...]
    """Least ratio of a good document as a whole, of its two least likely words, added up, and of its passages."""


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of every token and of the pair it ends, and the number of the first token of each text.

    The third and later copies of a token in a row share one pair slot, whatever
    the token, so that stuck text is recognised by its form.
    """
    found = words(texts, TOKENS)
    hashes = found.hashes
    single = hashes % np.uint64(_HALF)
    pair = np.full(len(hashes), _HALF + 1, np.uint64)
    pair[1:] += (hashes[1:] * np.uint64(3) + hashes[:-1]) % np.uint64(_HALF - 1)
    same = hashes[1:] == hashes[:-1]
    pair[2:][same[1:] & same[:-1]] = _HALF
    return single.astype(np.int64), pair.astype(np.int64), found.first


def slot_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Of each slot, how many tokens (``n``) and, for words, how many texts (``texts``) fall in it; slot -1 counts all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, texts, rows = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for part in slices(batch, 0):
                single, pair, first = features(part.column(0))
                tokens += np.bincount(single, minlength=SLOTS) + np.bincount(pair, minlength=SLOTS)
                held = np.unique(np.repeat(np.arange(len(first) - 1), np.diff(first)) * SLOTS + single)
                texts += np.bincount(held % SLOTS, minlength=SLOTS)
                rows += part.num_rows
        seen = np.flatnonzero(tokens)
        slots = np.append(seen, -1)
        n, held = np.append(tokens[seen], tokens.sum()), np.append(texts[seen], rows)
        for at in range(0, len(slots), 100_000):
            cut = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(slots[cut], pa.int32()), pa.array(n[cut]), pa.array(held[cut])], names=["slot", "n", "texts"])

    counted = docs.select(text).mapInArrow(count, "slot int, n long, texts long")
    return counted.groupBy("slot").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def _log_ratios(target: DataFrame, raw: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    counts = []
    for docs in (target, raw):
        table = slot_counts(docs, text).toArrow()
        both = np.zeros((2, SLOTS + 1))
        both[:, table.column("slot").to_numpy()] = table.column("n").to_numpy(), table.column("texts").to_numpy()
        counts.append(both)
    t, r = counts
    expected = r * (t[:, -1:] / np.maximum(r[:, -1:], 1))
    ratios = np.log((t + _PRIOR) / (expected + _PRIOR)).astype(np.float32)
    return ratios[0, :-1], ratios[1, :_HALF]


def evidence(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Log ratios per token of the whole text, of its two least likely words, added up, and of its least likely passage.

    One rare word can be chance; two different ones in a text rarely are. Texts
    without tokens have 0, and so has the second word of texts with only one.
    """
    single, pair, first = features(texts)
    sums = np.concatenate([[0.0], np.cumsum(model.by_count[single].astype(float) + model.by_count[pair])])
    stop = np.minimum(np.arange(len(single)) + PASSAGE, np.repeat(first[1:], np.diff(first)))
    out = np.zeros((len(texts), len(_EVIDENCE)))
    out[:, 0] = (sums[first[1:]] - sums[first[:-1]]) / (np.diff(first) + STEADY)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        ratio = model.by_document[single]
        owner = np.repeat(np.arange(len(some)), np.diff(first)[some])
        least = np.minimum.reduceat(ratio, first[some])
        word = np.empty(len(some), np.int64)
        found = np.flatnonzero(ratio == least[owner])
        word[owner[found]] = single[found]
        out[some, 1] = least + np.minimum.reduceat(np.where(single == word[owner], np.float32(0), ratio), first[some])
        out[some, 2] = np.minimum.reduceat(sums[stop] - sums[:-1], first[some])
    return out


def _with_evidence(spark: SparkSession, docs: DataFrame, model: QualityModel, text: str) -> DataFrame:
    shared = spark.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(column) for column in evidence(texts, shared.value).T.copy()]

    return with_text_columns(docs, text, ", ".join(f"{c} double" for c in _EVIDENCE), compute)


def _cut(good: np.ndarray, bad: np.ndarray) -> float:
    """Value below which bad documents outnumber lost good ones best, a good one counting three times."""
    if not len(good) or not len(bad):
        return float(good.min()) if len(good) else -np.inf
    at = np.unique(np.concatenate([good, bad]))
    lost = np.searchsorted(np.sort(good), at) / len(good)
    caught = np.searchsorted(np.sort(bad), at) / len(bad)
    return float(at[np.argmax(caught - 3 * lost)])


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", most: int = LABELLED) -> QualityModel:
    """Fit the models and cut-offs.

    ``labels`` has ``key`` and a boolean ``good``. At most ``most`` good and
    ``most`` bad documents are used, picked by a hash of the key; a quarter of
    them sets the cut-offs, the other good ones are the target text. All
    documents are the raw text. Without good documents nothing is cut off.
    """
    order = F.xxhash64(key)
    picked = [labels.filter(F.col("good") == g).select(key, "good").dropDuplicates([key]).orderBy(order, key).limit(most) for g in (True, False)]
    sample = docs.select(key, text).join(F.broadcast(picked[0].union(picked[1])), key)
    quarter = F.pmod(F.xxhash64(F.lit("cut"), key), F.lit(4)) == 0
    model = QualityModel(*_log_ratios(sample.filter(F.col("good") & ~quarter), docs, text), (-np.inf,) * len(_EVIDENCE))
    found = _with_evidence(spark, sample.filter(quarter), model, text).select("good", *_EVIDENCE).toPandas()
    good = found["good"].to_numpy(bool)
    return model._replace(cuts=tuple(_cut(found[c].to_numpy()[good], found[c].to_numpy()[~good]) for c in _EVIDENCE))


def with_weights(spark: SparkSession, docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """``docs`` with ``log_weight`` (0 for text as likely as the target, less for other text) and ``sampling_key``.

    The sampling key is the log weight plus Gumbel noise drawn from a hash of
    the key, so a rerun draws the same. NULL and empty texts have weight 1.
    """
    below = [F.least(F.lit(0.0), F.col(c) - F.lit(cut)) for c, cut in zip(_EVIDENCE, model.cuts) if np.isfinite(cut)]
    weight = F.lit(SHARPNESS) * sum(below, F.lit(0.0))
    uniform: Column = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 50)) + 0.5) / float(1 << 50)
    out = _with_evidence(spark, docs, model, text).withColumn("log_weight", weight).drop(*_EVIDENCE)
    return out.withColumn("sampling_key", F.col("log_weight") - F.log(-F.log(uniform)))


def top_k_threshold(scores: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a column of finite numbers, or minus infinity if there are at most ``k``.

    Narrows a histogram of 4,096 bins until one bin holds the value alone or
    with equals, so only bin counts reach the Spark driver.
    """
    low, high, n = scores.agg(F.min(column), F.max(column), F.count(column)).first()
    if n <= k:
        return float("-inf")
    if k <= 0:
        return float("inf")
    above = 0
    while low < high:
        width = (high - low) / 4096
        if low + width == low:
            break
        within = scores.filter(F.col(column).between(low, high))
        bin_ = F.least(F.floor((F.col(column) - low) / width), F.lit(4095))
        rows = within.groupBy(bin_.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        for row in rows:
            if above + row.n >= k:
                low, high = row.low, row.high
                break
            above += row.n
    return low


def selection_threshold(scores: DataFrame) -> float:
    """Sampling key from which on documents are kept.

    ``k`` is the sum of all weights, the number of documents that the target
    distribution supports. Documents that tie with the last one are kept too.
    """
    k = scores.agg(F.sum(F.exp("log_weight"))).first()[0]
    return top_k_threshold(scores, "sampling_key", round(k or 0))
