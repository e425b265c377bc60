"""Language identification by compression.

Each language has a raw-content Zstandard dictionary made of its words. A text
is encoded once with every dictionary, and the language whose dictionary gives
the fewest bytes is chosen. Where the runner-up needs hardly more bytes, the
choice is marked as rejected.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depradar.llm.text import with_text_columns

UNDETERMINED = "und"
DICTIONARY_BYTES = 16_000
TRAINING_TEXTS = 2_000
"""Labelled texts sampled for each language; the rest of the labelled texts is not needed."""
MIN_MARGIN = 0.02
"""Least saving over the runner-up, as a share of the runner-up's bytes, for a choice to count as sure."""
_LEVEL = 6
_RUN_WORDS = 256
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def word_runs(text: str) -> Iterator[bytes]:
    """The text in lower case without digits and ASCII punctuation, in runs of words.

    A word that repeats within a run costs the same in every language, so each
    run holds its distinct words only.
    """
    words = text.lower().encode().translate(_LETTERS).split()
    for at in range(0, len(words), _RUN_WORDS):
        yield b" " + b" ".join(dict.fromkeys(words[at : at + _RUN_WORDS])) + b" "


def train_dictionaries(
    docs: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id", per_language: int = TRAINING_TEXTS
) -> dict[str, bytes]:
    """One dictionary for each non-NULL value of ``lang``, ordered by how common the language is.

    Built from at most ``per_language`` texts a language, picked by a hash of
    ``key``. Keys are picked first, without reading texts.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    order = Window.partitionBy(lang).orderBy(F.xxhash64(key), key)
    picked = labelled.select(lang, key).withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= per_language)
    sample = labelled.join(F.broadcast(picked.select(key).distinct()), key, "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[tuple[str, bytes]] = Counter()
        for batch in batches:
            for language, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for run in word_runs(value):
                    totals.update((language, w) for w in run.split())
        if totals:
            keys = list(totals)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys]), pa.array([k[1].decode() for k in keys]), pa.array(list(totals.values()), pa.int64())],
                names=["lang", "word", "n"],
            )

    counts = sample.select(lang, text).mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    common = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    spent = F.sum(F.octet_length("word") + 1).over(common.rowsBetween(Window.unboundedPreceding, 0))
    rows = counts.withColumn("spent", spent).filter(F.col("spent") < DICTIONARY_BYTES).orderBy("lang", F.desc("spent")).collect()
    words: dict[str, list[str]] = {language: [] for language in sorted(sizes, key=lambda k: (-sizes[k], k))}
    for row in rows:
        words[row.lang].append(row.word)
    return {k: f" {' '.join(v)} ".encode() for k, v in words.items() if v}


@lru_cache(maxsize=4)
def _encoders(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for language, content in dictionaries:
        made = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        made.precompute_compress(level=_LEVEL)
        out.append((language, zstandard.ZstdCompressor(level=_LEVEL, dict_data=made, write_content_size=False, write_dict_id=False)))
    return out


def classify(text: str | None, dictionaries: dict[str, bytes]) -> tuple[str, float, float]:
    """Language, score and margin of a text.

    The score is the chosen language's share when each byte saved against
    another language doubles the odds; the margin is the saving over the
    runner-up as a share of its bytes. Texts without a letter are
    undetermined. On equal sizes the commoner language of the training data wins.
    """
    if not text or not any(c.isalpha() for c in text) or not dictionaries:
        return UNDETERMINED, 0.0, 0.0
    encoders = _encoders(tuple(dictionaries.items()))
    runs = list(word_runs(text)) or [text.lower().encode()]
    sizes = [sum(len(encoder.compress(run)) for run in runs) for _, encoder in encoders]
    best = min(range(len(sizes)), key=sizes.__getitem__)
    rest = [s for i, s in enumerate(sizes) if i != best]
    score = 1 / (1 + math.fsum(2.0 ** max(sizes[best] - s, -1000) for s in rest))
    return encoders[best][0], score, (min(rest) - sizes[best]) / min(rest) if rest else 1.0


def identify_languages(
    spark: SparkSession, docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_margin: float = MIN_MARGIN
) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``sure`` (false where the margin is narrow).

    NULL texts and texts without a letter get the language ``und``, score 0 and
    are not sure. Whole texts are encoded. The dictionaries are broadcast; there
    is one of at most ``DICTIONARY_BYTES`` for each language.
    """
    shared = spark.sparkContext.broadcast(dictionaries)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [classify(t, shared.value) for t in texts.to_pylist()]
        return [
            pa.array([f[0] for f in found], pa.string()),
            pa.array([f[1] for f in found], pa.float64()),
            pa.array([f[0] != UNDETERMINED and f[2] >= min_margin for f in found], pa.bool_()),
        ]

    return with_text_columns(docs, text, "lang_pred string, score double, sure boolean", compute)


def fold(key: Column, folds: int = 3) -> Column:
    """Fold of a row by the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds
