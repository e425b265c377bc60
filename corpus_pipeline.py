"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, root), with ``docs`` as the stage before it left
them and ``root`` the folder of input tables. Its result is written as Parquet
and read again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar.llm import decontaminate, line_dedup, near_dedup, packing, quality
from depradar.llm.jobs import good_labels
from depradar.llm.text import staged
from depradar.sources.tables import read_table

MOST_HIT = 0.5
"""A document with more than this share of its words in benchmark passages is removed as a whole."""


def _packed(docs: DataFrame) -> DataFrame:
    """Documents with all columns but id and text in one, so that no operator's columns can clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with ``n_chars`` as the length of the text as it now is."""
    length = F.length("text").cast("long").alias("n_chars")
    return found.select(*[c if c in ("doc_id", "text") else length if c == "n_chars" else F.col(f"_others.`{c}`") for c in docs.columns])


def select_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that importance resampling towards good labelled text selects; NULL texts are judged as empty ones."""
    model = quality.fit(spark, docs, good_labels(read_table(spark, root, "labels")))
    scores = staged(spark, quality.with_weights(spark, docs.select("doc_id", "text"), model).drop("text"), "quality_scores")
    least = quality.selection_threshold(scores)
    return _unpacked(quality.with_weights(spark, _packed(docs), model).filter(F.col("sampling_key") >= least), docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that repeat an earlier document's, and documents that have no text left by that; NULL texts stay."""
    found = line_dedup.remove_repeated_lines(spark, _packed(docs))
    return _unpacked(found.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")), docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies; documents without words, or without an id, stay."""
    kept = near_dedup.near_duplicates(spark, docs.select("doc_id", "text")).filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").select(*[f"`{c}`" for c in docs.columns])


def remove_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out of documents, and remove documents that mostly consist of them; NULL texts stay."""
    marked = decontaminate.mark_contamination(spark, _packed(docs), read_table(spark, root, "benchmark"))
    return _unpacked(decontaminate.cut_spans(marked.filter(F.col("n_hit") <= MOST_HIT * F.col("n_words"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(spark, packing.tokenized_pieces(spark, docs.select("doc_id", "text"), vocabulary))


STAGES = [
    ("quality selection", select_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, root), name.replace(" ", "_"))
    return docs
