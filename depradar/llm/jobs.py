"""One function per corpus job, ``job(spark, root)``, over a folder of input tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar.llm import decontaminate, html, language, licences, line_dedup, near_dedup, packing, pii, quality, vector_compression, warc
from depradar.llm.text import staged
from depradar.session import workspace
from depradar.sources.tables import read_table


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from two of three folds of the labelled ones; the third is ``held_out``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = language.fold(F.col("doc_id")) == 1
    dictionaries = language.train_dictionaries(docs.filter(~held_out))
    found = language.identify_languages(spark, docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked = decontaminate.mark_contamination(spark, docs, read_table(spark, root, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a likeness of 0.8 on pairs of words, one document of each kept."""
    return near_dedup.near_duplicates(spark, read_table(spark, root, "documents").select("doc_id", "text"), shingle_words=2)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document, cut and packed into training sequences of at most 2,048 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    pieces = packing.tokenized_pieces(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(spark, pieces)


def good_labels(labels: DataFrame) -> DataFrame:
    """Labelled documents as good (of high quality and not toxic) or not."""
    return labels.select("doc_id", (F.coalesce(F.col("quality") == 1, F.lit(False)) & ~F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("good"))


def quality_selection(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every document, and whether it is sampled."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality.fit(spark, docs, good_labels(read_table(spark, root, "labels")))
    scores = staged(spark, quality.with_weights(spark, docs, model).drop("text"), "quality_scores")
    return scores.withColumn("kept", F.col("sampling_key") >= quality.selection_threshold(scores))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of every document repeat an earlier one, and the hash and length of the text without them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = line_dedup.remove_repeated_lines(spark, docs)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return found.select("doc_id", "n_lines", F.col("n_removed").alias("n_repeated"), "n_removed", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), digest.alias("text_sha256"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence families stated in every document."""
    return licences.find_licences(spark, read_table(spark, root, "documents").select("doc_id", "text"))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data replaced by surrogates.

    The key comes from ``depradar.pii.key`` in the session; without it a fixed one
    for trials is used, which protects nothing.
    """
    key = spark.conf.get("depradar.pii.key", "trial")
    return pii.pseudonymise(read_table(spark, root, "documents").select("doc_id", "text"), key.encode())


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return html.main_text(spark, pages).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page into WARC archives, equal payloads once, and describe the records as read back."""
    pages = warc.with_revisits(read_table(spark, root, "pages"))
    records = warc.read_archives(warc.write_archives(spark, pages, workspace(spark, "archives")))
    revisit = F.col("record_type") == "revisit"
    return records.filter("is_last").select(
        "page_id",
        F.when(revisit, F.col("declared_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("declared_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding, with the error of all that share its label and a hash of the codebooks."""
    coded, codebooks = vector_compression.compress(spark, read_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    coded = staged(spark, coded, "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    found = coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")), "left")
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
