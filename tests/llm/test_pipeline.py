"""Every pipeline stage on made-up odd rows: NULL, empty, repeated and very long texts, and columns named like an operator's own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

OWN = ["n_words", "n_hit", "n_lines", "n_removed", "log_weight", "sampling_key", "hit_items", "spans", "kept", "lang"]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A folder with a benchmark and labels for the made-up documents."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(1)
    item = " ".join(f"q{rng.randrange(900)}" for _ in range(30))
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 5 != 0, 0) for i in range(40)], "doc_id long, quality boolean, toxic int").withColumn(
        "quality", F.col("quality").cast("int")
    ).write.parquet(f"{folder}/labels.parquet")
    texts = ["\n".join(" ".join(f"w{rng.randrange(300)}" for _ in range(12)) for _ in range(6)) for _ in range(40)]
    texts += [texts[3], f"{texts[4]} {item}", item, None, "", " \n ", "one", " ".join(f"w{rng.randrange(300)}" for _ in range(120_000))]
    rows = [(i if i != 46 else None, t, len(t or ""), *["mine"] * len(OWN)) for i, t in enumerate(texts)]
    schema = ", ".join(["doc_id long", "text string", "n_chars long", *(f"{c} string" for c in OWN)])
    spark.createDataFrame([*rows, rows[7]], schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_clean_documents(spark, root, name, stage):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = stage(spark, docs, root)
    assert found.schema.simpleString() == docs.schema.simpleString()
    rows = found.collect()
    assert rows and all(r[c] == "mine" for r in rows for c in OWN)
    kept = {r.doc_id: r for r in rows}
    before = {r.doc_id: r.text for r in docs.collect()}
    if name != "quality selection":
        assert {5, 6, 8, 9, 43, 44} <= set(kept) and kept[43].text is None and kept[8].text == before[8]
    if name == "line dedup":
        assert 40 not in kept
    if name == "near-duplicate removal":
        assert 40 not in kept and len(rows) < docs.count()
    if name == "benchmark decontamination":
        assert 42 not in kept and kept[41].text.strip() == before[4].strip() and kept[41].n_chars == len(kept[41].text)
    empty = stage(spark, docs.limit(0), root) if name != "quality selection" else found.limit(0)
    assert empty.collect() == []


def test_documents_come_out_packed(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    packed = corpus_pipeline.pack_sequences(spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0
