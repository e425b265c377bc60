"""Licence statements in text, found by a trained paragraph classifier.

Paragraphs (lines) are classified by a sparse logistic regression over hashed
word n-grams. It is trained on phrases of the templates below, on wording of
licences outside the families as a class of its own, and on ordinary paragraphs
of the corpus. A paragraph is taken for a licence statement if its probability
exceeds what ordinary held-out paragraphs reach. Its family is confirmed by
comparing it with the family's templates, and by the words that tell the family
from all other licences. It is ``unknown`` where that fails.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar.llm.text import staged

# Wording that identifies each licence family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "public-domain": ["This is free and unencumbered software released into the public domain.", "This work is dedicated to the public domain."],
    "reserved": ["All rights reserved.", "Copyright (c) the author. All rights reserved."],
}
NONE, UNKNOWN = "none", "unknown"

# Wording of licences outside the families.
OTHERS = [
    "Licensed under the Artistic License, Version 2.0.",
    "This software is provided 'as-is', without any express or implied warranty. Permission is granted to anyone to use this software for any purpose",
    "Licensed under CC BY-SA 4.0.",
    "Licensed under CC BY-ND 4.0.",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    "This work is licensed under the GNU Free Documentation License, version 1.3.",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Distributed under the Boost Software License, Version 1.0.",
    "Licensed under the European Union Public Licence, version 1.2.",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "The contents of this file are subject to the terms of the Common Development and Distribution License",
    "Released under the PostgreSQL License.",
    "You may not use this software without a commercial licence agreement.",
]

# Short names of licences, as standard identifiers and as commonly written.
NAMES = {
    "apache": ["Apache-2.0", "Apache"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause", "BSD"],
    "cc-by": ["CC-BY-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0"],
    "gpl": ["GPL-2.0", "GPL-3.0", "GPL"],
    "lgpl": ["LGPL-2.1", "LGPL-3.0", "LGPL"],
    "mit": ["MIT"],
    "mpl": ["MPL-2.0", "MPL"],
    "public-domain": ["CC0-1.0", "Unlicense"],
    UNKNOWN: ["AGPL-3.0", "Artistic-2.0", "BSL-1.0", "CC-BY-SA-4.0", "CDDL-1.0", "EPL-2.0", "EUPL-1.2", "ISC", "OFL-1.1", "Zlib"],
}
NOTICES = ["SPDX-License-Identifier: {}", "This project is {} licensed.", "Licensed under the {} license."]
"""Notices that name a licence in short."""
ORDINARY_PARAGRAPHS = 6_000
"""Most paragraphs of the corpus that the classifier is trained and calibrated on."""
FALSE_ALARMS = 0.002
"""Share of ordinary held-out paragraphs that may pass as licence statements."""
MIN_MATCH = 0.6
"""Share of a template's word pairs, or of the paragraph's, that confirms a family."""
LEAST_MATCH = 0.25
"""Share of a paragraph's words and word pairs that stand in some licence's wording; with less it is ordinary text after all."""
_SLOTS = 1 << 13


def with_grams(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the words and word pairs of a paragraph in lower case."""
    words = rows.withColumn("_words", F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    after = F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1)))
    pairs = F.filter(F.zip_with("_words", after, lambda a, b: F.concat(a, F.lit(" "), b)), lambda p: p.isNotNull())
    return words.withColumn(name, F.concat("_words", pairs)).drop("_words")


def _template_rows(spark: SparkSession) -> DataFrame:
    """Wording of every licence (``family``, ``template``) with its words and word pairs (``pairs``)."""
    rows = [(family, text) for family, texts in {**TEMPLATES, UNKNOWN: OTHERS}.items() for text in texts]
    rows += [(family, notice.format(name)) for family, names in NAMES.items() for name in names for notice in NOTICES]
    return with_grams(spark.createDataFrame(rows, "family string, template string"), "template", "pairs").withColumn("pairs", F.array_distinct("pairs"))


def _telling(templates: DataFrame) -> DataFrame:
    """Of each family, the words and word pairs that no other licence's wording has (``telling``), bare version numbers aside."""
    said = templates.select("family", F.explode("pairs").alias("gram")).filter(~F.col("gram").rlike(r"^(version |v )?\d+$"))
    owned = said.groupBy("gram").agg(F.collect_set("family").alias("families"))
    return owned.filter(F.size("families") == 1).groupBy(F.col("families")[0].alias("family")).agg(F.collect_list("gram").alias("telling"))


def _examples(spark: SparkSession) -> DataFrame:
    """Every run of at least five words, or the whole, of each template."""
    words = F.split("template", " ")
    n = F.size(words)
    runs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.greatest(n - 5, F.lit(0))),
            lambda a: F.transform(F.sequence(F.least(a + 5, n), n), lambda b: F.array_join(F.slice(words, a + 1, b - a), " ")),
        )
    )
    return _template_rows(spark).select("family", F.explode(F.array_distinct(runs)).alias("paragraph"))


def paragraphs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines of all texts that have a word (``doc_id``, ``at``, ``paragraph``)."""
    lines = docs.select(F.col(key).alias("doc_id"), F.posexplode(F.split(text, "\n", -1)).alias("at", "paragraph"))
    return lines.filter(F.col("paragraph").rlike(r"[\p{L}\p{N}]"))


def _probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the family of the highest probability and the probability of being a licence statement at all."""
    return model.transform(with_grams(rows, "paragraph", "grams")).drop("features", "rawPrediction")


def _chance(none: int) -> Column:
    return 1 - vector_to_array("probability")[none]


def train(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[PipelineModel, list[str], float]:
    """The classifier, its families by class number, and the probability from which a paragraph counts.

    Ordinary paragraphs come from documents picked by a hash of their key; those
    that share most word pairs with a template are left out.
    """
    families = [*TEMPLATES, UNKNOWN, NONE]
    number = F.array_position(F.array(*[F.lit(f) for f in families]), F.col("family")).cast("double") - 1
    picked = docs.select(key).distinct().orderBy(F.xxhash64(key), key).limit(ORDINARY_PARAGRAPHS // 10)
    ordinary = paragraphs(docs.join(F.broadcast(picked), key), key, text).limit(ORDINARY_PARAGRAPHS)
    known = F.lit(_template_rows(spark).agg(F.array_distinct(F.flatten(F.collect_list("pairs")))).first()[0])
    ordinary = staged(spark, with_grams(ordinary, "paragraph", "own"), "ordinary_paragraphs")
    ordinary = ordinary.filter(F.size(F.array_intersect("own", known)) < 0.5 * F.size("own")).select(F.lit(NONE).alias("family"), "paragraph")
    held_out = F.pmod(F.xxhash64("paragraph"), F.lit(4)) == 0
    rows = with_grams(_examples(spark).unionByName(ordinary.filter(~held_out)), "paragraph", "grams").withColumn("label", number)
    rows = staged(spark, rows.select("label", "grams").coalesce(8), "licence_examples")
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=_SLOTS, binary=True)
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=20).fit(hashing.transform(rows))
    model = PipelineModel([hashing, fitted])
    usual = _probability(model, ordinary.filter(held_out)).select(_chance(len(families) - 1).alias("p"))
    limit = usual.agg(F.percentile("p", F.lit(1 - FALSE_ALARMS))).first()[0]
    return model, families, max(0.5, limit or 0.0)


def find_licences(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``licences`` (sorted families), ``n_statements`` and the surest statement's ``score``.

    Documents without a licence statement, and those with NULL or empty texts,
    have an empty list, no statements and score 0. Rows with equal keys give one
    row.
    """
    model, families, limit = train(spark, docs, key, text)
    scored = _probability(model, paragraphs(docs, key, text)).withColumn("score", _chance(len(families) - 1)).filter(F.col("score") >= limit)
    guess = F.array(*[F.lit(f) for f in families])[F.col("prediction").cast("int")]
    templates = _template_rows(spark)
    known = F.lit(templates.agg(F.array_distinct(F.flatten(F.collect_list("pairs")))).first()[0])
    said = scored.select("doc_id", "at", "score", guess.alias("guess"), F.array_distinct("grams").alias("own"))
    said = said.filter(F.size(F.array_intersect("own", known)) >= LEAST_MATCH * F.size("own"))
    shared = F.size(F.array_intersect("own", "pairs"))
    match = F.greatest(shared / F.size("own"), shared / F.size("pairs"))
    confirmed = (match >= MIN_MATCH) & F.arrays_overlap("own", "telling")
    wording = templates.join(F.broadcast(_telling(templates)), "family").filter(F.col("family") != UNKNOWN)
    best = said.join(F.broadcast(wording), F.col("guess") == F.col("family"), "left").groupBy("doc_id", "at", "score", "guess").agg(F.max(confirmed).alias("confirmed"))
    sure = F.when(F.col("confirmed"), F.col("guess")).otherwise(UNKNOWN)
    found = best.groupBy("doc_id").agg(F.sort_array(F.collect_set(sure)).alias("licences"), F.count("*").alias("n_statements"), F.max("score").alias("score"))
    out = docs.select(F.col(key).alias("doc_id")).distinct().join(found.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return out.select(
        "doc_id",
        F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n_statements", F.lit(0)).cast("long").alias("n_statements"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
