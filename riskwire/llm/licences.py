"""Find licence notices in the paragraphs of documents.

A multinomial logistic regression over word n-grams gives each paragraph a licence
family or "unknown". It learns from the notices below, varied by leaving words out,
and from ordinary paragraphs of the corpus. The probability that a family needs is set
on ordinary paragraphs that took no part in training, and a prediction only stands
if the paragraph shares enough n-grams with a notice of that family, and one that only
this family has, such as its name.

Paragraphs are lines. Everything runs in Spark's built-in functions and its own
machine learning library.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, read_table

UNKNOWN = "unknown"
SAMPLE = 4_000
LEAST_SHARED = 0.5
MOST_FALSE = 0.001

# Usual wordings of licence notices, by family.
NOTICES = {
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version 3.",
             "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License.",
                   "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Released under the BSD License.", "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause"],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                 "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                 "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC0": ["Released under CC0 1.0.", "dedicated to the public domain under the Creative Commons CC0 1.0 Universal dedication",
            "SPDX-License-Identifier: CC0-1.0"],
    "EUPL": ["Licensed under the European Union Public Licence, Version 1.2.", "Licensed under the European Union Public License.",
             "Licensed under the EUPL.", "SPDX-License-Identifier: EUPL-1.2"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: GPL-2.0-only"],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "SPDX-License-Identifier: ISC"],
    "LGPL": ["This work is licensed under the GNU Lesser General Public License, version 3.",
             "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
            "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, Version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: Unlicense"],
    "reserved": ["All rights reserved.", "Copyright by the author. All rights reserved."],
}


@dataclass(frozen=True)
class LicenceModel:
    pipeline: PipelineModel
    families: list[str]
    least_probability: float


def _grams(paragraph: str) -> str:
    """SQL for the words and word pairs of a paragraph."""
    words = f"filter(split(lower({paragraph}), '[^\\\\p{{L}}0-9]+'), w -> w <> '')"
    return (f"transform(array({words}), w -> concat(w, zip_with(slice(w, 1, greatest(0, size(w) - 1)), "
            "slice(w, 2, greatest(0, size(w) - 1)), (a, b) -> concat(a, ' ', b))))[0]")


def paragraphs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``paragraph`` (line number from 0) and ``grams`` of lines with a word."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.col(text).cast("string"), "\n")).alias("paragraph", "line"))
    return lines.select("doc_id", "paragraph", F.expr(_grams("line")).alias("grams")).where(F.size("grams") > 0)


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    return spark.createDataFrame(rows, "family string, notice string")


def _templates(spark: SparkSession) -> DataFrame:
    """The notices with ``all`` their n-grams and those of their ``own`` that no other family has."""
    notices = _notices(spark).withColumn("all", F.array_distinct(F.expr(_grams("notice"))))
    grams = notices.select("notice", "family", F.explode("all").alias("gram"))
    own = grams.groupBy("gram").agg(F.min("family").alias("family"), F.max("family").alias("last")).where("family = last").select("gram", "family")
    own = grams.join(own, ["gram", "family"]).groupBy("notice").agg(F.collect_set("gram").alias("own"))
    return notices.join(own, "notice")


def fit_licences(docs: DataFrame, sample: int = SAMPLE) -> LicenceModel:
    """Fit on the notices and on paragraphs of up to ``sample`` documents.

    Sampled paragraphs with a word pair that opens or names a licence aren't used as
    ordinary ones. Without documents the notices alone train the model.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer

    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    notices = _templates(spark)
    whole = notices.select("family", "own", F.split("notice", " ").alias("w"))
    # Each notice counts whole and with any one word left out, unless that leaves another family's notice.
    varied = whole.select("family", "own", "w", F.explode(F.expr("sequence(0, size(w))")).alias("i"))
    varied = varied.select("family", "own", F.expr("array_join(if(i = 0, w, filter(w, (x, k) -> k <> i - 1)), ' ')").alias("line"))
    known = varied.select("family", "own", F.expr(_grams("line")).alias("grams")).where(F.arrays_overlap("own", "grams")).drop("own")
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    pairs = notices.select(F.explode(F.expr(f"filter({_grams('notice')}, g -> contains(g, ' '))")).alias("g")).distinct()
    telling = F.array(*[F.lit(r.g) for r in pairs.collect()])
    plain = (paragraphs(docs.join(F.broadcast(ids), "doc_id")).where(~F.arrays_overlap("grams", telling))
             .select(F.lit(UNKNOWN).alias("family"), "grams", (F.pmod(F.xxhash64("grams"), F.lit(3)) == 0).alias("held"))
             .orderBy(F.xxhash64("grams")).limit(3 * sample).checkpoint())
    families = [UNKNOWN, *sorted(NOTICES)]
    table = known.unionByName(plain.where("not held").drop("held")).withColumn(
        "label", F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1)
    words = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=2.0, vocabSize=1 << 14).fit(table)
    fitted = LogisticRegression(maxIter=40, regParam=1e-4, elasticNetParam=0.5, family="multinomial").fit(words.transform(table))
    pipeline = PipelineModel([words, fitted])
    scored = _probabilities(pipeline.transform(plain.where("held")))
    high = scored.agg(F.percentile_approx("probability", 1 - MOST_FALSE, 10_000)).first()[0]
    return LicenceModel(pipeline, families, max(0.5, high or 0.0))


def _probabilities(scored: DataFrame) -> DataFrame:
    """Add the likeliest family's number and probability, "unknown" left out."""
    from pyspark.ml.functions import vector_to_array

    chances = scored.withColumn("_v", vector_to_array("probability")).withColumn("_p", F.expr("slice(_v, 2, size(_v) - 1)"))
    return chances.withColumn("probability", F.array_max("_p")).withColumn("family_number", F.expr("array_position(_p, array_max(_p))")).drop("_v", "_p")


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """One row per paragraph with a licence notice.

    Returns ``doc_id``, ``paragraph``, ``family``, ``probability`` and ``shared``, the share of a
    notice's n-grams found in the paragraph. Null and empty texts have none.
    """
    found = _probabilities(model.pipeline.transform(paragraphs(docs))).where(F.col("probability") >= model.least_probability)
    names = F.array(*map(F.lit, model.families[1:]))
    found = found.withColumn("family", F.element_at(names, F.col("family_number").cast("int")))
    notices = _templates(docs.sparkSession).groupBy("family").agg(F.collect_list(F.struct("all", "own")).alias("notices"))
    return (found.join(F.broadcast(notices), "family")
            .withColumn("shared", F.expr("array_max(transform(notices, n -> if(arrays_overlap(n.own, grams), size(array_intersect(n.all, grams)) / size(n.all), 0)))"))
            .where(F.col("shared") >= LEAST_SHARED).select("doc_id", "paragraph", "family", "probability", "shared"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents."""
    docs = read_table(spark, tables_dir, "documents")
    return find_licences(docs, fit_licences(docs))
