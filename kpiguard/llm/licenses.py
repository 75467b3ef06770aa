"""Find licence notices in documents with a trained paragraph classifier."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"
FEATURES = 1 << 14

# Wordings by which works name their licence, per licence family.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This software is released under the Apache 2.0 license",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GPL version 2",
    ],
    "LGPL": [
        "This work is licensed under the GNU Lesser General Public License, version 3",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Licensed under the LGPL version 3",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "Licensed under the AGPL version 3",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Released under the ISC License",
        "Licensed under the ISC License",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain",
        "Released under the Unlicense",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Released under the BSD 3-Clause License",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
    ],
    "Creative Commons": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 4.0",
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
}
DISTINCTIVE = ["Lesser", "Affero"]  # without these a notice is one of another family


@dataclass(frozen=True)
class LicenseModel:
    """Paragraph classifier, its classes by number, and the least probability at which a family is believed."""

    classifier: LogisticRegressionModel
    families: list[str]
    threshold: float


def words(text: Column) -> Column:
    """Lower-case words of ASCII letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")


def word_pairs(found: Column) -> Column:
    """Each word with the one after it; the last word alone."""
    return F.zip_with(found, F.slice(found, 2, F.greatest(F.size(found), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (line number from 0) and text of every line that is not blank."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    return lines.where(F.trim("text") != "")


def _notice_words(notice: str) -> list[str]:
    return re.findall("[a-z0-9]+", notice.lower())


def _notice_pairs(notice: str) -> list[str]:
    """The distinct word_pairs of a notice."""
    found = _notice_words(notice)
    return list(dict.fromkeys([*map(" ".join, zip(found, found[1:], strict=False)), found[-1]]))


def _telling_pairs(least_overlap: float) -> str:
    """Pattern that every lower-case text with least_overlap of any notice's word pairs matches; long pairs first."""
    chosen: set[str] = set()
    for notice in (n for texts in NOTICES.values() for n in texts):
        pairs = sorted(_notice_pairs(notice), key=lambda p: (-len(p), p))
        for pair in pairs:
            if len(set(pairs) - chosen) < least_overlap * len(pairs):
                break
            chosen.add(pair)
    return "(?<![a-z0-9])(?:" + "|".join(p.replace(" ", "[^a-z0-9]+") for p in sorted(chosen)) + ")(?![a-z0-9])"


def _wrapped(docs: DataFrame) -> DataFrame:
    """Lines that are not blank, each alone and joined with those that a notice may continue on.

    A line goes on with the next one when the words on both sides of the break follow
    each other in a notice, directly or with one word between them. block identifies
    lines that belong together, whole marks their joined text.
    """
    found = [_notice_words(n) for texts in NOTICES.values() for n in texts]
    follow = sorted({f"{a} {b}" for w in found for step in (1, 2) for a, b in zip(w, w[step:], strict=False)})
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    lines = rows.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    lines = lines.withColumn("words", words(F.col("text")))
    order = Window.partitionBy("row").orderBy("paragraph")
    across = F.concat_ws(" ", F.lag(F.element_at("words", -1)).over(order), F.element_at("words", 1))
    lines = lines.withColumn("starts", ~across.isin(follow)).where(F.trim("text") != "")
    lines = lines.withColumn("first", F.max(F.when(F.col("starts"), F.col("paragraph"))).over(order))
    blocks = lines.groupBy("row", "first").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("paragraph", "text", F.lit(False).alias("whole")))).alias("parts"))
    joined = F.struct(F.col("first").alias("paragraph"), F.array_join("parts.text", "\n").alias("text"), F.lit(True).alias("whole"))
    parts = F.when(F.size("parts") > 1, F.concat("parts", F.array(joined))).otherwise(F.col("parts"))
    return blocks.select("doc_id", F.struct("row", "first").alias("block"), F.explode(parts).alias("part")).select("doc_id", "block", "part.*")


def _vectors(rows: DataFrame) -> DataFrame:
    terms = rows.withColumn("terms", words(F.col("text"))).withColumn("terms", F.concat("terms", word_pairs(F.col("terms"))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(terms).drop("terms")


def fit_licenses(docs: DataFrame, copies: int = 40, ordinary: int = 4_000) -> LicenseModel:
    """Train the classifier on worn copies of the notices and on ordinary paragraphs.

    Each notice is repeated with a tenth of its words missing. Up to ordinary distinct
    paragraphs without the word licence, picked by hash from all documents, stand for
    the unknown class. A quarter of the rows is held back to calibrate the threshold,
    which lies between what ordinary paragraphs and notices reach.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *NOTICES]
    notices = spark.createDataFrame([(float(families.index(f)), n) for f, texts in NOTICES.items() for n in texts], "label double, text string")
    copied = notices.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    kept = F.filter(F.split("text", " "), lambda w, i: (F.pmod(F.xxhash64("copy", i, w), F.lit(10)) > 0) | w.isin(DISTINCTIVE))
    worn = copied.select("label", F.array_join(kept, " ").alias("text"), "copy")
    plain = (
        paragraphs(docs).where(~F.lower("text").rlike("licen[sc]e|copyright|permi")).select("text")
        .orderBy(F.xxhash64("text"), "text").limit(2 * ordinary).distinct().limit(ordinary)
        .select(F.lit(0.0).alias("label"), "text", F.pmod(F.xxhash64("text"), F.lit(copies)).cast("int").alias("copy"))
    )
    rows = _vectors(worn.union(plain)).checkpoint()
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=25).fit(rows.where("copy % 4 > 0"))
    if model.numClasses < len(families):
        return LicenseModel(model, families, 0.5)
    believed = F.array_max(F.slice(vector_to_array("probability"), 2, len(families)))
    reached = model.transform(rows.where("copy % 4 = 0")).select("label", believed.alias("p"))
    low, high = reached.agg(
        F.percentile(F.when(F.col("label") == 0, F.col("p")), F.lit(0.999)), F.percentile(F.when(F.col("label") > 0, F.col("p")), F.lit(0.02))
    ).first()
    return LicenseModel(model, families, min(0.9, max(0.3, ((low or 0.0) + (high or 1.0)) / 2)))


def find_licenses(docs: DataFrame, model: LicenseModel, least_overlap: float = 0.6) -> DataFrame:
    """Paragraphs that name a licence: doc_id, paragraph, family, probability, overlap and text.

    docs needs doc_id and text; other columns are ignored, null and blank texts have no
    paragraphs, repeated rows are reported each. A paragraph is a line, or several lines
    over which a notice is wrapped; its number is that of its first line. It counts when
    the classifier believes in a family at the model's threshold and at least
    least_overlap of the word pairs of one of the family's notices occur in it. Joined
    lines are reported instead of a single one if they hold more of a notice.
    """
    likely = docs.where(F.lower("text").rlike(_telling_pairs(least_overlap)))
    pairs = F.col("pairs")
    shared = lambda notice: F.size(F.array_intersect(F.array(*map(F.lit, _notice_pairs(notice))), pairs)) / len(_notice_pairs(notice))
    overlaps = F.array(*(F.array_max(F.array(*map(shared, NOTICES[f]))) for f in model.families[1:]))
    texts = _wrapped(likely).withColumn("pairs", word_pairs(words(F.col("text")))).withColumn("overlaps", overlaps).drop("pairs")
    scored = model.classifier.transform(_vectors(texts.where(F.array_max("overlaps") >= least_overlap))).where("prediction > 0")
    number = F.col("prediction").cast("int")
    scored = scored.select(
        "doc_id", "paragraph", F.element_at(F.array(*map(F.lit, model.families)), number + 1).alias("family"),
        F.array_max(vector_to_array("probability")).alias("probability"), F.element_at("overlaps", number).alias("overlap"), "text", "block", "whole",
    ).where((F.col("probability") >= model.threshold) & (F.col("overlap") >= least_overlap))
    block = Window.partitionBy("block")
    single = F.when(~F.col("whole"), F.col("overlap"))
    scored = scored.withColumns({
        "lines": F.count(single).over(block), "best": F.coalesce(F.max(single).over(block), F.lit(0.0)),
        "joined": F.coalesce(F.max(F.when(F.col("whole"), F.col("overlap"))).over(block), F.lit(0.0)),
    })
    better = (F.col("lines") < 2) & (F.col("joined") > F.col("best"))  # several lines with a notice each stay apart
    return scored.where(F.col("whole") == better).select("doc_id", "paragraph", "family", "probability", "overlap", "text")
