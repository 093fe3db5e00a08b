"""Find licence notices: a trained paragraph classifier over word pairs, confirmed by comparison with licence texts.

A paragraph is a line together with the lines it was wrapped into.  A sparse logistic regression over pairs of
neighbouring words is trained on the notices and clauses below, on parts of them, and on a sample of ordinary paragraphs
as the class "unknown".  Its weights form a small table.  Scoring is a join: every word pair of the corpus meets the
table, and the weights are added up for each paragraph.  Pairs without a weight drop out before anything is shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow.functions.binding import evaluated_once
from thesisflow.llm import tables

UNKNOWN = "unknown"
# Customary notices of each licence family, and the clauses that its text is known by.
NOTICES = {
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
        "Notwithstanding any other provision of this License, if you modify the Program, your modified version must "
        "prominently offer all users interacting with it remotely through a computer network an opportunity to receive "
        "the Corresponding Source"),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0",),
    "bsd": (
        "Use of this source code is governed by a BSD-style license", "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution"),
    "creative-commons": (
        "Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
        "work"),
    "eclipse": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0",),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"),
    "isc": (
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "lgpl": (
        "This work is licensed under the GNU Lesser General Public License, version 3",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation"),
    "mit": (
        "Released under the MIT License", "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software"),
    "mozilla": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at"),
    "reserved": ("All rights reserved",),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
        "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means"),
    "zlib": (
        "Released under the zlib License",
        "This software is provided 'as-is', without any express or implied warranty",
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original "
        "software"),
}
# Ordinary paragraphs that the classifier learns from, about, and the most characters of one of them.
ORDINARY = 4000
ORDINARY_CHARS = 2000
# Share of a notice's word pairs that a paragraph needs to confirm the family.
CONFIRMED = 0.6
# One in so many paragraphs, at most, may pass for a licence without reading like a notice.
PASSING = 1000
# A line break inside a paragraph: no sentence ends before it, and the text goes on in lower case (perhaps behind a
# comment sign) or the line before it is as long as lines wrapped at a fixed width.
WRAPPED = (r"\r?\n(?<=[^\s.!?:;]\r?\n)(?:(?=[ \t]*[#*/;%]*[ \t]*[a-z(])"
           r"|(?<=(?:^|\n)[^\n]{60,100}\n)(?=[ \t]*[#*/;%]*[ \t]*[A-Za-z]))")


def word_pairs(paragraph: Column) -> Column:
    """Pairs of neighbouring words, in lower case and without punctuation; numbers are all one word."""
    words = F.split(F.trim(F.regexp_replace(F.regexp_replace(F.lower(paragraph), "[0-9]+", " 0 "), "[^a-z0]+", " ")), " ")
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                      F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))


def notices(spark: SparkSession) -> DataFrame:
    """The notice texts: family, notice, pairs."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, notice string").withColumn(
        "pairs", F.array_distinct(word_pairs(F.col("notice"))))


def paragraphs(docs: DataFrame) -> DataFrame:
    """One row per paragraph with letters: doc_id, row (of the document), paragraph (its place in the text), text."""
    joined = F.regexp_replace("text", WRAPPED, " ")
    return (docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.posexplode(F.split(joined, "\n")).alias("paragraph", "text"))
            .filter(F.col("text").rlike(r"[A-Za-z]")))


def ordinary_paragraphs(docs: DataFrame, total: int) -> DataFrame:
    """Word pairs of about ``ORDINARY`` of the ``total`` paragraphs, from anywhere in the texts and unlike any notice.

    The pairs are bound to the chosen rows: as part of one condition, they would be made of every paragraph.
    """
    known = notices(docs.sparkSession).select(F.explode("pairs").alias("pair")).distinct().collect()
    every = F.split(F.lit("|".join(sorted(r.pair for r in known))), r"\|")
    chance = F.pmod(F.xxhash64("doc_id", "paragraph"), F.lit(1 << 40)) / (1 << 40)
    return (paragraphs(docs).filter(chance < ORDINARY / max(total, 1)).filter(F.length("text") <= ORDINARY_CHARS)
            .select(evaluated_once(word_pairs(F.col("text"))).alias("pairs"))
            .filter(F.size(F.array_intersect("pairs", every)) < 0.5 * F.size("pairs")))


def train(spark: SparkSession, ordinary: DataFrame) -> tuple[DataFrame, list[str], list[float]]:
    """Weights ``(pair, weights)``, the classes and their intercepts, learnt from the notices and ordinary paragraphs."""
    size = F.size("pairs")
    part = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), (size / 3).cast("int") + 1)),
                       lambda i: F.slice("pairs", i, F.ceil(size * 2 / 3).cast("int")))
    positive = notices(spark).select("family", F.explode(F.concat(F.array("pairs"), part)).alias("pairs"))
    classes = [UNKNOWN, *sorted(NOTICES)]
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")).cast("double") - 1
    rows = (positive.withColumn("weight", F.lit(20.0))
            .unionByName(ordinary.select(F.lit(UNKNOWN).alias("family"), "pairs", F.lit(1.0).alias("weight")))
            .withColumn("label", label))
    terms = CountVectorizer(inputCol="pairs", outputCol="features", binary=True).fit(positive)
    model = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, weightCol="weight",
                               maxIter=60).fit(terms.transform(rows))
    weights = model.coefficientMatrix.toArray().T.tolist()
    table = spark.createDataFrame([(pair, [float(x) for x in w]) for pair, w in zip(terms.vocabulary, weights) if any(w)],
                                  "pair string, weights array<double>")
    return table, classes, model.interceptVector.toArray().tolist()


def score(rows: DataFrame, weights: DataFrame, classes: list[str], intercepts: list[float]) -> DataFrame:
    """Most likely family of each paragraph ``(doc_id, row, paragraph, pairs)`` that has a weighted pair."""
    hits = (rows.select("doc_id", "row", "paragraph", F.explode(F.array_distinct("pairs")).alias("pair"))
            .join(F.broadcast(weights), "pair"))
    sums = [F.sum(F.col("weights")[i]).alias(f"w{i}") for i in range(len(classes))]
    odds = F.array(*[F.exp(F.least(F.lit(300.0), F.col(f"w{i}") + b)) for i, b in enumerate(intercepts)])
    return (hits.groupBy("row", "paragraph").agg(F.first("doc_id").alias("doc_id"), F.collect_set("pair").alias("pairs"), *sums)
            .withColumn("odds", odds).withColumn("total", F.aggregate("odds", F.lit(0.0), lambda a, x: a + x))
            .withColumn("best", F.array_position("odds", F.array_max("odds")).cast("int"))
            .select("doc_id", "row", "paragraph", "pairs", F.element_at(F.array(*map(F.lit, classes)), F.col("best")).alias("family"),
                    (F.array_max("odds") / F.col("total")).alias("probability"))
            .filter(F.col("family") != UNKNOWN))


def least_probability(found: DataFrame, total: int) -> float:
    """The probability from which a paragraph counts, set on the scores of all ``total`` paragraphs.

    No more than one in ``PASSING`` of them may count without reading like a notice.
    """
    unlike = found.filter(F.col("notice_share") < CONFIRMED)
    n = unlike.count()
    if n * PASSING <= total:
        return 0.5
    return max(0.5, min(0.95, unlike.agg(F.percentile_approx("probability", 1 - total / PASSING / n, 10000)).first()[0]))


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence notices in every paragraph of ``docs`` (doc_id, text).

    Null and empty texts hold none, repeated rows give their notices again, other columns are ignored, and an empty
    table gives an empty result.  Returns doc_id, paragraph (its place in the text from 0; blank lines count, wrapped
    lines do not), family, probability, notice_share (of the most similar notice's word pairs found in the paragraph)
    and confirmed.
    """
    docs, spark = docs.select("doc_id", "text"), docs.sparkSession
    total = paragraphs(docs).count()
    weights, classes, intercepts = train(spark, tables.stored(ordinary_paragraphs(docs, total), "licence_ordinary"))
    pairs = paragraphs(docs).select("doc_id", "row", "paragraph", word_pairs(F.col("text")).alias("pairs"))
    # Only pairs with a weight are left of a paragraph, so notices are compared by those as well.
    known = (notices(spark).select("family", "notice", F.explode("pairs").alias("pair"))
             .join(F.broadcast(weights), "pair").groupBy("family", "notice").agg(F.collect_set("pair").alias("pairs"))
             .groupBy("family").agg(F.collect_list("pairs").alias("notices")))
    share = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, F.col("pairs"))) / F.size(n)))
    found = tables.stored(
        score(pairs, weights, classes, intercepts).join(F.broadcast(known), "family").withColumn("notice_share", share)
        .select("doc_id", "paragraph", "family", "probability", "notice_share",
                (F.col("notice_share") >= CONFIRMED).alias("confirmed")), "licence_candidates")
    return found.filter(F.col("probability") >= least_probability(found, total))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in all documents."""
    return find_licences(tables.documents(spark, tables_dir))
