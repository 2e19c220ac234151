"""Licence notices in documents, paragraph by paragraph.

A sparse logistic regression over single words and word pairs tells the licence family of
a paragraph. It is trained on well-known notices, whole and with some of their words left
out, and on ordinary paragraphs. A prediction counts if

- its probability is at least what notices reach whose gaps the model never saw, and
- the paragraph holds most of a notice of that family, and no more of any other family's.

Other paragraphs that speak of a licence are `unknown`: a notice of a family that is not
known here is never taken for a similar one.

A paragraph is a line, or several if a notice was wrapped: lines that go on without the
end of a sentence are joined where together they hold a longer notice than alone.

Few lines have anything to do with licences. They are found by rare words and word pairs,
chosen so that every text with most of a notice has at least one of them.

Everything runs as DataFrame expressions and Spark's own classifier.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored


# How short notices name a licence.
PHRASES = (
    "Licensed under {}.",
    "Released under {}.",
    "Available under {}.",
    "This work is licensed under {}.",
    "License: {}",
    "Publié sous licence {}.",
    "Lizenziert unter {}.",
    "Veröffentlicht unter der {}.",
    "Publicado bajo la licencia {}.",
)
# The names of each family.
NAMES = {
    "mit": ("the MIT License", "MIT-Lizenz"),
    "apache": ("the Apache License, Version 2.0", "Apache 2.0", "Apache-Lizenz 2.0"),
    "gpl": ("the GNU General Public License, version 3", "GPL-3.0", "GNU GPL 3"),
    "lgpl": ("the GNU Lesser General Public License, version 3", "LGPL-3.0", "GNU LGPL 3"),
    "agpl": ("the GNU Affero General Public License, version 3", "AGPL-3.0", "GNU AGPL 3"),
    "mpl": ("the Mozilla Public License, version 2.0", "MPL-2.0"),
    "bsd": ("the BSD 3-Clause License", "BSD-Lizenz"),
    "cc0": ("CC0 1.0", "the Creative Commons CC0 1.0 Universal Public Domain Dedication"),
    "cc-by": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "cc-by-sa": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by-nd": ("CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "cc-by-nc": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-nc-sa": ("CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    "cc-by-nc-nd": ("CC BY-NC-ND 4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
}
# Notices with a wording of their own.
SENTENCES = {
    "mit": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",),
    "apache": ("You may not use this file except in compliance with the License. You may obtain a copy of the License at",),
    "gpl": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",),
    "lgpl": ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",),
    "agpl": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "cc0": (
        "The person who associated a work with this deed has dedicated the work to the public domain by waiving all rights",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Tous droits réservés.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}
# Sentences with the same words that grant nothing.
OTHER_SENTENCES = (
    "A driving licence is required for this position.",
    "The hotel reserved a table for us in the public garden.",
    "You need the permission of your parents to travel.",
    "The new version of the software was released on Monday.",
    "The free copy of the work was sold in general stores.",
    "All rights and duties pass to the heirs.",
    "Tous droits de douane sont compris.",
    "Alle Rechte und Pflichten gehen auf die Erben über.",
    "Todos los derechos humanos son universales.",
)
UNKNOWN = "unknown"
FAMILIES = [*dict.fromkeys([*NAMES, *SENTENCES]), UNKNOWN]
# A paragraph with one of these, in lower case, is about a licence, even if it is like no notice.
CUES = (
    "license",
    "licence",
    "licencia",
    "lizenz",
    "permission",
    "permitted",
    "reserved",
    "redistribut",
    "copyright",
    "droits réservés",
    "rechte vorbehalten",
    "derechos reservados",
)
# Of every so many words, training notices leave one out.
DROPPED = 6
# At most so many lines of a corpus serve as ordinary paragraphs, and to tell rare words from common ones.
ORDINARY_PARAGRAPHS = 1000
CONFIRMED = 0.6
PASSING = 0.02


def notices() -> list[tuple[str, str]]:
    """(family, text) of every notice."""
    short = [(family, phrase.format(name)) for family, names in NAMES.items() for name in names for phrase in PHRASES]
    named = [(family, name) for family, names in NAMES.items() for name in names]
    return short + named + [(family, text) for family, texts in SENTENCES.items() for text in texts]


def about_license(text: Column | str, pattern: str | None = None) -> Column:
    """Whether a text has one of CUES, in upper or lower case, or a match of `pattern`."""

    def found(lower: Column) -> Column:
        cues = [F.contains(lower, F.lit(cue)) for cue in CUES]
        return reduce(Column.__or__, [*cues, lower.rlike(pattern)] if pattern else cues)

    # The text is put in lower case once, whatever is looked for.
    return F.get(F.transform(F.array(F.concat(F.lit(" "), F.lower(text))), found), F.lit(0))


def word_ngrams(text: Column) -> Column:
    """The single words and word pairs of a text, lower-cased and without punctuation."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))))


def _notice_ngrams(text: str) -> list[str]:
    """What `word_ngrams` gives for a notice."""
    words = re.findall(r"[^\W_]+", text.lower())
    return list(dict.fromkeys([*words, *map(" ".join, zip(words, words[1:]))]))


def telling_ngrams(frequency: Mapping[str, int]) -> set[str]:
    """Rare n-grams of which every text has one that has CONFIRMED of some notice's n-grams.

    `frequency` says how often n-grams occur; it decides which are chosen, never whether
    a text is found.
    """
    chosen = set()
    for _, text in notices():
        left = set(_notice_ngrams(text))
        size = len(left)
        while len(left) >= CONFIRMED * size:
            # A text without a word also lacks the pairs with it.
            lost = {n: {x for x in left if x == n or (" " not in n and n in x.split())} for n in left}
            best = min(sorted(left), key=lambda n: ((1 + 100 * frequency.get(n, 0)) / len(lost[n]), n not in chosen))
            chosen.add(best)
            left -= lost[best]
    return chosen


def _pattern(ngrams: set[str]) -> str:
    """A pattern for one of the n-grams after a space or other mark, in lower case.

    N-grams with the same first letter share a branch. Most places of a text fail at the
    mark already.
    """
    by_letter: dict[str, list[str]] = {}
    for ngram in sorted(ngrams):
        by_letter.setdefault(ngram[0], []).append(ngram[1:].replace(" ", r"[^\p{L}\p{N}]+"))
    branches = [f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items()]
    return rf"[^\p{{L}}\p{{N}}](?:{'|'.join(branches)})(?![\p{{L}}\p{{N}}])"


def _values(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """(family, text, label) for rows of family and text."""
    values = ", ".join(f"('{family}', '{text}', {FAMILIES.index(family)}D)" for family, text in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS notices(family, text, label)")


@dataclass(frozen=True)
class LicenseModel:
    """The classifier, the least probability at which it is believed, and the pattern of telling n-grams."""

    classifier: PipelineModel
    least: float
    pattern: str


def train_license_model(documents: DataFrame) -> LicenseModel:
    """Learn the notices, and ordinary paragraphs from at most ORDINARY_PARAGRAPHS lines of `documents`."""
    spark = documents.sparkSession
    lines = documents.select(F.explode(F.split("text", "\n")).alias("text")).where(F.length("text") > 0).limit(ORDINARY_PARAGRAPHS)
    lines = stored(lines.withColumn("ngrams", word_ngrams(F.col("text"))), "ordinary-paragraphs")
    known = [n for _, text in notices() for n in _notice_ngrams(text)]
    counted = lines.select(F.explode("ngrams").alias("ngram")).where(F.col("ngram").isin(sorted(set(known)))).groupBy("ngram").count()
    pattern = _pattern(telling_ngrams({r["ngram"]: r["count"] for r in counted.collect()}))

    gaps = F.explode(F.sequence(F.lit(0), F.lit(DROPPED)))
    thinned = _values(spark, [*notices(), *[(UNKNOWN, t) for t in OTHER_SENTENCES]]).withColumn("gap", gaps)
    thinned = thinned.withColumn("text", F.array_join(F.filter(F.split("text", " "), lambda w, i: i % DROPPED != F.col("gap")), " "))
    examples = thinned.select("family", "label", "gap", word_ngrams(F.col("text")).alias("ngrams")).where(F.size("ngrams") > 0)
    # Every second gap is kept out of training; the last one leaves notices whole.
    ordinary = lines.where(~about_license("text")).select(F.lit(UNKNOWN).alias("family"), F.lit(float(len(FAMILIES) - 1)).alias("label"), "ngrams")
    training = examples.where("gap % 2 = 0").drop("gap").union(ordinary)
    weights = training.groupBy("label").agg((100 / F.count("*")).alias("weight"))
    training = training.join(F.broadcast(weights), "label").coalesce(1).cache()
    classifier = Pipeline(
        stages=[
            HashingTF(inputCol="ngrams", outputCol="features", numFeatures=1 << 12, binary=True),
            LogisticRegression(weightCol="weight", family="multinomial", regParam=1e-3, elasticNetParam=0.5, maxIter=12),
        ]
    ).fit(training)
    training.unpersist()
    unseen = classifier.transform(examples.where((F.col("gap") % 2 == 1) & (F.col("family") != UNKNOWN))).where("prediction = label")
    least = unseen.agg(F.percentile(F.array_max(vector_to_array("probability")), PASSING)).first()[0]
    return LicenseModel(classifier, float(least or 1.0), pattern)


def _candidates(documents: DataFrame, pattern: str) -> DataFrame:
    """(block, paragraph, whole, text) for lines, and wrapped lines put together, that may be about a licence."""

    def starts_block(line: Column, before: Column) -> Column:
        apart = ~line.rlike(r"[\p{L}\p{N}]") | ~before.rlike(r"[\p{L}\p{N}]")
        return before.isNull() | apart | before.rlike(r"[.!?][\"')\]]*\s*$")

    # Each line is judged beside the one before; looking arrays up from within would repeat their work for every line.
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice("lines", F.lit(1), F.size("lines") - 1))
    starts = F.transform(F.zip_with("lines", before, starts_block), lambda new, i: F.when(new, i))
    blocks = (
        documents.select("doc_id", "text")
        .where(about_license("text", pattern))
        .select("doc_id", F.split("text", "\n", -1).alias("lines"))
        .withColumn("starts", F.array_compact(starts))
        .select("doc_id", "lines", "starts", F.posexplode("starts").alias("k", "first"))
        .select("doc_id", "first", F.expr("slice(lines, first + 1, coalesce(get(starts, k + 1), size(lines)) - first)").alias("lines"))
        .withColumn("block", F.monotonically_increasing_id())
    )
    lines = F.transform("lines", lambda x, i: F.struct((F.col("first") + i).alias("paragraph"), F.lit(False).alias("whole"), x.alias("text")))
    joined = F.array(F.struct(F.col("first").alias("paragraph"), F.lit(True).alias("whole"), F.array_join("lines", " ").alias("text")))
    return (
        blocks.select("doc_id", "block", F.explode(F.when(F.size("lines") > 1, F.concat(lines, joined)).otherwise(lines)).alias("part"))
        .select("doc_id", "block", "part.*")
        .where(about_license("text", pattern))
    )


def scan_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """(doc_id, paragraph, family, probability, overlap) for each paragraph about a licence.

    Paragraphs are the lines of a text, numbered from 0; a wrapped notice has the number of
    its first line. `overlap` is the share of the closest notice of the predicted family
    that the paragraph holds. A null or empty text has no paragraphs. Repeated rows repeat
    their findings. Other columns are ignored.
    """
    spark = documents.sparkSession
    found = _candidates(documents, model.pattern).withColumn("unit", F.monotonically_increasing_id())
    found = stored(found.withColumn("ngrams", word_ngrams(F.col("text"))), "licence-candidates")

    templates = _values(spark, notices()).withColumn("ngrams", word_ngrams(F.col("text"))).withColumn("size", F.size("ngrams"))
    templates = templates.select("text", "label", "size", F.explode("ngrams").alias("ngram")).withColumnRenamed("text", "notice")
    shares = (
        found.select("unit", F.explode("ngrams").alias("ngram"))
        .join(F.broadcast(templates), "ngram")
        .groupBy("unit", "label", "notice", "size")
        .agg(F.count("*").alias("held"))
        .withColumn("share", F.col("held") / F.col("size"))
        .groupBy("unit")
        .agg(
            F.max("share").alias("closest"),
            F.max(F.when(F.col("share") >= CONFIRMED, F.col("held"))).alias("evidence"),
            F.collect_set(F.struct("label", "share")).alias("shares"),
        )
    )
    compared = found.join(shares, "unit", "left")
    # Lines belong together if that way they hold a longer notice than any of them alone.
    block = Window.partitionBy("block")
    together = F.max(F.when(F.col("whole"), F.col("evidence"))).over(block)
    alone = F.max(F.when(~F.col("whole"), F.col("evidence"))).over(block)
    wrapped = F.coalesce(together > F.coalesce(alone, F.lit(0)), F.lit(False))
    compared = compared.withColumn("wrapped", wrapped).where("whole = wrapped")

    scored = model.classifier.transform(compared).withColumn("probability", F.array_max(vector_to_array("probability")))
    own = F.array_max(F.transform(F.filter("shares", lambda s: s["label"] == F.col("prediction")), lambda s: s["share"]))
    scored = scored.withColumn("overlap", F.coalesce(own, F.lit(0.0)))
    confirmed = (F.col("probability") >= model.least) & (F.col("overlap") >= CONFIRMED) & (F.col("overlap") >= F.col("closest"))
    families = F.array(*[F.lit(f) for f in FAMILIES])
    return (
        scored.withColumn("confirmed", F.coalesce(confirmed, F.lit(False)))
        .where(F.col("confirmed") | about_license("text"))
        .select(
            "doc_id",
            "paragraph",
            F.when(F.col("confirmed"), F.get(families, F.col("prediction").cast("int"))).otherwise(UNKNOWN).alias("family"),
            "probability",
            "overlap",
        )
    )
