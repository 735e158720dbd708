"""Licence notices in texts, found by diagonal voting.

Every pair of neighbouring words in a text is joined by its hash to the places
where licence templates have the same pair.  Each hit votes for a diagonal, the
offset between text and template; diagonals that lie close together are one
occurrence with words left out or added.  It is verified by how much of the
template it covers and by the words that tell the licence from others.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Names of licences: label and words that stand in a row.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

_GNU = [("gpl", "General"), ("agpl", "Affero General"), ("lgpl", "Lesser General")]
_CREATIVE_COMMONS = [
    ("cc-by", "Attribution", "BY"),
    ("cc-by-sa", "Attribution-ShareAlike", "BY-SA"),
    ("cc-by-nc", "Attribution-NonCommercial", "BY-NC"),
    ("cc-by-nd", "Attribution-NoDerivatives", "BY-ND"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
]

# Notices that are recognised when most of their words occur in order: label,
# words that must all be there because other licences differ in them, notice.
NOTICES = [
    *(
        (label, f"GNU {name} Public License", notice.format(f"GNU {name} Public License"))
        for label, name in _GNU
        for notice in [
            "This work is licensed under the {}, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the {} "
            "as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
            "any later version.",
        ]
    ),
    ("apache", "Apache", "Licensed under the Apache License, Version 2.0."),
    (
        "apache",
        "apache.org",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License "
        "at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("mit", "MIT License", "Released under the MIT License."),
    (
        "mit",
        "free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    (
        "bsd",
        "Redistribution and use",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("mpl", "Mozilla Public License", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *(
        (label, f"{name} {version}", f"This work is licensed under a Creative Commons {name} {version} {kind} License.")
        for label, name, _ in _CREATIVE_COMMONS
        for version, kind in [("4.0", "International"), ("3.0", "Unported")]
    ),
    *(
        (label, f"CC {name} {version}", f"Licensed under CC {name} {version}.")
        for label, _, name in _CREATIVE_COMMONS[1:]
        for version in ["4.0", "3.0"]
    ),
    (
        "cc0",
        "waived all copyright",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights",
    ),
]

# Share of a notice's word pairs that an occurrence must cover.
MIN_COVERAGE = 0.7

# Words that may be left out or added between two parts of one occurrence.
MAX_SHIFT = 3

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Joins once with every text, and carries its number of words.
_EVERY_TEXT = -1


def words(text: Column) -> Column:
    """Words of a text: letters and digits, and everything beyond ASCII,
    without ASCII case.  None for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS)
    return F.filter(parts, lambda word: word != "")


def _pairs(words: str) -> Column:
    """(place, hash) of each pair of neighbouring words in an array column."""
    return F.expr(
        f"transform(slice({words}, 1, greatest(size({words}) - 1, 0)), "
        f"(word, i) -> struct(i AS place, xxhash64(word, {words}[i + 1]) AS pair))"
    )


def _templates(spark: SparkSession, phrases: list, notices: list) -> DataFrame:
    """A row per word pair of each template; a few hundred rows."""
    listed = [
        F.struct(
            F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"),
            F.lit(exact).alias("exact"), F.lit(own).alias("own"),
        )
        for i, (label, own, text, exact) in enumerate(
            [(label, text, text, True) for label, text in phrases] + [(*notice, False) for notice in notices]
        )
    ]
    # The places of the pairs that only this licence has.
    before = F.size(words(F.expr("substring_index(text, own, 1)")))
    own = F.sequence(before, before + F.greatest(F.size(words(F.col("own"))) - 2, F.lit(0)))
    pairs = (
        spark.range(1)
        .select(F.inline(F.array(*listed)))
        .withColumn("words", words(F.col("text")))
        .select(
            "template", "label", "exact", (F.size("words") - 1).alias("pairs"), own.alias("own"), F.inline(_pairs("words"))
        )
        .withColumnRenamed("place", "template_place")
    )
    every_text = spark.range(1).select(
        F.lit(_EVERY_TEXT).alias("template"),
        F.lit("").alias("label"),
        F.lit(True).alias("exact"),
        F.lit(0).alias("pairs"),
        F.array().cast("array<int>").alias("own"),
        F.lit(0).alias("template_place"),
        F.lit(_EVERY_TEXT).cast("bigint").alias("pair"),
    )
    return pairs.unionByName(every_text)


def scan_licenses(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str, str]] = NOTICES,
    min_coverage: float = MIN_COVERAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_words``, and ``found``, an array of
    licence mentions in order of place.

    Each mention has its ``label``, whether it is an ``exact`` phrase or a
    notice, its ``first_word`` and ``last_word`` in the text (from 0) and its
    ``coverage`` of the template.  Every place of a phrase is a mention of its
    own.  Phrases have two words at least.  ``notices`` are given as label, words
    that must all be there, and the whole notice, which has them once.  Null and empty texts have 0 words
    and no mentions; repeated rows are scanned and returned each.
    """
    spark = docs.sparkSession
    templates = F.broadcast(_templates(spark, phrases, notices))
    votes = (
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            words(F.col(text_column)).alias("words"),
        )
        .withColumn("size", F.struct(F.size("words").alias("place"), F.lit(_EVERY_TEXT).cast("bigint").alias("pair")))
        .select("row", "id", F.inline(F.concat(_pairs("words"), F.array("size"))))
        .join(templates, "pair")
    )
    diagonals = votes.groupBy(
        "row", "id", "template", "label", "exact", "pairs", "own", (F.col("place") - F.col("template_place")).alias("diagonal")
    ).agg(F.collect_set("template_place").alias("places"))
    # A phrase must be whole on its diagonal; one vote for a notice is chance.
    diagonals = diagonals.where(
        F.when(F.col("exact"), F.size("places") >= F.col("pairs")).otherwise(F.size("places") > 1)
    )
    by_diagonal = W.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -1_000_000).over(by_diagonal) > MAX_SHIFT)
    occurrences = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("occurrence", F.sum("apart").over(by_diagonal))
        .groupBy("row", "id", "template", "label", "exact", "pairs", "own", "occurrence")
        .agg(
            F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
            F.max(F.col("diagonal") + F.array_max("places") + 1).alias("last_word"),
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("covered"),
        )
        .withColumn("coverage", F.size("covered") / F.greatest("pairs", F.lit(1)))
        .where(F.col("exact") | ((F.col("coverage") >= min_coverage) & (F.size(F.array_except("own", "covered")) == 0)))
    )
    mention = F.struct("first_word", "last_word", "label", "exact", "coverage")
    is_text = F.col("template") == _EVERY_TEXT
    return occurrences.groupBy("row", "id").agg(
        F.max(F.when(is_text, F.col("first_word"))).cast("bigint").alias("n_words"),
        F.array_sort(F.collect_list(F.when(~is_text, mention))).alias("found"),
    ).select(F.col("id").alias(id_column), "n_words", "found")
