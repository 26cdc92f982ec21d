"""Find license notices in texts by diagonal voting over word k-grams.

Each k-gram of a text that also stands in a template votes for a diagonal: its
place in the text less its place in the template.  Votes that agree are one
occurrence of the template; neighbouring diagonals belong to one occurrence in
which words were added or left out.  An occurrence counts if enough of the
template's words are in k-grams that voted for it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license by themselves; they count only word for word.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Opening words of common license texts and notices, their short names, and identifier lines of source files; a few words may differ.
NOTICES = [
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "gnu lesser general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("agpl", "under the terms of the gnu affero general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("bsd", "bsd 2 clause license"),
    ("bsd", "bsd 3 clause license"),
    ("mpl-2", "mozilla public license version 2 0"),
    ("mit", "spdx license identifier mit"),
    ("apache-2", "spdx license identifier apache"),
    ("bsd", "spdx license identifier bsd"),
    ("isc", "spdx license identifier isc"),
    ("gpl", "spdx license identifier gpl"),
    ("lgpl", "spdx license identifier lgpl"),
    ("agpl", "spdx license identifier agpl"),
    ("mpl-2", "spdx license identifier mpl"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
]
#: Words that make another license of a notice if they are added or left out after these.
QUALIFIERS = {
    "gnu": ["lesser", "library", "affero"],
    "attribution": ["noncommercial", "sharealike", "noderivatives"],
    "noncommercial": ["sharealike", "noderivatives"],
}


def words(text: Column) -> Column:
    """Lower-case words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATOR), "")


def gram_hashes(words: Column) -> Column:
    """The hash of the k-gram that starts at each word; the last words start none."""
    grams = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, GRAM)]))
    return F.slice(grams, 1, F.greatest(F.size(words) - (GRAM - 1), F.lit(0)))


def template_grams(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """One row per k-gram of each template: ``template``, ``label``, ``exact``, ``length``, ``place``, ``other``, ``gram``.

    ``other`` marks k-grams that a notice has at this place if it names another license.
    """
    rows = [(i, label, i < len(phrases), text) for i, (label, text) in enumerate([*phrases, *notices])]
    short = [text for _, _, _, text in rows if len(re.findall("[0-9a-z]+", text)) < GRAM]
    if short:
        raise ValueError(f"templates of fewer than {GRAM} words: {short}")
    others = []
    for i, label, exact, text in rows:
        known = re.findall("[0-9a-z]+", text)
        for place, word in enumerate(known[:-2] if not exact else []):
            qualifiers = QUALIFIERS.get(word, [])
            grams = {f"{word} {x} {after}" for x in qualifiers if x != known[place + 1] for after in (*known[place + 1 : place + 3], *qualifiers)}
            if known[place + 1] in qualifiers:
                grams.add(" ".join([word, *known[place + 2 : place + 4]]))
            others += [(i, label, exact, len(known) - GRAM + 1, place, True, gram) for gram in grams]
    columns = "template int, label string, exact boolean, length int, place int, other boolean, text string"
    return (
        spark.createDataFrame(rows, "template int, label string, exact boolean, text string")
        .withColumn("words", words(F.col("text")))
        .select("template", "label", "exact", (F.size("words") - GRAM + 1).alias("length"), F.posexplode(gram_hashes(F.col("words"))).alias("place", "gram"))
        .select("template", "label", "exact", "length", "place", F.lit(False).alias("other"), "gram")
        .unionByName(spark.createDataFrame(others, columns).withColumn("gram", gram_hashes(words(F.col("text")))[0]).drop("text"))
    )


def scan_licenses(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    least_share: float = 0.8,
    slack: int = 4,
) -> DataFrame:
    """Count license phrases and label each document with the licenses it names.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of a phrase, word for
    word), ``first_word`` and ``last_word`` (smallest and largest start of those
    places; null if none), ``base_labels`` (from phrases), ``labels`` (from phrases
    and notices) and ``score`` (the largest share of a template found).  Labels are
    sorted, distinct and comma-joined; none is an empty text.  Every row is
    returned, and rows that repeat a document get equal results.

    ``least_share`` is the share of a notice's words that must be in k-grams that
    vote for it, and ``slack`` the shift between diagonals that still belong
    together.  Where a qualifier was added or left out, the share of the
    notice's k-grams counts instead.
    """
    text_key = F.xxhash64("text")
    split = docs.select("doc_id", text_key.alias("text_key"), words(F.col("text")).alias("words"))
    grams = split.select("doc_id", "text_key", F.posexplode(gram_hashes(F.col("words"))).alias("at", "gram"))
    # The templates are arguments of this call, a few hundred k-grams.
    templates = F.broadcast(template_grams(docs.sparkSession, phrases, notices))
    place = ["doc_id", "text_key", "template"]
    votes = (
        grams.join(templates, "gram")
        .groupBy(*place, "label", "exact", "length", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set(F.when(~F.col("other"), F.col("place"))).alias("places"), F.bool_or("other").alias("other"))
    )
    order = Window.partitionBy(*place).orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(order) > slack)
    in_grams = F.array_distinct(F.flatten(F.transform("found", lambda place: F.sequence(place, place + (GRAM - 1)))))
    by_words = F.size(in_grams) / (F.col("length") + (GRAM - 1))
    spans = (
        votes.withColumn("span", F.sum(apart.cast("int")).over(order))
        .groupBy(*place, "label", "exact", "length", "span")
        .agg(F.min("diagonal").alias("start"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("found"), F.bool_or("other").alias("other"))
        .withColumn("share", F.when(F.col("exact") | F.col("other"), F.size("found") / F.col("length")).otherwise(by_words))
        .where((F.col("share") == 1) | (~F.col("exact") & (F.col("share") >= least_share)))
    )
    exact = F.col("exact")
    found = spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    counted = docs.select("doc_id", text_key.alias("text_key"), _count_words(F.col("text")).alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return counted.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _count_words(text: Column) -> Column:
    letters = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return F.coalesce(F.regexp_count(text, F.lit(letters)), F.lit(0)).cast("long")
