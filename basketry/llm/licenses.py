"""License scans with a positional index of rare notice words.

Every notice is indexed by its own rarest words and their positions. Where
several of them lie as far apart in a file as in the notice, they vote for it,
whatever else the file holds; the notice counts if its key phrases are in the
file too. Three fixed phrases are found on their own. Everything runs as DataFrame
expressions, over one scan of the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_table, stored

# Phrases that name a license by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Opening words of common public license notices: label, notice, phrases that must be there.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted free of charge",)),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License", ("apache license version 2",)),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ("for any purpose with or without fee is hereby granted",)),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2", ("gnu general public license version 2",)),
    ("gpl-3", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", ("gnu general public license", "either version 3 of the license")),
    ("gpl-2", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License", ("gnu general public license", "either version 2 of the license")),
    ("lgpl", "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", ("gnu lesser general public license",)),
    ("agpl-3", "modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation", ("gnu affero general public license",)),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license v 2",)),
    ("epl-2", "made available under the terms of the Eclipse Public License 2.0", ("eclipse public license",)),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution 4",)),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", ("creative commons attribution sharealike",)),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", ("creative commons attribution noncommercial",)),
    ("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)
# Words too common in any text to be looked up.
COMMON = frozenset("a and any are as at for in into is it may not of or that the this to under use with you".split())
# Rarest words looked up per notice, and how many of them must agree on a position.
LOOKED_UP = 10
MIN_ALIGNED = 3
MIN_SHARE = 0.6


def spaced(text: Column) -> Column:
    """Lower-cased words between single spaces; characters above ASCII belong to words."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", " ")), F.lit(" "))


def plain(notice: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in notice.lower()).split()


def _phrase_starts(phrase: str) -> Column:
    """Word positions where a phrase begins; the words are only walked where the text holds it."""
    first, *rest = phrase.split()

    def start(word: Column, at: Column) -> Column:
        same = reduce(lambda found, step: found & (F.get("words", at + step[0]) == step[1]), enumerate(rest, 1), word == first)
        return F.when(same, at)

    starts = F.filter(F.transform("words", start), lambda at: at.isNotNull())
    return F.when(F.contains("spaced", F.lit(f" {phrase} ")), starts).otherwise(F.array().cast("array<int>"))


def scan_words(docs: DataFrame) -> DataFrame:
    """Per row: its word count, fixed phrases by place, notice words by place, and key phrases."""
    vocabulary = sorted({word for _, notice, _ in NOTICES for word in plain(notice)} - COMMON)
    keys = sorted({phrase for *_, phrases in NOTICES for phrase in phrases})
    normal = docs.select(F.col("doc_id").cast("long").alias("doc_id"), spaced(F.col("text")).alias("spaced"))
    words = normal.withColumn("words", F.filter(F.split(F.trim("spaced"), " "), lambda word: word != ""))
    words = words.withColumn("known", F.array_intersect("words", F.array(*map(F.lit, vocabulary))))
    placed = F.filter(F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at"))), lambda x: F.array_contains("known", x["word"]))
    enough = F.size("known") >= MIN_ALIGNED
    return words.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        *[_phrase_starts(phrase).alias(f"starts_{n}") for n, phrase in enumerate(PHRASES)],
        "known",
        F.when(enough, placed).alias("placed"),
        F.when(enough, F.filter(F.array(*map(F.lit, keys)), lambda key: F.contains("spaced", F.concat(F.lit(" "), key, F.lit(" "))))).alias("keys"),
    )


def match_notices(scanned: DataFrame) -> DataFrame:
    """(row, notice_labels, aligned): notices whose rare words and key phrases a file holds."""
    spark = scanned.sparkSession
    files = {row.word: row.files for row in scanned.select(F.explode("known").alias("word")).groupBy("word").agg(F.count("*").alias("files")).collect()}
    postings = []
    for n, (_, notice, _) in enumerate(NOTICES):
        words = plain(notice)
        rarest = sorted(files.keys() & set(words), key=lambda word: (files[word], word))[:LOOKED_UP]
        postings += [(n, word, at) for at, word in enumerate(words) if word in rarest]
    if not postings:
        return spark.createDataFrame([], "row long, notice_labels array<string>, aligned double")
    index = spark.createDataFrame(postings, "notice int, word string, notice_at int")
    notices = spark.createDataFrame(
        [(n, label, len(plain(notice)), list(phrases)) for n, (label, notice, phrases) in enumerate(NOTICES)],
        "notice int, label string, length int, required array<string>",
    )
    # Only notices whose key phrases are in the file can count, so only their words are looked up.
    possible = scanned.filter("size(keys) > 0").join(F.broadcast(notices), F.size(F.array_except("required", "keys")) == 0)
    places = stored(
        possible.select("row", "notice", "label", "length", F.inline("placed"))
        .join(F.broadcast(index), ["notice", "word"])
        .withColumn("shift", F.col("at") - F.col("notice_at"))
    )
    votes = places.groupBy("row", "notice", "label", "length", "shift").agg(F.count_distinct("word").alias("agree")).filter(F.col("agree") >= MIN_ALIGNED)
    # The words that could have agreed are those in the stretch the notice would cover: parts of two blocks of its length.
    block = F.floor(F.col("shift") / F.col("length"))
    stretches = votes.withColumn("block", F.explode(F.array(block, block + 1)))
    near = places.select("row", "notice", "word", "at", F.floor(F.col("at") / F.col("length")).alias("block"))
    return (
        stretches.join(near, ["row", "notice", "block"])
        .filter((F.col("at") >= F.col("shift")) & (F.col("at") < F.col("shift") + F.col("length")))
        .groupBy("row", "notice", "label", "shift", "agree")
        .agg(F.count_distinct("word").alias("held"))
        .withColumn("aligned", F.col("agree") / F.col("held"))
        .filter(F.col("aligned") >= MIN_SHARE)
        .groupBy("row")
        .agg(F.collect_set("label").alias("notice_labels"), F.max("aligned").alias("aligned"))
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the licenses it names.

    Returns doc_id, n_words, n_base (places of the fixed phrases), first_word
    and last_word (smallest and largest such place, else null), base_labels,
    labels (with those of notices), and score: 1 with a fixed phrase, else the
    share of looked-up words that agree with the best notice, else 0. A null or
    empty text has no words; repeated rows are scanned each; an empty table
    gives an empty result; other columns are ignored.
    """
    scanned = stored(scan_words(docs))
    starts = [F.col(f"starts_{n}") for n in range(len(PHRASES))]
    base = F.array_compact(F.array(*[F.when(F.size(place) > 0, label) for place, label in zip(starts, PHRASES.values(), strict=True)]))
    none = F.array().cast("array<string>")
    return (
        scanned.join(match_notices(scanned), "row", "left")
        .withColumn("places", F.concat(*starts))
        .withColumn("base", base)
        .select(
            "doc_id",
            "n_words",
            F.size("places").cast("long").alias("n_base"),
            F.array_min("places").cast("long").alias("first_word"),
            F.array_max("places").cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union("base", F.coalesce("notice_labels", none))), ",").alias("labels"),
            F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("aligned", F.lit(0.0))).alias("score"),
        )
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Under which licenses does every document stand?"""
    return scan_licenses(read_table(spark, folder, "documents"))
