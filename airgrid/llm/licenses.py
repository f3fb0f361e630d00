"""Finds licence statements and notices in documents by voting along diagonals.

All rolling three-word hashes of the documents are joined with the places of the same three
words in the templates.  Matches of one copied passage lie on one diagonal: document position
minus template position.  Neighbouring diagonals are merged (a word added or left out shifts the
rest by one).  A merged span is verified: it counts if matches that follow one another in
document and template cover enough of the template.  Short phrases must be matched in full, on one diagonal.

Only built-in Spark functions run, on all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.llm.phrases import text_table, whole_windows, with_window_hashes, words_between

GRAM_WORDS = 3
#: Words moved or changed inside a notice that still leave it one span.
MAX_SHIFT = 4
MIN_COVERED = 0.6

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())

#: Phrases that state a licence: label, words.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Opening statements of common licences as their authors publish them: label, text.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "licensed under the GNU General Public License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mit", "released under the MIT License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution ShareAlike License"),
]


def license_matches(docs: DataFrame) -> DataFrame:
    """Three-word matches of documents with templates, and one row without template per document.

    Returns ``row``, ``doc_id``, ``n_words``, ``kind`` (phrase or notice), ``label``, ``template``, ``n_grams`` of the
    template, ``position`` in the document and ``place`` in the template.
    """
    rows = [("phrase", *x) for x in PHRASES] + [("notice", *x) for x in NOTICES]
    templates = text_table(docs.sparkSession, rows, ["kind", "label", "template"])
    grams = (
        with_window_hashes(templates.withColumn("words", words_between(F.col("template"), SEPARATORS)), GRAM_WORDS)
        .select("kind", "label", "template", "n_words", F.posexplode("hashes").alias("position", "hash"))
        .filter(whole_windows(GRAM_WORDS))
        .select("hash", "kind", "label", "template", (F.col("n_words") - GRAM_WORDS + 1).cast("int").alias("n_grams"), F.col("position").alias("place"))
    )
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_between(F.col("text"), SEPARATORS).alias("words"))
    return (
        with_window_hashes(words, GRAM_WORDS)
        .select("row", "doc_id", "n_words", F.posexplode_outer("hashes").alias("position", "hash"))
        .withColumn("hash", F.when(whole_windows(GRAM_WORDS), F.col("hash")))
        .join(F.broadcast(grams), "hash", "left")
        .filter("template IS NOT NULL OR position IS NULL OR position = 0")
        .drop("hash")
    )


def in_order(matches: str) -> Column:
    """The most matches that follow one another in document and template.

    ``matches`` is an array of (``position``, ``back``: minus the place) in ascending order.  The fold keeps, for each place of the
    template, the longest chain that ends there.
    """
    return F.expr(
        f"""array_max(aggregate({matches}, array_repeat(0, n_grams), (best, m) -> transform(best, (n, k) ->
            IF(k = -m.back, greatest(n, 1 + coalesce(array_max(slice(best, 1, k)), 0)), n))))"""
    )


def license_scan(docs: DataFrame) -> DataFrame:
    """The licences each document states, from ``doc_id`` and ``text``; one row for each input row.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and ``last_word`` (smallest
    and largest start of them, words from 0, else null), ``base_labels``, ``labels`` (those of notices too),
    both distinct, sorted and comma-joined, and ``score``, the best-covered template's share.  Null
    or blank texts have no words, empty labels and score 0.
    """
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(along)
    spans = (
        license_matches(docs)
        .repartition("row")
        .withColumn("diagonal", F.col("position") - F.col("place"))
        .withColumn("begins", F.coalesce((gap > F.when(F.col("kind") == "notice", MAX_SHIFT).otherwise(0)).cast("int"), F.lit(1)))
        .withColumn("span", F.sum("begins").over(along))
        .groupBy("row", "doc_id", "n_words", "kind", "label", "template", "n_grams", "span")
        .agg(
            F.min("diagonal").cast("long").alias("start"),
            F.array_sort(F.collect_list(F.when(F.col("template").isNotNull(), F.struct("position", (-F.col("place")).alias("back"))))).alias("matches"),
        )
        .withColumn("covered", F.when(F.col("template").isNull(), 0.0).otherwise(in_order("matches") / F.col("n_grams")))
        .withColumn("start", F.when((F.col("kind") == "phrase") & (F.col("covered") == 1), F.col("start")))
        .withColumn("found", F.when(F.col("start").isNotNull() | ((F.col("kind") == "notice") & (F.col("covered") >= MIN_COVERED)), F.col("label")))
    )
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return (
        spans.groupBy("row", "doc_id", "n_words")
        .agg(
            F.count("start").alias("n_base"),
            F.min("start").alias("first_word"),
            F.max("start").alias("last_word"),
            joined(F.when(F.col("start").isNotNull(), F.col("label"))).alias("base_labels"),
            joined("found").alias("labels"),
            F.max("covered").alias("score"),
        )
        .drop("row")
    )
