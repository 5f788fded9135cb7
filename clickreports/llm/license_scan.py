"""License notices in documents, found by votes for diagonals.

All rolling word windows of a document are joined with the windows of known
notices.  A passage that follows a notice has many matches with the same distance
between the place in the document and the place in the notice: they vote for one
diagonal.  Diagonals next to each other, as left by an inserted or missing word,
are merged before a passage is judged by how many of the notice's words it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickreports.llm.tables import saved
from clickreports.llm.text_columns import ascii_lower, match_windows, words

WINDOW_WORDS = 4
#: Diagonals at most this far apart belong to one passage.
DIAGONAL_GAP = 3
#: Fewest words that a passage must share with a notice; all of them if it has fewer.
SHARED_WORDS = 6
#: The least share of a notice's words.  Licenses have many phrases in common with each other
#: and with ordinary sentences.
SHARED_PART = 0.6

#: Labels of short phrases that settle a license by themselves.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Opening words of common public licenses and their notices, by label.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def notices(spark: SparkSession) -> DataFrame:
    """The built-in notices as ``label, text``."""
    return spark.createDataFrame(NOTICES, "label string, text string")


def scan_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """License labels of every row of ``docs`` (``doc_id, text``; others are ignored).

    ``templates`` has ``label, text``.  Returns ``doc_id, n_words``; ``n_base,
    first_word, last_word, base_labels`` of the phrases of ``PHRASES``; ``labels`` with
    those found by diagonals too; ``score``, the largest share of a notice's words in
    one passage; and ``passages``, the passages found (label, first word, end, share).
    Texts that are null or have no words get no label and a score of 0.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(ascii_lower(F.col("text"))).alias("words"))
    rows = rows.select("*", F.size("words").cast("long").alias("n_words"), _phrase_places().alias("phrases"))
    known = saved(_template_windows(templates), "notices")
    lengths = {r[0] for r in known.select(F.size("phrase")).distinct().collect()}
    matches = match_windows(rows, known, sorted(lengths | {WINDOW_WORDS}))
    per_row = matches.groupBy("row").agg(
        *(F.first(c).alias(c) for c in ("doc_id", "n_words", "phrases")),
    )
    passages = (
        _passages(matches.where("start is not null"))
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("first", "end", "label", "share"))).alias("passages"),
            F.max("share").alias("score"),
            F.collect_set("label").alias("found"),
        )
    )
    names = F.array(*map(F.lit, PHRASES.values()))
    at = F.transform("phrases", lambda p: p["at"].cast("long"))
    base = F.array_distinct(F.transform("phrases", lambda p: F.get(names, p["phrase"])))
    nothing = F.array().cast("array<string>")
    return per_row.join(passages, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union(base, F.coalesce("found", nothing))), ","
        ).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
        "passages",
    )


def _phrase_places():
    """Places of the phrases in ``words``, with the phrase's number."""

    def phrase_at(word, i):
        found = F.when(F.lit(False), F.lit(0))
        for number, phrase in enumerate(PHRASES):
            first, *rest = phrase.split()
            is_here = word == first
            for k, other in enumerate(rest, 1):
                is_here &= F.get(F.col("words"), i + k) == other
            found = found.when(is_here, F.lit(number))
        return F.struct(i.alias("at"), found.alias("phrase"))

    places = F.transform("words", phrase_at)
    return F.filter(places, lambda p: p["phrase"].isNotNull())


def _template_windows(templates: DataFrame) -> DataFrame:
    """``phrase, uses``: the distinct windows, each with its places in notices.  A notice
    of fewer words than a window is one window."""
    each = templates.select("label", words(ascii_lower(F.col("text"))).alias("words")).distinct()
    each = each.where(F.size("words") > 0)
    length = _window_words(F.size("words"))
    placed = each.select(
        "label",
        F.xxhash64("words").alias("notice"),
        F.size("words").alias("notice_words"),
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.size("words") - length + 1),
                lambda i: F.slice("words", i, length),
            )
        ).alias("place", "phrase"),
    )
    use = F.struct("label", "notice", "notice_words", "place")
    return placed.groupBy("phrase").agg(F.collect_list(use).alias("uses"))


def _window_words(notice_words: Column) -> Column:
    return F.least(notice_words, F.lit(WINDOW_WORDS))


def _passages(matches: DataFrame) -> DataFrame:
    """``row, label, first, end, share`` of the passages that follow a notice."""
    votes = matches.select("row", "start", F.inline("uses")).withColumn(
        "diagonal", F.col("start") - F.col("place")
    )
    diagonals = votes.groupBy("row", "label", "notice", "notice_words", "diagonal").agg(
        F.min("start").alias("first"), F.max("start").alias("last"), F.collect_set("place").alias("at")
    )
    order = Window.partitionBy("row", "notice", "label").orderBy("diagonal")
    is_new = F.col("diagonal") - F.lag("diagonal").over(order) <= DIAGONAL_GAP
    merged = (
        diagonals.withColumn("is_new", F.when(is_new, 0).otherwise(1))
        .withColumn("passage", F.sum("is_new").over(order))
        .groupBy("row", "label", "notice_words", "notice", "passage")
        .agg(
            F.min("first").alias("first"),
            (F.max("last") + _window_words(F.col("notice_words"))).alias("end"),
            F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"),
        )
    )
    offsets = F.sequence(F.lit(0), _window_words(F.col("notice_words")) - 1)
    shared = F.size(
        F.array_distinct(F.flatten(F.transform("at", lambda p: F.transform(offsets, lambda k: p + k))))
    )
    needed = F.greatest(F.least(F.lit(SHARED_WORDS), "notice_words"), SHARED_PART * F.col("notice_words"))
    return merged.where(shared >= needed).select(
        "row", "label", "first", "end", (shared / F.col("notice_words")).alias("share")
    )
