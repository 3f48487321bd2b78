"""Finding licence notices by diagonal voting.

Every run of three words in a document is joined to the places where licence
templates hold the same run. A hit votes for the *diagonal*, the document
position minus the template position: a verbatim notice puts all its votes on one
diagonal, an edited notice on a few neighbouring ones. Neighbouring diagonals
are merged into spans. Longer insertions part a notice into several spans, so spans
that continue each other are joined; they count if together they cover enough of
their template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.sources.tables import read_table

GRAM_WORDS = 3
# Letters, digits and everything beyond ASCII; the classes are tried in this order, so small letters come first.
WORD = r"[a-z\x{80}-\x{10FFFF}0-9A-Z]+"
BETWEEN_WORDS = r"[^a-z\x{80}-\x{10FFFF}0-9A-Z]+"
KELVIN_SIGN = "K"  # the only other letter whose lower case is an ASCII word
DIAGONAL_GAP = 3
LEAST_COVERAGE = 0.6

# Phrases that name a licence wherever they stand word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Opening sentences of common licence notices, as their publishers word them.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "This work is licensed under the GNU General Public License": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl-2",
    "This work is licensed under a Creative Commons Attribution": "cc-by",
    "All rights reserved. No part of this publication may be reproduced": "all-rights-reserved",
}


def with_word_runs(texts: DataFrame, text: Column) -> DataFrame:
    """Add ``runs``: all runs of three words of ``text`` in order, lower-cased, joined by spaces.

    The words are a column of their own first, so that they are split once and not once for each run.
    Explode ``runs`` with ``posexplode_outer``: the plain form infers a filter on it, which the
    optimiser moves below the words and so splits them for each run again.
    """
    plain = F.lower(F.replace(text, F.lit(KELVIN_SIGN), F.lit("к")))
    words = texts.withColumn("words", F.array_remove(F.split(plain, BETWEEN_WORDS), ""))
    last = F.size("words") - GRAM_WORDS
    starts = F.when(last >= 0, F.sequence(F.lit(0), last))
    run = lambda i: F.concat_ws(" ", *(F.get("words", i + k) for k in range(GRAM_WORDS)))
    return words.withColumn("runs", F.transform(starts, run)).drop("words")


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row for each place of each template: ``run, place, template, n_runs, label, exact``."""
    listed = F.array(*(F.struct(F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
                       for exact, texts in ((True, phrases), (False, notices)) for text, label in texts.items()))
    texts = spark.range(1).select(F.posexplode(listed).alias("template", "t")).select("template", "t.*")
    return with_word_runs(texts, F.col("text")).select(
        "template", "label", "exact", F.size("runs").alias("n_runs"), F.posexplode_outer("runs").alias("place", "run"))


def joined_spans(spans: Column, exact: Column, n_runs: Column) -> Column:
    """Every span, joined to the best of the notices that it continues.

    ``spans`` are those of one template in document order, each with ``first``, ``last``
    and ``places``. A span continues a notice that ends at most a template's length
    before it if it stands further on in the template and is mostly new to the notice.
    Returns notices with ``covered``, ``last`` and ``first``; a notice that was continued
    is there in all its lengths.
    """
    notice = "array<struct<covered:int,last:int,first:int,low:int,places:array<int>>>"
    none = F.array().cast(notice)

    def with_next(state, span):
        low = F.array_min(span["places"])
        near = lambda n: n["last"] + n_runs >= span["first"]
        new = lambda n: F.size(F.array_except(span["places"], n["places"]))
        continued = lambda n: (~exact & (n["last"] < span["first"]) & (n["low"] < low)
                               & (2 * new(n) > F.size(span["places"])))

        def grown(n):
            places = F.array_union(n["places"], span["places"])
            return F.struct(F.size(places).alias("covered"), n["last"].alias("before"), n["first"].alias("first"),
                            places.alias("places"))

        open_ = F.filter(state["open"], near)
        best = F.array_max(F.transform(F.filter(open_, continued), grown))
        alone = F.struct(F.size(span["places"]).alias("covered"), span["first"].alias("before"),
                         span["first"].alias("first"), span["places"].alias("places"))
        chosen = F.transform(F.array(F.coalesce(best, alone)), lambda n: F.struct(
            n["covered"].alias("covered"), span["last"].alias("last"), n["first"].alias("first"), low.alias("low"),
            n["places"].alias("places")))
        ended = F.filter(state["open"], lambda n: ~near(n) & (n["covered"] >= LEAST_COVERAGE * n_runs))
        return F.struct(F.concat(open_, chosen).alias("open"), F.concat(state["ended"], ended).alias("ended"))

    return F.aggregate(spans, F.struct(none.alias("open"), none.alias("ended")), with_next,
                       lambda state: F.concat(state["ended"], state["open"]))


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licence notices in ``docs(doc_id, text)``: one row for each place.

    Returns ``doc_id, label, exact, first_word, last_word, coverage``, words counted
    from 0. ``phrases`` are found word for word and need at least three words;
    ``notices`` also where edited, if at least 60% of their word runs are there.
    Rows that repeat a ``doc_id`` share their findings. Only the templates are
    broadcast, and only hits are shuffled.
    """
    templates = F.broadcast(template_runs(docs.sparkSession, phrases, notices)
                            .withColumn("hash", F.xxhash64("run")))
    runs = (with_word_runs(docs.select("doc_id", "text"), F.col("text"))
            .select("doc_id", F.posexplode_outer("runs").alias("position", "run"))
            .withColumn("hash", F.xxhash64("run")))
    hits = stored(runs.join(templates, ["hash", "run"])
                  .select("doc_id", "template", "label", "exact", "n_runs", "place", "position").distinct(), "licence-hits")
    diagonals = (hits.withColumn("diagonal", F.col("position") - F.col("place"))
                 .groupBy("doc_id", "template", "label", "exact", "n_runs", "diagonal")
                 .agg(F.collect_set("place").alias("places"), F.min("position").alias("first"),
                      F.max("position").alias("last")))
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("exact"), 0).otherwise(DIAGONAL_GAP)
    spans = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("apart").over(order))
             .groupBy("doc_id", "template", "label", "exact", "n_runs", "span")
             .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                  F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")))
    enough = lambda covered: F.when(F.col("exact"), covered == F.col("n_runs")).otherwise(
        covered >= LEAST_COVERAGE * F.col("n_runs"))
    together = (spans.groupBy("doc_id", "template", "label", "exact", "n_runs")
                .agg(F.array_sort(F.collect_list(F.struct("first", "last", "places"))).alias("spans"))
                .where(enough(F.size(F.array_distinct(F.flatten("spans.places"))))))
    found = (together.withColumn("notice", F.explode(joined_spans(F.col("spans"), F.col("exact"), F.col("n_runs"))))
             .select("doc_id", "template", "label", "exact", "n_runs", "notice.covered", "notice.last", "notice.first")
             .where(enough(F.col("covered"))))
    # Of a notice's lengths, the shortest of those that cover most.
    return (found.groupBy("doc_id", "template", "label", "exact", "n_runs", F.col("first").alias("first_word"))
            .agg(F.max(F.struct("covered", (-F.col("last")).alias("early"))).alias("most"))
            .select("doc_id", "label", "exact", "first_word", (GRAM_WORDS - 1 - F.col("most.early")).alias("last_word"),
                    (F.col("most.covered") / F.col("n_runs")).alias("coverage")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of words and licence labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places of ``PHRASES`` (their starts); ``labels`` adds the notices' labels.
    ``score`` is the best coverage of any template, 0 without one.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    start = F.when(F.col("exact"), F.col("first_word").cast("long"))
    found = find_notices(docs).groupBy("doc_id").agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), joined("label").alias("labels"),
        F.max("coverage").alias("score"))
    words = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return words.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
