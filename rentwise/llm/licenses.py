"""Licences named or quoted in documents.

Licence names are found as word sequences. Quoted licence texts are found by an
exact containment join between text blocks and a table of templates. Blocks are overlapping
runs of words, wherever the lines break, since licences are usually wrapped. Each template's words
are ordered by how many documents hold them, rarest first. A block that
holds the required part of a template's words cannot miss all of its
first ones (prefix filter), so documents and templates are joined on these. The pair goes on if
the document has enough of the template's words (length filter), and each of its blocks is
counted in full if it has enough words and one of the first ones (positional filter).

Everything is DataFrame functions. Documents are not shuffled: the templates, of which there may
be hundreds of full licences, are broadcast.

Nulls and odd rows: a null text has no words. Templates without words or label are left out. Repeated rows are each returned;
other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.sources.scratch import materialize
from rentwise.sources.tables import read_table

#: Names as they stand in a text, and their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Sentences that licences are granted with, and their labels.
TEMPLATES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at", "apache"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
)
CONTAINMENT = 0.9
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Lower-case letters, digits and all characters beyond ASCII, in runs."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_A_WORD), "")


def phrase_places(words: Column) -> Column:
    """(start, label) of each place where a licence name stands."""
    def named(i):
        return F.coalesce(*(F.when(_stands_at(words, i, phrase.split()), F.lit(label)) for phrase, label in PHRASES))
    places = F.transform(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.struct(i.alias("start"), named(i).alias("label")))
    return F.filter(places, lambda p: p["label"].isNotNull())


def _stands_at(words: Column, i: Column, phrase: list[str]) -> Column:
    fits = F.get(words, i) == phrase[0]
    for k, word in enumerate(phrase[1:], 1):
        fits = fits & (F.get(words, i + k) == word)
    return fits


def common_templates(spark: SparkSession) -> DataFrame:
    """``label`` and ``text`` of the built-in templates."""
    rows = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for text, label in TEMPLATES))
    return spark.range(1).select(F.inline(rows))


def _literals(words) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _collected(df: DataFrame, words: Column) -> list[str]:
    """The distinct words of a column of the templates, of which there are as many as licences have."""
    return [r["word"] for r in df.select(F.explode(words).alias("word")).distinct().orderBy("word").collect()]


def _first_words(order: Column, needed: Column) -> Column:
    """Those of a template's words of which a text with ``needed`` of them has at least one."""
    return F.slice(order, F.lit(1), F.size(order) - needed + 1)


def _word_runs(words: Column, length: Column) -> Column:
    """Overlapping runs of ``words``; any ``2 * length`` consecutive words lie in one of them."""
    return F.transform(F.sequence(F.lit(0), F.size(words), length), lambda i: F.slice(words, i + 1, 3 * length))


def quoted_licenses(worded: DataFrame, templates: DataFrame) -> DataFrame:
    """``row`` and ``quoted``, the (label, part) of each template that a run of its ``words`` contains.

    ``templates`` has ``template``, ``label``, ``length`` in words, and ``order``, ``first`` and ``needed`` of its distinct words.
    """
    rare = F.array_intersect("known", _literals(_collected(templates, F.col("first"))))
    met = worded.where("words is not null").select("row", "words", "known", F.explode(rare).alias("word"))
    met = met.join(F.broadcast(templates.select("template", F.explode("first").alias("word"))), "word").join(F.broadcast(templates), "template")
    # A pair meets on each first word that the text has; the rarest one stands for it.
    once = F.get(F.array_intersect("first", "known"), F.lit(0)) == F.col("word")
    met = met.where(once & (F.size(F.array_intersect("order", "known")) >= F.col("needed")))
    held = lambda block: F.when((F.size(block) >= F.col("needed")) & F.arrays_overlap("first", block), F.size(F.array_intersect("order", block))).otherwise(0)
    best = met.select("row", "label", "needed", F.size("order").alias("n"), F.array_max(F.transform(_word_runs(F.col("words"), F.col("length")), held)).alias("held"))
    found = best.where(F.col("held") >= F.col("needed")).groupBy("row", "label").agg(F.max(F.col("held") / F.col("n")).alias("part"))
    return found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("label", "part"))).alias("quoted"))


def find_licenses(docs: DataFrame, templates: DataFrame | None = None, *, containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``places`` of licence names and ``quoted`` templates (label, text) for every document."""
    templates = common_templates(docs.sparkSession) if templates is None else templates
    split = templates.where("label is not null").select("label", text_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    split = split.select(F.monotonically_increasing_id().alias("template"), "label", F.size("words").alias("length"), F.array_distinct("words").alias("order"))
    split = materialize(split.withColumn("needed", F.ceil(F.size("order") * F.lit(containment)).cast("int")), "license-templates")

    words = text_words(F.col(text_col))
    worded = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), words.alias("words"))
    none = F.array().cast("array<struct<start:int,label:string>>")
    places = F.when(F.array_contains("words", "license"), phrase_places(F.col("words"))).otherwise(none)
    worded = worded.withColumn("known", F.array_intersect(_literals(_collected(split, F.col("order"))), "words"))
    # The first words may be chosen by any order. Long words are rare, so few texts have to be kept for the join.
    by_length = F.transform(F.sort_array(F.transform("order", lambda w: F.struct(-F.length(w), w.alias("word")))), lambda w: w["word"])
    likely = F.arrays_overlap("known", _literals(_collected(split, _first_words(by_length, F.col("needed")))))
    worded = worded.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), places.alias("places"), "known", F.when(likely, F.col("words")).alias("words"))
    worded = materialize(worded, "license-words")

    counts = worded.select(F.explode("known").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    ranked = split.select("template", F.explode("order").alias("word")).join(counts, "word", "left").groupBy("template").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")))["word"].alias("order"))
    ranked = split.drop("order").join(ranked, "template").withColumn("first", _first_words(F.col("order"), F.col("needed")))
    quoted = quoted_licenses(worded, materialize(ranked, "license-templates"))
    empty = F.array().cast("array<struct<label:string,part:double>>")
    return worded.select("row", "doc_id", "n_words", "places").join(quoted, "row", "left").select("doc_id", "n_words", "places", F.coalesce("quoted", empty).alias("quoted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and labels of every document of the ``documents`` table."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named, starts = F.col("places.label"), F.col("places.start")
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("quoted.part"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), joined(named).alias("base_labels"),
        joined(F.concat(named, F.coalesce("quoted.label", F.array().cast("array<string>")))).alias("labels"), score.alias("score"))
