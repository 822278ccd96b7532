"""License notices found by diagonal voting.

Rolling word triples of every text are joined to the positions where they
stand in known notices. Matches of one copy of a notice share the difference
between text and notice position, so votes are counted by that diagonal;
neighbouring diagonals (words added or left out) are merged, and a span counts
when it covers enough of its notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.corpus import ascii_lower, keyed_rows, read_corpus_table, stored, text_or_empty

# Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license wherever their words stand consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Wording of common notices.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
)
MIN_COVER = 0.75
# Diagonals this close belong to one copy of a notice.
DIAGONAL_GAP = 2


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def _triples(words: Column) -> Column:
    """Each word with the two after it (null past the end)."""
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b"),
                        F.slice(words, 3, F.greatest(F.size(words), F.lit(1))).alias("c"))


def _notice_positions(spark: SparkSession, notices) -> DataFrame:
    """One row per distinct triple: where it stands in which notices."""
    table = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(notices)],
                                  "notice int, label string, notice_text string")
    words = words_of(F.col("notice_text"))
    return (table.select("notice", "label", (F.size(words) - 2).alias("triples"), F.posexplode(_triples(words)))
            .where("col.c IS NOT NULL")
            .groupBy(F.xxhash64("col.a", "col.b", "col.c").alias("gram"))
            .agg(F.collect_list(F.struct("notice", "label", "triples", F.col("pos").alias("at"))).alias("places")))


def _phrase_label() -> Column:
    label = F.lit(None).cast("string")
    for phrase, name in PHRASES.items():
        hit = F.lit(True)
        for column, word in zip(("a", "b", "c"), phrase.split()):
            hit = hit & F.col(f"triple.{column}").eqNullSafe(word)
        label = F.when(hit, name).otherwise(label)
    return label


def scan_licenses(docs: DataFrame, notices=NOTICES, min_cover: float = MIN_COVER) -> DataFrame:
    """One row per input row: doc_id, n_words, phrases found and notices found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    phrases; ``labels`` adds the notices, and ``spans`` lists them as (label,
    first word, last word, cover). ``score`` is the best cover, at least 0.5
    with a phrase. A missing text has no words; repeated rows are each scanned.
    """
    spark = docs.sparkSession
    texts = keyed_rows(docs, words_of(text_or_empty()).alias("words"))
    each = texts.select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                        F.posexplode_outer(_triples(F.col("words"))).alias("pos", "triple"))
    grams = F.broadcast(_notice_positions(spark, notices))  # as many rows as the notices have words
    found = (each.withColumns({"gram": F.xxhash64("triple.a", "triple.b", "triple.c"), "phrase": _phrase_label()})
             .join(grams, "gram", "left")
             # the first word of each text stays, so that every text keeps a row
             .where("pos IS NULL OR pos = 0 OR phrase IS NOT NULL OR places IS NOT NULL")
             .select("row", "doc_id", "n_words", F.col("pos").cast("long").alias("pos"), "phrase", "places"))
    found = stored(found, "license_scan")

    diagonal = (found.select("row", "pos", F.explode("places").alias("place"))
                .groupBy("row", "place.notice", "place.label", "place.triples", (F.col("pos") - F.col("place.at")).alias("diagonal"))
                .agg(F.collect_set("place.at").alias("covered"), F.min("pos").alias("first"), F.max("pos").alias("last")))
    by_diagonal = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > DIAGONAL_GAP, F.lit(True))
    spans = (diagonal.withColumn("apart", apart.cast("int"))
             .withColumn("copy", F.sum("apart").over(by_diagonal))
             .groupBy("row", "notice", "label", "triples", "copy")
             .agg(F.array_distinct(F.flatten(F.collect_list("covered"))).alias("covered"),
                  F.min("first").alias("first"), (F.max("last") + 2).alias("last"))
             .withColumn("cover", F.size("covered") / F.col("triples")))
    verified = (spans.where(F.col("cover") >= min_cover).groupBy("row")
                .agg(F.array_sort(F.collect_list(F.struct("first", "last", "label", "cover"))).alias("spans"),
                     F.max("cover").alias("cover")))
    base = found.groupBy("row", "doc_id", "n_words").agg(
        F.count("phrase").alias("n_base"),
        F.min(F.when(F.col("phrase").isNotNull(), F.col("pos"))).alias("first_word"),
        F.max(F.when(F.col("phrase").isNotNull(), F.col("pos"))).alias("last_word"),
        F.array_sort(F.collect_set("phrase")).alias("base"))
    named = F.coalesce(F.transform("spans", lambda s: s["label"]), F.array().cast("array<string>"))
    return base.join(verified, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", named)), ",").alias("labels"),
        F.greatest(F.coalesce("cover", F.lit(0.0)), F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score"),
        "spans")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_corpus_table(spark, folder, "documents")).drop("spans")
