"""License names and notices in documents.

Every template, a phrase or a notice line, is a row of words. All two-word sequences of a
document are joined with those of the templates. A hit at document word d and template word t
votes for the diagonal d - t, the place where the template would start. A phrase stands where
one diagonal collects all of its sequences. Notices may have a word more or less, which shifts
the rest by a diagonal or two, so neighbouring diagonals are merged before their coverage of
the template decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mazorca.llm.shingles import hashes, words
from mazorca.llm.tables import rows_of, table

# Phrases that name a license, with their labels.
PHRASES = [("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"),
           ("mit license", "mit")]
# Characteristic lines of public license notices, with the labels they add.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
    ("licensed under the creative commons attribution", "cc-by"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("all rights reserved", "proprietary"),
]
COVERAGE = 0.8  # share of a notice's word pairs that must be found
NEIGHBOURS = 2  # diagonals that an inserted or missing word may shift
_PAIR = 2
_MARK = -1  # template number of the row that stands for the document itself


def _template_pairs(spark: SparkSession, phrases: list, notices: list) -> DataFrame:
    """Word pairs of all templates: a bounded table of (template, at, hash)."""
    rows = [(i, text) for i, (text, _) in enumerate([*phrases, *notices])]
    templates = rows_of(spark, rows, ["template", "text"]).select("template", words(F.col("text")).alias("words"))
    pairs = templates.select("template", F.posexplode(hashes(F.col("words"), _PAIR)).alias("at", "hash"))
    return pairs.unionByName(rows_of(spark, [(_MARK, 0)], ["template", "at"]).withColumn("hash", F.lit(0).cast("long")))


def license_mentions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     phrases: list[tuple[str, str]] | None = None,
                     notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Return for every row doc_id, n_words, n_base (places where a phrase stands), first_word and
    last_word (their smallest and largest start, words counted from 0, else null), base_labels,
    labels (those of notices too) and score, the best coverage of a found template.

    Labels are distinct, sorted and joined by commas; without a find they are empty and the
    score is 0. Null texts count as empty. Repeated rows each keep a row. Templates have 2 to
    64 words. Other columns are not read."""
    phrases, notices = phrases or PHRASES, NOTICES if notices is None else notices
    every = [*phrases, *notices]
    sizes = [len(text.split()) - 1 for text, _ in every]
    if min(sizes) < 1 or max(sizes) > 63:
        raise ValueError("templates have 2 to 64 words")
    pairs = F.broadcast(_template_pairs(docs.sparkSession, phrases, notices))
    listed = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("copy"),
                         words(F.col(text_col)).alias("words"))
    rows = listed.select("doc_id", "copy", F.size("words").cast("long").alias("n_words"), F.posexplode(
        F.concat(F.array(F.lit(0).cast("long")), hashes(F.col("words"), _PAIR))).alias("d", "hash"))
    # The first element of each array is the document's own mark; a pair of words never takes its place.
    hits = rows.join(pairs, "hash").filter((F.col("d") == 0) == (F.col("template") == _MARK))
    votes = hits.groupBy("doc_id", "copy", "template", (F.col("d") - 1 - F.col("at")).alias("diagonal")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at"))).alias("found"), F.count("*").alias("n"),
        F.max("n_words").alias("n_words"))
    line = Window.partitionBy("doc_id", "copy", "template").orderBy("diagonal")
    fresh = F.col("diagonal") - F.lag("diagonal").over(line) > NEIGHBOURS
    runs = votes.withColumn("fresh", F.coalesce(fresh, F.lit(True)).cast("int")).withColumn(
        "run", F.sum("fresh").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    size = F.element_at(F.array(*map(F.lit, sizes)), F.greatest(F.col("template"), F.lit(0)) + 1)
    whole = F.when((F.col("template") >= 0) & (F.col("template") < len(phrases))
                   & (F.bit_count("found") == size), F.col("diagonal"))
    merged = runs.groupBy("doc_id", "copy", "template", "run").agg(
        F.bit_count(F.bit_or("found")).alias("covered"), F.count(whole).alias("places"), F.min(whole).alias("first"),
        F.max(whole).alias("last"), F.max("n").alias("n"), F.max("n_words").alias("n_words"))
    label = F.element_at(F.array(*[F.lit(x) for _, x in every]), F.greatest(F.col("template"), F.lit(0)) + 1)
    covered = F.when(F.col("template") >= 0, F.col("covered") / size)
    is_notice = (F.col("template") >= len(phrases)) & (covered >= COVERAGE)
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    out = merged.groupBy("doc_id", "copy").agg(
        F.max("n_words").alias("n_words"), F.sum("places").alias("n_base"), F.min("first").cast("long").alias("first_word"),
        F.max("last").cast("long").alias("last_word"), joined(F.when(F.col("places") > 0, label)).alias("base_labels"),
        joined(F.when((F.col("places") > 0) | is_notice, label)).alias("labels"),
        F.coalesce(F.max(F.when((F.col("places") > 0) | is_notice, covered)), F.lit(0.0)).alias("score"),
        F.max(F.when(F.col("template") == _MARK, F.col("n"))).alias("rows"))
    return out.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("copy", "row", "rows")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License names and notices of every document."""
    return license_mentions(table(spark, base_dir, "documents"))
