"""Find licence notices: fixed phrases, and runs of words that contain most of a notice."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episodic.llm.common import NOT_A_WORD, ascii_lower

# Phrases that name a licence, with its label.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# Wording of common notices, with the label of each.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation", "gpl"),
    ("licensed under cc by nc 4 0", "cc"),
    ("licensed under cc by sa 4 0", "cc"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("subject to the terms of the mozilla public license", "mpl"),
    ("this program and the accompanying materials are made available under the terms of the eclipse public license", "epl"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)

# Words that tell one licence from another; a notice is never found without its own.
NAMES = frozenset(("mit", "apache", "gnu", "cc", "nc", "sa", "mozilla", "eclipse", "unencumbered"))


def _spaced(text: Column) -> Column:
    """Words of a lower-cased text, each with one blank before it and one after the last."""
    return F.concat(F.lit(" "), F.regexp_replace(text, NOT_A_WORD, " "), F.lit(" "))


def phrase_places(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES) -> DataFrame:
    """Count the places where a phrase's words stand consecutively.

    Returns doc_id, n_words, n_base, first_word, last_word (smallest and largest
    start in words from 0, else NULL) and found (labels, sorted).  Nothing but
    blanks and punctuation may part the words.
    """
    spaced = F.regexp_replace(_spaced(ascii_lower(F.coalesce(F.col("text"), F.lit("")))), "  +", " ")
    texts = docs.select("doc_id", spaced.alias("spaced"))
    blanks = F.length("spaced") - F.length(F.replace("spaced", F.lit(" "), F.lit("")))
    any_phrase = "|".join(phrase for phrase, _ in phrases)
    pattern = f"(?<= )(?:{any_phrase})(?= )"
    # Texts without any phrase skip the closer look.
    hit = F.col("spaced").rlike(pattern)
    upto = [F.regexp_extract("spaced", f"(?s)^(.*?){pattern}", 1), F.regexp_extract("spaced", f"(?s)^(.*){pattern}", 1)]
    starts = [F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit(""))) - 1 for part in upto]
    labels = F.array_compact(F.array(*[F.when(F.col("spaced").contains(f" {phrase} "), label)
                                       for phrase, label in phrases]))
    return texts.select(
        "doc_id", F.greatest(blanks - 1, F.lit(0)).cast("long").alias("n_words"),
        F.when(hit, F.regexp_count("spaced", F.lit(pattern))).otherwise(0).cast("long").alias("n_base"),
        F.when(hit, starts[0]).cast("long").alias("first_word"), F.when(hit, starts[1]).cast("long").alias("last_word"),
        F.when(hit, F.array_sort(F.array_distinct(labels))).otherwise(F.array().cast("array<string>")).alias("found"))


def _strings(words: Sequence[str]) -> Column:
    return F.array(*[F.lit(word) for word in words]).cast("array<string>")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), NOT_A_WORD), "")


def word_frequencies(docs: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """Number of texts that each of ``words`` stands in; at most one row per word reaches the driver."""
    standing = F.explode(F.array_intersect(_words(F.col("text")), _strings(words)))
    return {row.word: row["count"] for row in docs.select(standing.alias("word")).groupBy("word").count().collect()}


def notice_blocks(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES,
                  containment: float = 0.85) -> DataFrame:
    """Notices of which a block of words has at least ``containment`` of the distinct words, and every name.

    A block is a run of words as long as the notice and a little longer, as some
    words may be added.  It goes across line breaks, so wrapped notices are found.

    Blocks and notices meet in a set-similarity join.  A notice's names come first
    in the order of its words, then the words that the fewest texts have.

    * Prefix: a block that lacks all of a notice's first few words can't reach the
      threshold, so only blocks around these words are joined, by the word.
    * Length: the words around it must be enough.
    * Position: of a matching block's words, one comes first in the notice's order.
      It is enough to meet there, so only the notice's words from the joined one on count.

    What is left is compared block by block.  The notices are a small fixed table,
    so texts are never shuffled.

    Returns doc_id, notice, label and containment, once for each meeting.
    """
    known = word_frequencies(docs, sorted({word for text, _ in notices for word in text.split()}))
    index, anchors, reach = [], set(), 0
    for number, (text, label) in enumerate(notices):
        words = sorted(set(text.split()), key=lambda word: (word not in NAMES, known.get(word, 0), word))
        names = sum(word in NAMES for word in words)
        needed = math.ceil(containment * len(words) - 1e-9)
        length = math.ceil(len(text.split()) / containment)
        prefix = words[:1 if names else len(words) - needed + 1]
        anchors |= set(prefix)
        reach = max(reach, length)
        index += [F.struct(F.lit(word).alias("anchor"), F.lit(place + 1).alias("position"), F.lit(number).alias("notice"),
                           F.lit(label).alias("label"), _strings(words).alias("wanted"), _strings(words[:names]).alias("names"),
                           F.lit(needed).alias("needed"), F.lit(length).alias("length"))
                  for place, word in enumerate(prefix)]

    def around(at: Column, words: str, length: Column) -> Column:
        """The words in all runs of ``length`` that hold the one at ``at``."""
        return F.slice(words, F.greatest(at - length + 1, F.lit(1)), F.least(at, length) + length - 1)

    texts = docs.where(ascii_lower(F.col("text")).rlike("|".join(sorted(anchors)))).select("doc_id", _words(F.col("text")).alias("words"))
    places = F.filter(F.transform("words", lambda word, at: F.when(word.isin(*sorted(anchors)), at + 1)), F.isnotnull)
    near = (texts.select("doc_id", "words", places.alias("places"))
            .select("doc_id", F.inline(F.transform("places", lambda at: F.struct(
                F.element_at("words", at).alias("anchor"), F.least(at, F.lit(reach)).alias("at"),
                around(at, "words", F.lit(reach)).alias("near"))))))
    table = docs.sparkSession.range(1).select(F.inline(F.array(*index)))
    met = (near.join(F.broadcast(table), "anchor").withColumn("near", around(F.col("at"), "near", F.col("length")))
           .where(F.size("near") >= F.col("needed"))
           .where(F.size(F.array_intersect(F.slice("wanted", F.col("position"), F.size("wanted")), "near")) >= F.col("needed")))

    def shared(start: Column) -> Column:
        block = F.slice("near", start, F.col("length"))
        return F.when(F.size(F.array_except("names", block)) == 0, F.size(F.array_intersect("wanted", block)))

    most = F.array_max(F.transform(F.sequence(F.lit(1), F.size("near")), shared))
    return (met.withColumn("most", most).where(F.col("most") >= F.col("needed"))
            .select("doc_id", "notice", "label", (F.col("most") / F.size("wanted")).alias("containment")))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence findings for every row of ``docs(doc_id, text)``.

    Joins the phrases found to the notices found.  NULL and empty texts have no
    words and no labels.  Rows that repeat a doc_id share their notices.

    Returns doc_id, n_words, n_base, first_word, last_word, base_labels, labels
    (sorted, comma-joined) and score: 1 where a phrase stands, else the highest
    containment of a notice, else 0.
    """
    notices = (notice_blocks(docs).groupBy("doc_id")
               .agg(F.collect_set("label").alias("more"), F.max("containment").alias("best")))
    every = F.array_sort(F.array_union("found", F.coalesce("more", F.array().cast("array<string>"))))
    return (phrase_places(docs).join(notices, "doc_id", "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word",
                    F.array_join("found", ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
                    F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))
