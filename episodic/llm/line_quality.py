"""Quality rules: symbol and repetition counts, and lines that recur across documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episodic.llm.common import map_texts

BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes], width: int = 8) -> int:
    """Words covered by windows of ``width`` words (a power of two) that occur twice or more.

    Windows get equal numbers only if all their words are equal: pairs of words
    are numbered, then pairs of pairs, up to the full width.
    """
    if len(words) <= width:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(word, len(known)) for word in words], dtype=np.int64)
    span, kinds = 1, len(known)
    while span < width:
        pairs = ids[:-span] * kinds + ids[span:]
        unique, ids = np.unique(pairs, return_inverse=True)
        span, kinds = span * 2, len(unique)
    again = np.bincount(ids, minlength=kinds)[ids] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(again)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text."""
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(BLANKS)]
    blanks = len(raw) - len(raw.translate(None, BLANKS))
    return (len(words), len(text) - blanks, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def count_texts(docs: DataFrame, keep: str = "doc_id") -> DataFrame:
    """The five counts for every row of ``docs``, beside its column ``keep``; all 0 for a NULL text."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return map_texts(docs, dict.fromkeys(names, "long"), lambda: lambda texts: list(zip(*map(text_counts, texts))),
                     keep=keep)


def line_key(host: Column, line: Column) -> Column:
    """Hash of a host and a line without regard to case, digits and punctuation."""
    return F.xxhash64(host, F.lower(F.regexp_replace(line, r"[\s\p{Punct}\d]+", " ")))


def frequent_lines(docs: DataFrame, max_docs: int = 20) -> DataFrame:
    """(doc_id, copy, key, place, n_words): the lines of each text that too many others of its host have.

    A line is too frequent when over ``max_docs`` different texts of the host
    (``source``) have it, however many texts the host has.  Exact copies of a
    text count once: they are a matter of deduplication, and must not turn a good
    text's own lines into boilerplate.  ``copy`` is the text's hash and ``place``
    the line's number; rows that repeat a document give its lines once.
    """
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("copy"), "text")
    line = F.posexplode(F.split("text", "\n")).alias("place", "line")
    lines = (rows.select("doc_id", "source", "copy", line)
             .select("doc_id", "source", "copy", "place", line_key(F.col("source"), F.col("line")).alias("key"),
                     F.regexp_count("line", F.lit(r"\S+")).alias("n_words")).where("n_words > 0"))
    frequent = (lines.select("source", "key", "copy").distinct().groupBy("source", "key").agg(F.count("*").alias("n_docs"))
                .where(F.col("n_docs") > max_docs).select("key"))
    return (lines.select("doc_id", "copy", "key", "place", "n_words").join(frequent, "key")
            .dropDuplicates(["doc_id", "copy", "key", "place"]))


def without_frequent_lines(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """``docs(doc_id, source, text)`` less the lines that ``frequent`` lists for each document."""
    keys = frequent.groupBy("doc_id").agg(F.collect_set("key").alias("frequent_keys"))
    kept = F.filter(F.split("text", "\n"),
                    lambda line: ~F.array_contains("frequent_keys", line_key(F.col("source"), line)))
    text = F.when(F.col("frequent_keys").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.select("doc_id", "source", "text").join(keys, "doc_id", "left").select("doc_id", "source", text.alias("text"))


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeated_percent: int = 30,
                  min_left: float = 0.3) -> DataFrame:
    """Quality verdict for every row of ``docs(doc_id, source, text)``.

    A document fails by itself when it has under ``min_words`` words, or when
    over ``max_repeated_percent`` of them stand in 8-word windows that recur.  It
    is also rejected when too little is left of it without its host's frequent
    lines: under ``min_words`` words or under ``min_left`` of all.

    NULL and empty texts have no words and fail.  Rows that repeat a doc_id are
    judged one by one, each by its own text.

    Returns doc_id, the five counts, base_failed, n_frequent_words, kept.
    """
    taken = (frequent_lines(docs).groupBy(F.struct("doc_id", "copy").alias("row"))
             .agg(F.sum("n_words").alias("n_frequent_words")))
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("copy")).alias("row"), "text")
    failed = ((F.col("n_words") < min_words)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent))
    left = F.col("n_words") - F.col("n_frequent_words")
    return (count_texts(rows, keep="row").join(taken, "row", "left").fillna(0, ["n_frequent_words"])
            .select("row.doc_id", "*").drop("row")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= min_words) & (left >= F.col("n_words") * min_left)))
