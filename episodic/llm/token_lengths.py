"""Exact histogram of encoded lengths, with totals for every context limit."""

from __future__ import annotations

import base64
import os
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episodic.llm.common import TextFunction, map_texts, stored

# How the vocabulary's authors cut text into pieces before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The pattern runs out of stack on very long runs of blanks.  It makes one piece of such a run, but for the last blank
# before a word.
LONG_BLANKS = re.compile(r"[\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{1000,}")

BLOCK = 1024


def encoded_lengths(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``docs(doc_id, text)`` to (doc_id, n_tokens); NULL and empty texts have 0 tokens.

    ``ranks_file`` is a byte-pair rank file of tiktoken's format on the driver's
    disk, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.  Its
    bytes (about 1 MB) are sent to the executors, which need no copy.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def begin() -> TextFunction:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        one_piece = tiktoken.Encoding("one piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

        def count(text: str) -> int:
            total = at = 0
            for blanks in LONG_BLANKS.finditer(text):
                end = blanks.end() - (blanks.end() < len(text))
                total += len(encoding.encode_ordinary(text[at:blanks.start()]))
                total += len(one_piece.encode_ordinary(text[blanks.start():end]))
                at = end
            return total + len(encoding.encode_ordinary(text[at:]))

        return lambda texts: [[count(text) if text else 0 for text in texts]]

    return map_texts(docs, {"n_tokens": "long"}, begin)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Histogram of ``lengths(n_tokens)`` with the answers for each length as context limit.

    One row per length that occurs: n_docs of that length; docs_within and
    quantile, the number and share of documents no longer than the limit;
    docs_over; tokens_within, the tokens of the documents that fit;
    tokens_truncated, the tokens left when every document is cut at the limit;
    total_tokens.  A limit between two rows is answered from the lower row:
    each document over it gives as many tokens as the limit.

    Running sums go over blocks of 1,024 lengths and then inside each block, so
    no task holds the whole histogram.  An empty input gives an empty result.
    """
    counts = stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
                    .withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
                    .withColumn("tokens", F.col("n_tokens") * F.col("n_docs")), "length-histogram")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    blocks = (counts.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
              .select("block", F.coalesce(F.sum("d").over(before), F.lit(0)).alias("docs_before"),
                      F.coalesce(F.sum("t").over(before), F.lit(0)).alias("tokens_before"),
                      F.sum("d").over(whole).alias("all_docs"), F.sum("t").over(whole).alias("total_tokens")))
    inside = Window.partitionBy("block").orderBy("n_tokens")
    return (counts.join(blocks, "block")
            .withColumn("docs_within", F.col("docs_before") + F.sum("n_docs").over(inside))
            .withColumn("tokens_within", F.col("tokens_before") + F.sum("tokens").over(inside))
            .withColumn("docs_over", F.col("all_docs") - F.col("docs_within"))
            .select(F.col("n_tokens").alias("context_limit"), "n_docs", "docs_within", "docs_over",
                    (F.col("docs_within") / F.col("all_docs")).alias("quantile"), "tokens_within",
                    (F.col("tokens_within") + F.col("docs_over") * F.col("n_tokens")).alias("tokens_truncated"),
                    "total_tokens"))
