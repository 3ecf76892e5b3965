"""Expressions and storage shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episodic.session import scratch_location

# A word is a run of anything but the six ASCII blanks, as ``bytes.split()`` cuts it.
WORD = r"[^\x20\x09-\x0D]+"

FILTER_BITS = 1 << 25  # places in the bitmap of documents to read again

# What parts words in a lower-cased text when punctuation doesn't count.
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared scratch folder and read it back.

    The lineage ends there, so a lost executor costs a re-read and not the work
    before it, and Spark knows the table's real size when it picks a join.
    """
    spark = df.sparkSession
    path = scratch_location(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def probably_wanted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``wanted``, and few others.

    A bitmap of hashed ids goes to every task, so the other texts stay out of
    the exact join that follows.  However many ids there are, it has at most
    half a million words of 64 bits.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    bitmap = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return (docs.withColumn("word", word).join(F.broadcast(bitmap), "word")
            .where(F.col("bits").bitwiseAND(bit) != 0).select(docs.columns))


ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
               "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}

TextFunction = Callable[[list[str | None]], Sequence[Sequence]]


def map_texts(docs: DataFrame, columns: dict[str, str], begin: Callable[[], TextFunction],
              keep: str = "doc_id", rows: int = 256) -> DataFrame:
    """``keep`` and new columns computed from ``text`` on the executors.

    ``begin`` runs once per task and returns the function that turns a list of
    texts into one sequence per column.  It sees at most ``rows`` texts at once.
    The kept column passes through untouched, whatever its type and NULLs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = begin()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                values = compute(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(v, ARROW_TYPES[kind]) for v, kind in zip(values, columns.values()))],
                    names=[keep, *columns])

    kept = docs.schema[keep].dataType.simpleString()
    return docs.select(keep, "text").mapInArrow(
        run, ", ".join([f"`{keep}` {kept}", *(f"{name} {kind}" for name, kind in columns.items())]))
