"""Clean a corpus in five stages: language, copies, benchmark leaks, personal data, source mix.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run``
writes it to the shared scratch folder, and the next stage starts from there.
All stages but the last return the columns of ``docs``.  Every row is judged on
its own, also where several share a doc_id or have none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from episodic.llm import contamination, language, mixing, near_duplicates, personal_data
from episodic.llm.common import stored


def without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less the texts that ``dropped`` names by doc_id, for verdicts that depend on a row's text alone.

    The text's digest stands in for the doc_id, so equal ids of different texts don't matter.
    """
    digest = F.coalesce(F.md5("text"), F.lit(""))
    found = dropped(docs.select(digest.alias("doc_id"), "text")).select(F.col("doc_id").alias("_digest")).distinct()
    found = stored(found, "dropped")  # Spark then knows its size, and shuffles no texts for a few digests
    return docs.join(found, digest == found["_digest"], "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are far from every language learnt from the labelled ones."""
    model = language.fit_languages(docs)
    return without(docs, lambda rows: language.identify_languages(rows, model).where("rejected"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    number, rows = "doc_id", docs
    ids = docs.agg(F.count("*").alias("all"), F.count_distinct("doc_id").alias("different")).first()
    if ids["all"] != ids["different"] or not isinstance(docs.schema["doc_id"].dataType, LongType):
        # The ids don't tell the rows apart.  Stored, as a row must keep its number.
        number = max(docs.columns, key=len) + "_row"  # no column's name
        rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"))
    copies = stored(groups.where("NOT kept").select(F.col("doc_id").alias(number)), "copies")
    return rows.join(copies, number, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which a benchmark item stands."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return without(docs, lambda rows: contamination.find_contamination(rows, benchmark))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and bring n_chars up to date."""
    masked = personal_data.mask_personal_data(docs, personal_data.fit_tagger(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the mix takes, with the number of copies in ``copies``."""
    mixed = mixing.mix_documents(docs.drop("copies"), whole_rows=True)
    return mixed.where("copies > 0").select("row.*", "copies")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
