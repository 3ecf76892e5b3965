"""Upserting a ratings delivery into the stored ratings table.

Ids present in the delivery take its rows; every other id keeps its stored
rows (repeated lines included).  The merged table is staged next to the
stored one and then written over it, because Spark cannot overwrite a table
in the same job that reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.sources.stages import filesystem_path, is_complete, write_complete

RATING_TABLE_COLUMNS = ["title_id", "rating", "votes"]


def store_ratings(title_ratings: DataFrame, location: str, *more: Column) -> DataFrame:
    """Store the ratings dump as the ratings table (title_id, rating, votes and ``more``)."""
    table = title_ratings.select(F.col("tconst").alias("title_id"), F.col("averageRating").alias("rating"),
                                 F.col("numVotes").alias("votes"), *more)
    write_complete(table, location)
    return title_ratings.sparkSession.read.parquet(location)


def upsert(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Stored rows whose id is not delivered, plus every delivered row."""
    delivered_ids = delivery.select("title_id").distinct()
    kept = stored.join(delivered_ids, "title_id", "left_anti")
    return kept.select(*RATING_TABLE_COLUMNS).unionByName(delivery.select(*RATING_TABLE_COLUMNS))


def merge_ratings(spark: SparkSession, location: str, delivery: DataFrame,
                  combine: Callable[[DataFrame, DataFrame], DataFrame] = upsert) -> DataFrame:
    """Merge ``delivery`` into the ratings table stored at ``location``, in place.

    ``combine`` takes the stored and the delivered rows and returns the merged ones.

    The merged rows are first written beside the table, as ``<location>.merged``,
    and that copy goes once the table is complete.  A merge that stopped while it replaced the table left that
    copy complete, so the next merge starts from it and nothing is lost.
    """
    staging = f"{location.rstrip('/')}.merged"
    if not is_complete(spark, location):
        write_complete(spark.read.parquet(staging), location)
    write_complete(combine(spark.read.parquet(location), delivery), staging)
    write_complete(spark.read.parquet(staging), location)
    path, fs = filesystem_path(spark, staging)
    fs.delete(path, True)
    return spark.read.parquet(location)
