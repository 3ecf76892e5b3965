"""Approximate figures that stay cheap over the whole catalogue.

Both use mergeable sketches (HyperLogLog and quantile summaries), which
Spark builds map-side and merges after the shuffle, so a hot series or season
sends one small sketch per task instead of its rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_credited_people(directors: DataFrame, writers: DataFrame, episodes: DataFrame,
                           relative_sd: float = 0.02) -> DataFrame:
    """Estimated distinct non-empty person ids credited on each series.

    Every series with a credit row gets a row; empty list items count as
    credits but not as people.  ``relative_sd`` is the sketch's target
    relative standard deviation.

    A sketch grows with the people in it, so the many series with few people
    take little memory.
    """
    credits = directors.select("episode_id", "person_id").unionByName(writers.select("episode_id", "person_id"))
    owners = episodes.select("episode_id", "series_id").distinct()
    person = F.when(F.col("person_id") != "", F.col("person_id"))
    registers_log2 = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_sd))))
    return (credits.join(owners, "episode_id")
            .groupBy("series_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(person, registers_log2)).alias("approx_people")))


def approx_season_median(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median rating per series and season (NULL and NaN ratings left out).

    The median is one of the group's ratings; its rank is within
    ``n / accuracy`` of the exact median's.
    """
    rated = facts.where(F.col("season").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating"))
    return rated.groupBy("series_id", "season").agg(
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
        F.count(F.lit(1)).alias("rated_count"))
