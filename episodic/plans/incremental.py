"""Keeping facts and rolling means up to date with dated rating deliveries.

Only series that a delivery touches are worked out again.  Their slices are
written anew, with the stored rows of the other series in them as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.operators.deliveries import upsert_newest
from episodic.operators.facts import episode_facts, rolling_rating
from episodic.plans.merge import merge_ratings, store_ratings
from episodic.session import scratch_location
from episodic.sources.stages import materialize
from episodic.sources.versions import VersionedTable

FACTS = "series_id string, episode_id string, season long, episode long, rating double, votes long"
ROLLING = "series_id string, episode_id string, season long, episode long, rating double, rolling_avg double"


class RatingTables:
    """Ratings, facts and rolling means stored under ``root``.

    ``episodes`` are the selected episode links.  ``slices`` is the number of
    parts that can be replaced on their own; a series is always in one of them.
    """

    def __init__(self, spark: SparkSession, root: str, episodes: DataFrame, slices: int = 32):
        self.spark, self.episodes, self.ratings = spark, episodes, f"{root.rstrip('/')}/ratings"
        self.slice_number = f"pmod(xxhash64(series_id), {slices})"
        self.facts = VersionedTable(spark, f"{root}/facts", FACTS, self.slice_number)
        self.rolling = VersionedTable(spark, f"{root}/rolling", ROLLING, self.slice_number)

    def build(self, title_ratings: DataFrame) -> None:
        """Store all three tables from the ratings dump, whose lines are older than any delivery."""
        undated = F.lit(None).cast("timestamp_ntz").alias("delivered_at")
        ratings = store_ratings(title_ratings, self.ratings, undated)
        self.facts.publish(self._facts(self.episodes, ratings))
        self.rolling.publish(rolling_rating(self.facts.read()))

    def update(self, lines: DataFrame) -> None:
        """Merge delivery ``lines(title_id, rating, votes, delivered_at)`` and rebuild the series they touch.

        The newest line of a title counts, so lines may come in any order and
        split, and more than once.  After an update that stopped half-way, apply
        the same lines again.
        """
        ratings = merge_ratings(self.spark, self.ratings, lines, upsert_newest)
        touched = materialize(
            self.episodes.join(lines.select(F.col("title_id").alias("episode_id")), "episode_id", "left_semi")
            .select("series_id").distinct(), scratch_location(self.spark, "touched-series"))
        slices = {row[0] for row in touched.select(F.expr(self.slice_number).cast("int")).distinct().collect()}
        if slices:
            self._replace(self.facts, self._facts(self.episodes.join(touched, "series_id", "left_semi"), ratings),
                          touched, slices)
            fresh = self.facts.read(slices).join(touched, "series_id", "left_semi")
            self._replace(self.rolling, rolling_rating(fresh), touched, slices)

    @staticmethod
    def _facts(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
        return episode_facts(episodes, ratings.select(F.col("title_id").alias("episode_id"), "rating", "votes"))

    @staticmethod
    def _replace(table: VersionedTable, rebuilt: DataFrame, touched: DataFrame, slices: set[int]) -> None:
        others = table.read(slices).join(touched, "series_id", "left_anti")
        table.publish(others.unionByName(rebuilt), slices)
