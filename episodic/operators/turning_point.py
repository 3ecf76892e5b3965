"""Where a series' rating level changes most clearly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.functions.sequence import BLOCK_ROWS, running_sum, with_positions
from episodic.functions.stats import EXACT_SUM_TYPE, watch_order
from episodic.operators.effects import usable_rating
from episodic.operators.extract import STAGES_CTE

# Splits whose squared errors differ by less are equally good; the earliest one counts.
TOLERANCE = 1e-6


def rating_turning_point(facts: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The split of each series' run, in watch order, that explains its ratings best.

    A split leaves the squared deviations of both parts from their own means.
    With n usable rows (ratings from 1 to 10) of mean m, splitting after the first
    k, whose ratings add up to s, takes (s - k m)^2 n / (k (n - k)) off the squared
    deviations of the whole run.  So one running sum gives all splits of a series,
    and a very long series is worked on in blocks of ``block_rows``.

    Series with one usable row have no split and no result.  Returns series_id,
    episode_count (n), episodes_before (k), the first row after the split
    (turn_episode_id, turn_season, turn_episode), avg_before and avg_after.
    """
    usable = (facts.where(usable_rating())
              .select("series_id", "episode_id", "season", "episode", F.col("rating").cast(EXACT_SUM_TYPE).alias("rating")))
    placed = with_positions(usable, ["series_id"], [*watch_order(), F.col("rating")])
    totals = (usable.groupBy("series_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
              .where("n > 1"))
    before = F.col("position") - 1
    splits = (running_sum(placed, ["series_id"], "rating", "sum", block_rows=block_rows).where("position > 1")
              .join(totals, "series_id")
              .withColumn("k", before).withColumn("sum", F.col("sum") - F.col("rating")))
    lead = F.col("sum").cast("double") - F.col("k") * F.col("total").cast("double") / F.col("n")
    gained = splits.withColumn("gain", lead * lead * F.col("n") / (F.col("k") * (F.col("n") - F.col("k"))))
    best = gained.groupBy("series_id").agg(F.max("gain").alias("best"))
    row = F.struct("k", "n", "episode_id", "season", "episode", "sum", "total")
    return (gained.join(best, "series_id").where(F.col("gain") >= F.col("best") - TOLERANCE)
            .groupBy("series_id").agg(F.min(row).alias("at"))
            .select("series_id", F.col("at.n").alias("episode_count"), F.col("at.k").alias("episodes_before"),
                    F.col("at.episode_id").alias("turn_episode_id"), F.col("at.season").alias("turn_season"),
                    F.col("at.episode").alias("turn_episode"), (F.col("at.sum").cast("double") / F.col("at.k")).alias("avg_before"),
                    ((F.col("at.total") - F.col("at.sum")).cast("double") / (F.col("at.n") - F.col("at.k")))
                    .alias("avg_after")))


TURNING_POINT_SQL = STAGES_CTE + """,
placed AS (
  SELECT *, row_number() OVER run AS j, count(*) OVER (PARTITION BY series_id) AS n,
         CAST(sum(CAST(rating AS DECIMAL(38, 10))) OVER run AS DOUBLE) - rating AS s,
         CAST(sum(CAST(rating AS DECIMAL(38, 10))) OVER (PARTITION BY series_id) AS DOUBLE) AS total
  FROM facts WHERE rating BETWEEN 1 AND 10 AND NOT isnan(rating)
  WINDOW run AS (PARTITION BY series_id ORDER BY season NULLS LAST, episode NULLS LAST, episode_id, rating
                 ROWS UNBOUNDED PRECEDING)),
splits AS (
  SELECT *, j - 1 AS k, -(s * s / (j - 1) + (total - s) * (total - s) / (n - j + 1)) AS cost FROM placed WHERE j > 1)
SELECT series_id, n AS episode_count, k AS episodes_before, episode_id AS turn_episode_id, season AS turn_season,
       episode AS turn_episode, s / k AS avg_before, (total - s) / (n - k) AS avg_after
FROM (SELECT *, min(cost) OVER (PARTITION BY series_id) AS lowest FROM splits) WHERE cost <= lowest + 1e-6
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY k) = 1
"""
