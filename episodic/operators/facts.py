"""The facts table and the watch-order sequences built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.functions.sequence import previous_value, trailing_mean, with_positions
from episodic.functions.stats import SERIES_KEY, watch_order
from episodic.operators.extract import STAGES_CTE

FACT_COLUMNS = ["series_id", "episode_id", "season", "episode", "rating", "votes"]


def episode_facts(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per pair of an episode line and a rating line of the same id.

    Unrated episodes drop out and repeated lines multiply, as an inner join
    does.  The result is not sorted; use :func:`in_watch_order` when storing.
    """
    return episodes.join(ratings, "episode_id", "inner").select(*FACT_COLUMNS)


def in_watch_order(df: DataFrame) -> DataFrame:
    """Sort rows per series in watch order (a range-partitioned global sort)."""
    return df.orderBy(F.col("series_id").asc_nulls_last(), *watch_order())


def watch_positions(facts: DataFrame, name: str = "watch_order") -> DataFrame:
    """Facts with each row's 1-based position in its series' watch order."""
    return with_positions(facts, SERIES_KEY, watch_order(), name=name)


def rolling_rating(facts: DataFrame, size: int = 5) -> DataFrame:
    """Mean rating of each row and the ``size - 1`` rows before it in watch order.

    The frame counts rows, crosses season boundaries and ignores gaps in the
    numbering; it is shorter at the start of a series.
    """
    positioned = watch_positions(facts.select("series_id", "episode_id", "season", "episode", "rating"),
                                 name="_pos")
    return trailing_mean(positioned, SERIES_KEY, "rating", size, "rolling_avg", position="_pos").select(
        "series_id", "episode_id", "season", "episode", "rating", "rolling_avg")


def trend_series(facts: DataFrame, size: int = 5) -> DataFrame:
    """Data behind the rolling-average plot: watch position and rolling mean."""
    positioned = watch_positions(facts.select("series_id", "episode_id", "season", "episode", "rating"),
                                 name="watch_order")
    return trailing_mean(positioned, SERIES_KEY, "rating", size, "rolling_avg", position="watch_order").select(
        "series_id", "watch_order", "season", "episode", "rolling_avg")


def episode_rating_change(facts: DataFrame) -> DataFrame:
    """Rating change from the previous episode in watch order, per series."""
    positioned = watch_positions(facts.select("series_id", "episode_id", "season", "episode", "rating"),
                                 name="_pos")
    return (previous_value(positioned, SERIES_KEY, "rating", "prev_rating", position="_pos")
            .select("series_id", "episode_id", "season", "episode", "rating", "prev_rating",
                    (F.col("rating") - F.col("prev_rating")).alias("rating_change")))


WATCH_ORDER_SQL = "ORDER BY season NULLS LAST, episode NULLS LAST, episode_id"

EPISODE_FACTS_SQL = STAGES_CTE + "SELECT * FROM facts"

ROLLING_RATING_SQL = STAGES_CTE + f"""
SELECT series_id, episode_id, season, episode, rating,
       AVG(rating) OVER (PARTITION BY series_id {WATCH_ORDER_SQL}
                         ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_avg
FROM facts
"""

TREND_SERIES_SQL = STAGES_CTE + f"""
SELECT series_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY series_id {WATCH_ORDER_SQL}) AS BIGINT) AS watch_order,
       season, episode,
       AVG(rating) OVER (PARTITION BY series_id {WATCH_ORDER_SQL}
                         ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_avg
FROM facts
"""

EPISODE_RATING_CHANGE_SQL = STAGES_CTE + f"""
SELECT series_id, episode_id, season, episode, rating, prev_rating, rating - prev_rating AS rating_change
FROM (SELECT *, LAG(rating) OVER (PARTITION BY series_id {WATCH_ORDER_SQL}) AS prev_rating FROM facts)
"""
