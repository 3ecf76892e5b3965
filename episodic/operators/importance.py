"""How central each person is in the network of people who work together."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episodic.session import scratch_location
from episodic.sources.stages import materialize

log = logging.getLogger(__name__)


def _received(crews: DataFrame, people: DataFrame) -> DataFrame:
    """What each person gets back when all share their importance among their episodes."""
    shares = people.select("person", (F.col("importance") / F.col("episode_count")).alias("share"))
    given = crews.select("episode", F.explode("crew").alias("person")).join(shares, "person")
    return (given.withColumn("part", F.avg("share").over(Window.partitionBy("episode")))
            .groupBy("person").agg(F.sum("part").alias("received")))


def contributor_importance(directors: DataFrame, writers: DataFrame, passed_on: float = 0.85,
                           tolerance: float = 5e-4) -> DataFrame:
    """Importance of every credited person, within ``tolerance`` of its exact value.

    A person shares their importance equally among their episodes, and an episode
    shares what it gets equally among its people.  Importance is ``passed_on``
    times what comes back, plus the rest of 1.  Someone who never shares an
    episode has 1, and the people of a connected network have 1 on average.

    Sharing back and forth has no eigenvalue outside 0 to 1, so Chebyshev's
    weights for the steps are known beforehand; they need about a fifth of the
    rounds that plain repetition takes.  People and episodes are numbered first,
    as each round moves every credit by person, by episode and back; the driver
    sees one row of it.

    Credits without a person are left out, and repeated ones count once.
    Returns person_id, episode_count and importance.
    """
    spark = directors.sparkSession
    credits = (directors.select("episode_id", "person_id").union(writers.select("episode_id", "person_id"))
               .where("person_id <> ''").distinct())
    credits = materialize(credits, scratch_location(spark, "importance-credits"))
    names = materialize(credits.groupBy("person_id").agg(F.count("*").alias("episode_count"))
                        .withColumn("person", F.monotonically_increasing_id()), scratch_location(spark, "importance-people"))
    crews = materialize(credits.join(names, "person_id").groupBy("episode_id").agg(F.collect_list("person").alias("crew"))
                        .select(F.monotonically_increasing_id().alias("episode"), "crew"),
                        scratch_location(spark, "importance-crews"))
    people = names.select("person", "episode_count", F.lit(1.0).alias("importance"), F.lit(0.0).alias("step"))
    low, high = 1 - passed_on, 1.0
    middle, half = (high + low) / 2, (high - low) / 2
    keep, add = 0.0, 1 / middle
    ratio = half / middle
    while True:
        gap = F.lit(low) + passed_on * F.col("received") - F.col("importance")
        people = materialize(people.join(_received(crews, people), "person").withColumn("gap", gap).drop("received"),
                             scratch_location(spark, "importance"))
        # An error is at most the largest gap per episode, times the person's episodes, over what isn't passed on.
        worst = people.agg(F.max(F.abs("gap") / F.col("episode_count")).alias("gap"),
                           F.max(F.try_divide(F.col("episode_count"), F.col("importance"))).alias("episodes"),
                           F.min("importance").alias("least")).first()
        found = names.select("person", "person_id").join(people, "person").select("person_id", "episode_count", "importance")
        if worst.gap is None:  # nobody is credited
            return found
        error = worst.gap * worst.episodes / low
        log.info("importance is within %g", error)
        if worst.least > 0 and error <= tolerance / (1 + tolerance):
            return found
        step = keep * F.col("step") + add * F.col("gap")
        people = people.select("person", "episode_count", (F.col("importance") + step).alias("importance"), step.alias("step"))
        following = 1 / (2 * middle / half - ratio)
        keep, add, ratio = following * ratio, 2 * following / half, following
