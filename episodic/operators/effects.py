"""Each person's own effect on episode ratings, apart from the season and from colleagues.

All effects are solved for together: a sparse penalised least-squares problem
with one unknown per person and one per season.  The conjugate gradient method
needs only joins and sums over the credits in each step, so neither the credits
nor the people are ever in one place; the driver sees a handful of totals.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episodic.session import scratch_location
from episodic.sources.stages import materialize

log = logging.getLogger(__name__)


def usable_rating() -> Column:
    """Ratings from 1 to 10; NULL and NaN are not."""
    return F.col("rating").between(1.0, 10.0) & ~F.isnan("rating")


def credited_rows(facts: DataFrame, directors: DataFrame, writers: DataFrame) -> DataFrame:
    """One row per person and credited episode, with the size of its season.

    Seasons are numbered, and episodes within their season.  ``rows`` counts the
    episode's usable fact rows, and ``surplus`` adds up how far their ratings lie
    above the season's mean.
    """
    spark = facts.sparkSession
    # A NULL season is one season; the series' id comes last, so that keys can't collide.
    level = F.concat_ws("|", F.coalesce(F.col("season").cast("string"), F.lit("-")), "series_id")
    episodes = materialize(facts.where(usable_rating()).groupBy(level.alias("level"), "episode_id")
                           .agg(F.count("*").alias("rows"), F.sum("rating").alias("total")),
                           scratch_location(spark, "effects-episodes"))
    seasons = materialize(episodes.groupBy("level").agg(F.sum("rows").alias("season_rows"), F.sum("total").alias("season_total"))
                          .withColumn("season", F.monotonically_increasing_id()), scratch_location(spark, "effects-seasons"))
    surplus = F.col("total") - F.col("rows") * F.col("season_total") / F.col("season_rows")
    place = F.row_number().over(Window.partitionBy("season").orderBy("episode_id"))
    placed = episodes.join(seasons, "level").select("season", "season_rows", "episode_id", place.alias("episode"), "rows",
                                                    surplus.alias("surplus"))
    people = (directors.select("episode_id", "person_id").union(writers.select("episode_id", "person_id"))
              .where("person_id <> ''").distinct())
    return placed.join(people, "episode_id").drop("episode_id")


def _stored_by_person(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored in buckets of ``person``, so that joins on it move no rows.

    Only a catalogue table can have buckets; its entry goes at once, the files stay.
    """
    spark = df.sparkSession
    location = scratch_location(spark, label)
    name = location.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, "person").option("path", location).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def _pull(credits: DataFrame, people: DataFrame, penalty: float) -> DataFrame:
    """Per person, the problem's matrix times the column ``step``.

    An episode gets the steps of its people, less the mean over its season's
    rows, and hands the result back to each of them.  A step travels once to each
    season of its person, and is dealt to the episodes there.
    """
    sent = credits.join(people.select("person", "step"), "person").repartition("season")
    steps = F.sum("step").over(Window.partitionBy("season", "episode"))
    mean = F.sum(F.col("rows") * F.col("step")).over(Window.partitionBy("season")) / F.col("season_rows")
    sums = (sent.select("person", "season", "season_rows", "step", "rows", F.explode("episodes").alias("episode"))
            .withColumn("steps", steps).withColumn("mean", mean)
            .groupBy("person").agg(F.sum(F.col("rows") * (F.col("steps") - F.col("mean"))).alias("shares")))
    return people.join(sums, "person").withColumn("pull", F.col("shares") + penalty * F.col("step")).drop("shares")


def contributor_effects(facts: DataFrame, directors: DataFrame, writers: DataFrame, penalty: float = 10.0,
                        tolerance: float = 5e-5) -> DataFrame:
    """Effect of every person with a rated credit, in rating points.

    A row's fitted rating is the level of its season plus the effects of its
    people.  Levels and effects minimise the squared errors over all usable rows
    plus ``penalty`` times the squared effects.  Every effect is within
    ``tolerance`` of that solution: what is left of the gradient, divided by the
    penalty, bounds the error.

    Someone credited on every row of all their seasons can't be told from the
    seasons' levels and has effect 0.  Returns person_id, episode_count and effect.
    """
    spark = facts.sparkSession
    rows = materialize(credited_rows(facts, directors, writers), scratch_location(spark, "effects-rows"))
    per_season = rows.groupBy("person_id", "season").agg(
        F.sum("rows").alias("rows"), F.sum("surplus").alias("surplus"), F.first("season_rows").alias("season_rows"))
    # Steps are scaled by the matrix's diagonal, as some people have thousands of credits and most have few.
    own = F.sum(F.col("rows") - F.col("rows") * F.col("rows") / F.col("season_rows")) + penalty
    names = materialize(per_season.groupBy("person_id")
                        .agg(F.sum("rows").alias("episode_count"), own.alias("scale"), F.sum("surplus").alias("gap"))
                        .withColumn("person", F.monotonically_increasing_id()), scratch_location(spark, "effects-people"))
    # Each step of the solution moves all credits, so they are numbered and packed by person and season first.
    credits = (rows.join(names.select("person_id", "person"), "person_id").groupBy("person", "season", "season_rows", "rows")
               .agg(F.collect_list("episode").alias("episodes")))
    credits = _stored_by_person(credits.repartition("person"), "effects-credits")
    people = names.repartition("person").select("person", "scale", F.lit(0.0).alias("effect"), "gap", (F.col("gap") / F.col("scale")).alias("step"))

    def named(effect: Column) -> DataFrame:
        return (names.select("person", "person_id", "episode_count").join(people.select("person", effect.alias("effect")), "person")
                .drop("person"))

    while True:
        people = _stored_by_person(_pull(credits, people, penalty), "effects")
        gap, pull, step, scale = (F.col(name) for name in ("gap", "pull", "step", "scale"))
        t = people.agg(*[F.sum(product).alias(name) for name, product in {
            "step_pull": step * pull, "gap_gap": gap * gap, "gap_pull": gap * pull, "pull_pull": pull * pull,
            "scaled": gap * gap / scale, "scaled_pull": gap * pull / scale, "scaled_pulls": pull * pull / scale}.items()]).first()
        if not t.step_pull:  # nobody, or nothing to explain
            return named(F.col("effect"))
        length = t.scaled / t.step_pull
        left = max(0.0, t.gap_gap - 2 * length * t.gap_pull + length ** 2 * t.pull_pull) ** 0.5
        log.info("effects are within %g", left / penalty)
        effect = F.col("effect") + length * step
        if left <= tolerance * penalty:
            return named(effect)
        turn = (t.scaled - 2 * length * t.scaled_pull + length ** 2 * t.scaled_pulls) / t.scaled
        new_gap = gap - length * pull
        people = people.select("person", "scale", effect.alias("effect"), new_gap.alias("gap"),
                               (new_gap / scale + turn * step).alias("step"))
