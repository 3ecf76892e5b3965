"""Contributor figures: ratings and reach of credited directors and writers.

Credits are joined to facts that were first reduced to one row per episode,
so the join key is the episode id (at most a few dozen credits each) and a
prolific person never concentrates row-level work.  Figures are then summed
per (series, person) before any join on the person id, which keeps the hot
person to one row per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.functions.stats import EXACT_MEAN_SQL, exact_sum, has_nan, mean_from_sums, rows
from episodic.operators.extract import STAGES_CTE
from episodic.session import scratch_location
from episodic.sources.stages import materialize


def series_people(directors: DataFrame, writers: DataFrame, episodes: DataFrame) -> DataFrame:
    """The people of each series: one row per series_id and person_id credited on any of its episodes.

    Items of credit lists that are empty are no people.
    """
    credits = directors.select("episode_id", "person_id").unionByName(writers.select("episode_id", "person_id"))
    owners = episodes.select("episode_id", "series_id").distinct()
    return credits.where("person_id <> ''").join(owners, "episode_id").select("series_id", "person_id").distinct()


def facts_per_episode(facts: DataFrame) -> DataFrame:
    """One row per episode id: its series, fact rows, rating sum and rated rows."""
    # Copies of an episode id are equal rows, so the id determines its series;
    # grouping by both keeps the aggregation hash-based.
    return facts.groupBy("episode_id", "series_id").agg(
        rows().alias("_rows"),
        exact_sum("rating").alias("_sum"),
        F.count(F.when(~F.isnan("rating"), F.col("rating"))).alias("_rated"),
        has_nan("rating").alias("_nan"),
    )


def _credit_sums(credits: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per series and person, from :func:`facts_per_episode`: pairs, rating sum, rated pairs."""
    paired = credits.join(episodes, "episode_id")
    return paired.groupBy("series_id", "person_id").agg(
        F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"), F.sum("_rated").alias("_rated"), F.max("_nan").alias("_nan"))


def _sums_by_role(directors: DataFrame, writers: DataFrame, facts: DataFrame) -> DataFrame:
    """Credit sums of directors and of writers, with their ``role``.

    The episodes' figures are stored and each role is summed on its own.
    Otherwise Spark does all of it in the same tasks, as everything is joined by
    episode, and each task needs memory for all the sorting at once.
    """
    episodes = materialize(facts_per_episode(facts), scratch_location(facts.sparkSession, "episode-sums"))
    return (_credit_sums(directors, episodes).withColumn("role", F.lit("director"))
            .unionByName(_credit_sums(writers, episodes).withColumn("role", F.lit("writer"))))


def _mean():
    return mean_from_sums(F.col("_sum"), F.col("_rated"), F.col("_nan"))


def person_ratings(credits: DataFrame, facts: DataFrame, people: DataFrame, min_episodes: int = 3,
                   by: str = "name", in_order: bool = True) -> DataFrame:
    """Credit count and mean rating per person in each series, best first.

    ``by="name"`` groups by credited name, so namesakes merge (NULL names form
    one group); ``by="person_id"`` keeps people apart.  A person listed twice
    on an episode counts twice; unresolved ids drop out.
    """
    sums = _credit_sums(credits, facts_per_episode(facts))
    named = sums.join(people.select("person_id", "name"), "person_id")
    grouped = named.groupBy("series_id", by).agg(
        F.sum("_rows").alias("episode_count"), F.sum("_sum").alias("_sum"), F.sum("_rated").alias("_rated"),
        F.max("_nan").alias("_nan"))
    result = grouped.where(F.col("episode_count") >= F.lit(min_episodes)).select(
        "series_id", by, "episode_count", _mean().alias("avg_rating"))
    return result if not in_order else result.orderBy(
        F.col("series_id").asc_nulls_last(), F.col("avg_rating").desc_nulls_last(), F.col(by).asc_nulls_last())


def director_ratings(directors: DataFrame, facts: DataFrame, people: DataFrame,
                     min_episodes: int = 3) -> DataFrame:
    """Director credit count and mean rating per name in each series."""
    return person_ratings(directors, facts, people, min_episodes)


def writer_ratings(writers: DataFrame, facts: DataFrame, people: DataFrame, min_episodes: int = 3) -> DataFrame:
    """Writer credit count and mean rating per name; every co-writer counts in full."""
    return person_ratings(writers, facts, people, min_episodes)


def person_ratings_by_id(directors: DataFrame, writers: DataFrame, facts: DataFrame, people: DataFrame,
                         min_episodes: int = 3) -> DataFrame:
    """Catalogue-wide credit count, series reach and mean rating per role and person id."""
    per_person = _sums_by_role(directors, writers, facts).groupBy("role", "person_id").agg(
        F.count(F.lit(1)).alias("series_count"), F.sum("_rows").alias("episode_count"),
        F.sum("_sum").alias("_sum"), F.sum("_rated").alias("_rated"), F.max("_nan").alias("_nan"))
    kept = per_person.where(F.col("episode_count") >= F.lit(min_episodes))
    return kept.join(people.select("person_id", "name"), "person_id", "left").select(
        "role", "person_id", "name", "series_count", "episode_count", _mean().alias("avg_rating"))


def person_career(directors: DataFrame, writers: DataFrame, facts: DataFrame, series: DataFrame) -> DataFrame:
    """Each credited person's reach: series, rated credits and span of series start years."""
    sums = (_sums_by_role(directors, writers, facts).groupBy("person_id", "series_id")
            .agg(F.sum("_rows").alias("_rows")))
    years = series.select("series_id", "start_year").groupBy("series_id").agg(
        F.min("start_year").alias("_first"), F.max("start_year").alias("_last"))
    return sums.join(years, "series_id", "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("series_count"),
        F.sum("_rows").alias("credit_count"),
        F.min("_first").alias("first_series_year"),
        F.max("_last").alias("last_series_year"),
    )


def director_consistency(directors: DataFrame, facts: DataFrame, people: DataFrame,
                         min_episodes: int = 3) -> DataFrame:
    """How much each director's episodes scatter around their own season's mean.

    Only ratings from 1 to 10 count.  A rating's lift is its distance from the
    season's mean, so a steady director has a small spread of lifts at any level.
    One row per person id with at least ``min_episodes`` credited ratings:
    person_id, name, episode_count and lift_stddev (sample standard deviation).
    """
    from episodic.functions.stats import exact_mean, exact_stddev, join_on_group
    from episodic.operators.analysis import SEASON_KEY

    usable = facts.where(F.col("rating").between(1, 10) & ~F.isnan("rating"))
    means = usable.groupBy(*SEASON_KEY).agg(exact_mean("rating").alias("_season_mean"))
    lifts = join_on_group(usable, means, SEASON_KEY).select(
        "episode_id", (F.col("rating") - F.col("_season_mean")).alias("_lift"))
    spread = (directors.where(F.col("person_id") != "").join(lifts, "episode_id").groupBy("person_id")
              .agg(rows().alias("episode_count"), exact_stddev("_lift").alias("lift_stddev"))
              .where(F.col("episode_count") >= min_episodes))
    return (spread.join(people.select("person_id", "name"), "person_id", "left")
            .select("person_id", "name", "episode_count", "lift_stddev"))


def director_lift(directors: DataFrame, facts: DataFrame, people: DataFrame, min_episodes: int = 3) -> DataFrame:
    """How far each director's episodes rate above their own season's mean.

    A season's mean is the exact mean of its ratings; an episode's lift is its
    rating minus that mean, which removes series and season level so
    directors of different shows compare fairly.  Per director (person id,
    catalogue-wide, at least ``min_episodes`` credit pairs): series reach,
    credit pairs, and the mean lift over pairs with a usable lift (rated, in a
    season without NaN).  Lifts are summed per episode before the credit join.
    """
    from episodic.operators.analysis import SEASON_KEY
    from episodic.functions.stats import exact_mean, join_on_group

    means = facts.groupBy(*SEASON_KEY).agg(exact_mean("rating").alias("_season_mean"))
    lift = F.col("rating") - F.col("_season_mean")
    usable = lift.isNotNull() & ~F.isnan(lift)
    per_episode = (join_on_group(facts, means, SEASON_KEY)
                   .groupBy("episode_id", "series_id")
                   .agg(rows().alias("_rows"), F.sum(F.when(usable, lift)).alias("_lift"),
                        F.count(F.when(usable, lift)).alias("_lifted")))
    per_series = (directors.join(per_episode, "episode_id")
                  .groupBy("person_id", "series_id")
                  .agg(F.sum("_rows").alias("_rows"), F.sum("_lift").alias("_lift"), F.sum("_lifted").alias("_lifted")))
    per_person = per_series.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("series_count"), F.sum("_rows").alias("episode_count"),
        F.try_divide(F.sum("_lift"), F.sum("_lifted").cast("double")).alias("avg_lift"))
    kept = per_person.where(F.col("episode_count") >= F.lit(min_episodes))
    return (kept.join(people.select("person_id", "name"), "person_id", "left")
            .select("person_id", "name", "series_count", "episode_count", "avg_lift")
            .orderBy(F.col("avg_lift").desc_nulls_last(), F.col("person_id")))


def credited_namesakes(people: DataFrame) -> DataFrame:
    """Names held by two or more credited person ids, with those ids ascending."""
    distinct_people = people.where(F.col("name").isNotNull()).select("name", "person_id").distinct()
    return (distinct_people.groupBy("name")
            .agg(F.count(F.lit(1)).alias("person_count"), F.array_sort(F.collect_list("person_id")).alias("person_ids"))
            .where(F.col("person_count") >= 2))


def _person_ratings_sql(role: str) -> str:
    return STAGES_CTE + f"""
SELECT f.series_id, p.name, COUNT(*) AS episode_count, {EXACT_MEAN_SQL.format(c="f.rating")} AS avg_rating
FROM {role} c JOIN facts f ON f.episode_id = c.episode_id JOIN people p ON p.person_id = c.person_id
GROUP BY f.series_id, p.name
HAVING COUNT(*) >= 3
"""


DIRECTOR_RATINGS_SQL = _person_ratings_sql("directors")
WRITER_RATINGS_SQL = _person_ratings_sql("writers")

PERSON_RATINGS_BY_ID_SQL = STAGES_CTE + f"""
SELECT c.role, c.person_id, any_value(p.name) AS name, COUNT(DISTINCT f.series_id) AS series_count,
       COUNT(*) AS episode_count, {EXACT_MEAN_SQL.format(c="f.rating")} AS avg_rating
FROM (SELECT 'director' AS role, * FROM directors UNION ALL SELECT 'writer' AS role, * FROM writers) c
JOIN facts f ON f.episode_id = c.episode_id
LEFT JOIN people p ON p.person_id = c.person_id
GROUP BY c.role, c.person_id
HAVING COUNT(*) >= 3
"""

PERSON_CAREER_SQL = STAGES_CTE + """
SELECT c.person_id, COUNT(DISTINCT f.series_id) AS series_count, COUNT(*) AS credit_count,
       MIN(s.start_year) AS first_series_year, MAX(s.start_year) AS last_series_year
FROM (SELECT * FROM directors UNION ALL SELECT * FROM writers) c
JOIN facts f ON f.episode_id = c.episode_id
LEFT JOIN series s ON s.series_id = f.series_id
GROUP BY c.person_id
"""

CREDITED_NAMESAKES_SQL = STAGES_CTE + """
SELECT name, COUNT(DISTINCT person_id) AS person_count, list_sort(list(DISTINCT person_id)) AS person_ids
FROM people WHERE name IS NOT NULL
GROUP BY name HAVING COUNT(DISTINCT person_id) >= 2
"""

# Components by recursive label propagation over the (person, episode) graph.
COLLABORATION_COMPONENTS_SQL = STAGES_CTE + """,
credits AS (SELECT DISTINCT episode_id, person_id FROM (SELECT * FROM directors UNION ALL SELECT * FROM writers)
            WHERE person_id <> ''),
links AS (SELECT DISTINCT a.person_id AS src, b.person_id AS dst
          FROM credits a JOIN credits b ON a.episode_id = b.episode_id),
reach AS (SELECT * FROM (
  WITH RECURSIVE walk(src, dst) AS (
    SELECT src, dst FROM links
    UNION SELECT w.src, l.dst FROM walk w JOIN links l ON l.src = w.dst)
  SELECT src, min(dst) AS component_id FROM walk GROUP BY src))
SELECT src AS person_id, component_id, COUNT(*) OVER (PARTITION BY component_id) AS component_size FROM reach
"""

DIRECTOR_LIFT_SQL = STAGES_CTE + f""",
means AS (SELECT series_id, season, {EXACT_MEAN_SQL.format(c="rating")} AS mean FROM facts GROUP BY ALL),
lifted AS (SELECT f.*, f.rating - m.mean AS lift FROM facts f
           JOIN means m ON m.series_id = f.series_id AND m.season IS NOT DISTINCT FROM f.season)
SELECT d.person_id, any_value(p.name) AS name, COUNT(DISTINCT l.series_id) AS series_count,
       COUNT(*) AS episode_count,
       SUM(l.lift) FILTER (WHERE NOT isnan(l.lift)) / COUNT(l.lift) FILTER (WHERE NOT isnan(l.lift)) AS avg_lift
FROM directors d JOIN lifted l ON l.episode_id = d.episode_id
LEFT JOIN people p ON p.person_id = d.person_id
GROUP BY d.person_id HAVING COUNT(*) >= 3
"""
