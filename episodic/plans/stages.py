"""The stage graph from the five dumps to facts, credits and people."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.operators import extract
from episodic.operators.facts import episode_facts
from episodic.sources.tables import Dumps


@dataclass(frozen=True)
class Stages:
    """Lazily defined stage tables of one extraction (nothing runs until used)."""

    requested_ids: DataFrame
    series: DataFrame
    episodes: DataFrame
    ratings: DataFrame
    facts: DataFrame
    directors: DataFrame
    writers: DataFrame
    credited: DataFrame
    people: DataFrame
    names: DataFrame  # everyone's id and name, for joins from credited ids


def requested_series_ids(dumps: Dumps, ids: Iterable[str] | None = None) -> DataFrame:
    """The series ids a run asks for: the given list, or every episode parent."""
    if ids is None:
        return dumps.title_episode.select(F.col("parentTconst").alias("series_id")).distinct()
    spark = dumps.title_episode.sparkSession
    return spark.createDataFrame([(i,) for i in ids], "series_id string").distinct()


def derive_stages(dumps: Dumps, ids: Iterable[str] | None = None, year: int | None = None) -> Stages:
    """Define every stage table from the dumps (default: all series, any start year)."""
    ids = list(ids) if ids is not None else None
    series = extract.select_series(dumps.title_basics, dumps.title_episode, ids)
    candidates = series if ids is not None else extract.all_titles(dumps.title_basics)
    episodes = extract.select_episodes(dumps.title_episode, candidates, year)
    ratings = extract.select_ratings(dumps.title_ratings, episodes)
    facts = episode_facts(episodes, extract.all_ratings(dumps.title_ratings))
    directors = extract.explode_directors(dumps.title_crew, episodes)
    writers = extract.explode_writers(dumps.title_crew, episodes)
    credited = extract.credited_people(directors, writers)
    people = extract.select_people(dumps.name_basics, credited)
    return Stages(requested_series_ids(dumps, ids), series, episodes, ratings, facts, directors, writers,
                  credited, people, extract.all_people(dumps.name_basics))
