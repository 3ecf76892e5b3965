"""Small hand-built dumps for unit tests (all names and ids are made up)."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import SparkSession

from episodic.sources.schemas import NAME_BASICS, TITLE_BASICS, TITLE_CREW, TITLE_EPISODE, TITLE_RATINGS
from episodic.sources.tables import Dumps

SERIES = "tt0000"

# Six episodes in two seasons: (id, season, episode, rating, votes, director, writer).
CLEAN_EPISODES = [
    ("tt0001", 1, 1, 8.0, 5000, "nm001", "nm010"),
    ("tt0002", 1, 2, 8.2, 5100, "nm001", "nm010"),
    ("tt0003", 1, 3, 8.4, 5200, "nm001", "nm010"),
    ("tt0004", 2, 1, 8.6, 5300, "nm002", "nm010"),
    ("tt0005", 2, 2, 8.8, 5400, "nm002", "nm010"),
    ("tt0006", 2, 3, 9.0, 5500, "nm001", "nm010"),
]
PEOPLE = [("nm001", "Director A"), ("nm002", "Director B"), ("nm010", "Writer X")]


def series_row(tconst, start_year=2004, title="Made-up Show", genres="Drama"):
    return (tconst, "tvSeries", title, title, 0, start_year, None, 44, genres)


def make_dumps(spark: SparkSession, episodes=None, series=None, people=None, extra_ratings=None,
               crew=None) -> Dumps:
    """Dumps for one or more series from compact episode tuples.

    ``episodes`` rows are (id, season, episode, rating, votes, director, writer)
    with an optional eighth field naming the series (default ``tt0000``);
    a rating of ``"unrated"`` leaves the episode without a rating line.
    """
    episodes = CLEAN_EPISODES if episodes is None else episodes
    series = series if series is not None else [series_row(SERIES)]
    people = PEOPLE if people is None else people
    links, ratings, crews = [], [], []
    for row in episodes:
        eid, season, ep, rating, votes, director, writer = row[:7]
        parent = row[7] if len(row) > 7 else SERIES
        links.append((eid, parent, season, ep))
        if rating != "unrated":
            ratings.append((eid, rating, votes))
        crews.append((eid, director, writer))
    ratings += list(extra_ratings or [])
    return Dumps(
        title_basics=spark.createDataFrame(series, TITLE_BASICS),
        title_episode=spark.createDataFrame(links, TITLE_EPISODE),
        title_ratings=spark.createDataFrame(ratings, TITLE_RATINGS),
        title_crew=spark.createDataFrame(crew if crew is not None else crews, TITLE_CREW),
        name_basics=spark.createDataFrame([(n, name, None, None, None, None) for n, name in people], NAME_BASICS),
    )


def plan_of(df):
    """The physical plan that Spark makes for ``df``, as ``explain`` prints it."""
    with contextlib.redirect_stdout(io.StringIO()) as printed:
        df.explain()
    return printed.getvalue()
