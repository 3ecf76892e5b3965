"""Extraction: cut the raw dumps down to the selected series and their parts.

Every stage keeps repeated dump lines as delivered; later checks decide what
to do about them.  Membership tests are semi-joins against de-duplicated key
sets, so a series with many episodes contributes one key, not one per line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.sources.schemas import EPISODE_COLUMNS, PEOPLE_COLUMNS, RATING_COLUMNS, SERIES_COLUMNS


def _renamed(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.select([F.col(raw).alias(name) for raw, name in mapping.items()])


def _id_set(ids: Iterable[str] | DataFrame, column: str) -> DataFrame | list[str]:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).alias(column)).distinct()
    return list(ids)


def select_series(title_basics: DataFrame, title_episode: DataFrame | None = None,
                  ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Title rows of the requested series, all columns, renamed once.

    ``ids`` is a list (or a one-column DataFrame) of title ids; by default every
    title that appears as an episode's parent is selected, whatever its type.
    """
    series = _renamed(title_basics, SERIES_COLUMNS)
    if ids is None:
        if title_episode is None:
            raise ValueError("select_series needs title_episode when no ids are given")
        ids = title_episode.select("parentTconst")
    wanted = _id_set(ids, "series_id")
    if isinstance(wanted, list):
        return series.where(F.col("series_id").isin(wanted))
    return series.join(wanted, "series_id", "left_semi")


def select_episodes(title_episode: DataFrame, series: DataFrame, year: int | None = None) -> DataFrame:
    """Episode links whose parent is a selected series (optionally of one start year).

    Series rows are unique per id (title ids are unique), so their ids need no
    de-duplication before the semi-join.
    """
    chosen = series if year is None else series.where(F.col("start_year") == F.lit(year))
    keys = chosen.select("series_id")
    return _renamed(title_episode, EPISODE_COLUMNS).join(keys, "series_id", "left_semi").select(
        "episode_id", "series_id", "season", "episode")


def all_titles(title_basics: DataFrame) -> DataFrame:
    """Every title row as a candidate series.

    Selecting episodes whose parent is any title equals selecting those whose
    parent is a default-selected series (an episode's parent is always among
    the parents), and it skips de-duplicating the parents first.
    """
    return _renamed(title_basics, SERIES_COLUMNS)


def all_ratings(title_ratings: DataFrame) -> DataFrame:
    """Every rating line under library column names.

    Joining episodes to these directly gives the same facts as joining them
    to :func:`select_ratings` (the inner join already keeps only ratings of
    selected episodes), without first building the selected-id set.
    """
    return _renamed(title_ratings, RATING_COLUMNS)


def select_ratings(title_ratings: DataFrame, episodes: DataFrame) -> DataFrame:
    """Rating lines of the selected episodes, values unchanged, repeats kept."""
    keys = episodes.select("episode_id").distinct()
    return _renamed(title_ratings, RATING_COLUMNS).join(keys, "episode_id", "left_semi").select(
        "episode_id", "rating", "votes")


def explode_credits(title_crew: DataFrame, episodes: DataFrame, role_column: str) -> DataFrame:
    """One row per item of a comma-separated crew list of a selected episode.

    Items are kept verbatim: no trimming, no de-duplication, and an empty item
    is an empty string.  NULL lists give no rows.
    """
    keys = episodes.select("episode_id").distinct()
    crew = title_crew.select(F.col("tconst").alias("episode_id"), F.col(role_column).alias("_list"))
    return (crew.where(F.col("_list").isNotNull())
            .join(keys, "episode_id", "left_semi")
            .select("episode_id", F.explode(F.split(F.col("_list"), ",", -1)).alias("person_id")))


def explode_directors(title_crew: DataFrame, episodes: DataFrame) -> DataFrame:
    """Director credits of the selected episodes."""
    return explode_credits(title_crew, episodes, "directors")


def explode_writers(title_crew: DataFrame, episodes: DataFrame) -> DataFrame:
    """Writer credits of the selected episodes."""
    return explode_credits(title_crew, episodes, "writers")


def credited_people(directors: DataFrame, writers: DataFrame) -> DataFrame:
    """Distinct person ids credited in either role, compared as exact text."""
    return directors.select("person_id").union(writers.select("person_id")).distinct()


def all_people(name_basics: DataFrame) -> DataFrame:
    """Every people row under library column names.

    Joining credits to these gives the same rows as joining them to
    :func:`select_people`, without first building the set of credited ids.
    """
    return _renamed(name_basics, PEOPLE_COLUMNS)


def select_people(name_basics: DataFrame, credited: DataFrame) -> DataFrame:
    """People rows of the credited ids: id and name, unchanged."""
    return _renamed(name_basics, PEOPLE_COLUMNS).join(credited.select("person_id"), "person_id", "left_semi")


# Reference SQL (DuckDB, over the raw dumps registered under their names) for
# the extraction chain with default parameters: every parent series, no year.
SELECTED_SERIES_SQL = """
SELECT tconst AS series_id, titleType AS title_type, primaryTitle AS title,
       originalTitle AS original_title, isAdult AS is_adult, startYear AS start_year,
       endYear AS end_year, runtimeMinutes AS runtime_minutes, genres
FROM title_basics
WHERE tconst IN (SELECT parentTconst FROM title_episode)
"""

SELECTED_EPISODES_SQL = """
SELECT tconst AS episode_id, parentTconst AS series_id,
       seasonNumber AS season, episodeNumber AS episode
FROM title_episode
WHERE parentTconst IN (SELECT series_id FROM (""" + SELECTED_SERIES_SQL + """))
"""

SELECTED_RATINGS_SQL = """
SELECT tconst AS episode_id, averageRating AS rating, numVotes AS votes
FROM title_ratings
WHERE tconst IN (SELECT episode_id FROM (""" + SELECTED_EPISODES_SQL + """))
"""


def _credits_sql(column: str) -> str:
    return f"""
SELECT tconst AS episode_id, UNNEST(string_split({column}, ',')) AS person_id
FROM title_crew
WHERE {column} IS NOT NULL
  AND tconst IN (SELECT episode_id FROM ({SELECTED_EPISODES_SQL}))
"""


DIRECTOR_CREDITS_SQL = _credits_sql("directors")
WRITER_CREDITS_SQL = _credits_sql("writers")

CREDITED_PEOPLE_SQL = (
    "SELECT person_id FROM (" + DIRECTOR_CREDITS_SQL + ") UNION SELECT person_id FROM ("
    + WRITER_CREDITS_SQL + ")"
)

SELECTED_PEOPLE_SQL = """
SELECT nconst AS person_id, primaryName AS name
FROM name_basics
WHERE nconst IN (SELECT person_id FROM (""" + CREDITED_PEOPLE_SQL + """))
"""

# Common table expressions naming the default stages, for SQL built on them.
STAGES_CTE = (
    "WITH series AS (" + SELECTED_SERIES_SQL + "),\n"
    "episodes AS (" + SELECTED_EPISODES_SQL + "),\n"
    "ratings AS (" + SELECTED_RATINGS_SQL + "),\n"
    "facts AS (SELECT e.series_id, e.episode_id, e.season, e.episode, r.rating, r.votes\n"
    "          FROM episodes e JOIN ratings r ON r.episode_id = e.episode_id),\n"
    "directors AS (" + DIRECTOR_CREDITS_SQL + "),\n"
    "writers AS (" + WRITER_CREDITS_SQL + "),\n"
    "people AS (" + SELECTED_PEOPLE_SQL + ")\n"
)
