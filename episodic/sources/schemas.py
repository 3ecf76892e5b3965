"""Declared schemas of the five raw dumps and the one-time column renames."""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, D = T.StringType(), T.LongType(), T.DoubleType()

TITLE_BASICS = _schema(
    ("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S),
    ("isAdult", L), ("startYear", L), ("endYear", L), ("runtimeMinutes", L), ("genres", S),
)
TITLE_EPISODE = _schema(
    ("tconst", S), ("parentTconst", S), ("seasonNumber", L), ("episodeNumber", L),
)
TITLE_RATINGS = _schema(("tconst", S), ("averageRating", D), ("numVotes", L))
TITLE_CREW = _schema(("tconst", S), ("directors", S), ("writers", S))
NAME_BASICS = _schema(
    ("nconst", S), ("primaryName", S), ("birthYear", L), ("deathYear", L),
    ("primaryProfession", S), ("knownForTitles", S),
)

# Dump name -> declared schema.
DUMP_SCHEMAS = {
    "title_basics": TITLE_BASICS,
    "title_episode": TITLE_EPISODE,
    "title_ratings": TITLE_RATINGS,
    "title_crew": TITLE_CREW,
    "name_basics": NAME_BASICS,
}

# Id column of each dump (its first column).
DUMP_ID_COLUMN = {
    "title_basics": "tconst",
    "title_episode": "tconst",
    "title_ratings": "tconst",
    "title_crew": "tconst",
    "name_basics": "nconst",
}

# Raw column -> library column, applied once when a stage is cut from a dump.
SERIES_COLUMNS = {
    "tconst": "series_id",
    "titleType": "title_type",
    "primaryTitle": "title",
    "originalTitle": "original_title",
    "isAdult": "is_adult",
    "startYear": "start_year",
    "endYear": "end_year",
    "runtimeMinutes": "runtime_minutes",
    "genres": "genres",
}
EPISODE_COLUMNS = {
    "tconst": "episode_id",
    "parentTconst": "series_id",
    "seasonNumber": "season",
    "episodeNumber": "episode",
}
RATING_COLUMNS = {"tconst": "episode_id", "averageRating": "rating", "numVotes": "votes"}
PEOPLE_COLUMNS = {"nconst": "person_id", "primaryName": "name"}
