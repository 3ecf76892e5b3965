"""Publish results from dirty dumps: set aside what breaks a hard check, and build on the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episodic.plans.catalogue import CatalogueRun, build_catalogue
from episodic.sources.stages import materialize
from episodic.sources.tables import Dumps


def _set_aside(lines: DataFrame, table: str, reason: Column) -> DataFrame:
    """Quarantine rows of ``lines``; the line itself is kept as JSON."""
    return lines.select(F.lit(table).alias("table_name"), "tconst", reason.alias("reason"),
                        F.to_json(F.struct(*lines.columns), {"ignoreNullFields": "false"}).alias("line"))


def _rating_fault() -> Column:
    """What is wrong with a rating line, or NULL; a missing value is no fault, NaN counts as above 10."""
    faults = F.concat_ws(" and ", F.when((F.col("averageRating") < 1) | (F.col("averageRating") > 10), "rating outside 1 to 10"),
                         F.when(F.col("numVotes") <= 0, "votes not positive"))
    return F.nullif(faults, F.lit(""))


def _listed(column: str) -> Column:
    """The people of a comma-separated list without outer white space, empty items and repeats."""
    items = F.transform(F.split(column, ",", -1), lambda item: F.regexp_replace(item, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(items, lambda item: item != ""))


def repair_dumps(dumps: Dumps, root: str) -> tuple[Dumps, DataFrame]:
    """Clean dumps and a quarantine, both stored under ``root``.

    Episode and rating lines are kept once each.  The quarantine takes episode
    lines whose series has no title row, rating lines outside 1 to 10 or without a
    positive vote, and credits of people without a people row; it has table_name,
    tconst, reason and the line as JSON.  Credit lists lose outer white space, empty
    items and repeats as well, and one that is left empty becomes NULL.  Titles and
    people stay as they are.  Clean dumps come out unchanged.
    """
    links, ratings = dumps.title_episode.distinct(), dumps.title_ratings.distinct()
    series = dumps.title_basics.select(F.col("tconst").alias("parentTconst"))
    crew = dumps.title_crew.withColumns({role: _listed(role) for role in ("directors", "writers")})

    # Only the titles that list an unknown person are joined back, however many titles there are.
    credits = crew.select("tconst", F.explode(F.array_union(F.coalesce("directors", F.array().cast("array<string>")),
                                                            F.coalesce("writers", F.array().cast("array<string>")))).alias("nconst"))
    unknown = materialize(credits.join(dumps.name_basics.select("nconst"), "nconst", "left_anti").select("tconst", "nconst").distinct(),
                          f"{root}/unknown_people")
    strangers = unknown.groupBy("tconst").agg(F.collect_list("nconst").alias("strangers"))
    crew = crew.join(strangers, "tconst", "left")
    for role in ("directors", "writers"):
        known = F.coalesce(F.array_except(role, "strangers"), role)
        crew = crew.withColumn(role, F.nullif(F.array_join(known, ","), F.lit("")))

    quarantine = (_set_aside(links.join(series, "parentTconst", "left_anti"), "title_episode", F.lit("series without a title row"))
                  .unionByName(_set_aside(ratings.where(_rating_fault().isNotNull()), "title_ratings", _rating_fault()))
                  .unionByName(_set_aside(unknown, "title_crew", F.lit("person without a people row"))))
    clean = {
        "title_episode": links.join(series, "parentTconst", "left_semi").select(dumps.title_episode.columns),
        "title_ratings": ratings.where(_rating_fault().isNull()),
        "title_crew": crew.select(dumps.title_crew.columns),
    }
    stored = {name: materialize(table, f"{root}/{name}") for name, table in clean.items()}
    return Dumps(**(dumps.as_dict() | stored)), materialize(quarantine, f"{root}/quarantine")


def build_repaired(dumps: Dumps, root: str) -> CatalogueRun:
    """Repair the dumps and run the whole build on what is left, all under ``root``.

    A run that stopped goes on where it was when started again.  If the clean dumps
    still fail a hard check, for example as a title is rated twice, that is raised
    and no output is written.
    """
    clean, _ = repair_dumps(dumps, f"{root}/clean")
    return build_catalogue(clean, f"{root}/stages", f"{root}/out")


# The clean dumps in DuckDB SQL.
CLEAN_DUMPS_SQL = {
    "title_episode": "SELECT DISTINCT * FROM title_episode WHERE parentTconst IN (SELECT tconst FROM title_basics)",
    "title_ratings": """
        SELECT DISTINCT * FROM title_ratings
        WHERE (averageRating IS NULL OR averageRating BETWEEN 1 AND 10) AND (numVotes IS NULL OR numVotes > 0)""",
    "title_crew": """
        WITH items AS (
            SELECT tconst, role, trim(item, E' \\t\\n\\r\\f\\v') AS item, place
            FROM (SELECT tconst, 'd' AS role, unnest(string_split(directors, ',')) AS item,
                         generate_subscripts(string_split(directors, ','), 1) AS place FROM title_crew
                  UNION ALL
                  SELECT tconst, 'w', unnest(string_split(writers, ',')),
                         generate_subscripts(string_split(writers, ','), 1) FROM title_crew)),
        known AS (SELECT tconst, role, item, min(place) AS place FROM items
                  WHERE item IN (SELECT nconst FROM name_basics) GROUP BY ALL)
        SELECT tconst, string_agg(item, ',' ORDER BY place) FILTER (WHERE role = 'd') AS directors,
               string_agg(item, ',' ORDER BY place) FILTER (WHERE role = 'w') AS writers
        FROM title_crew LEFT JOIN known USING (tconst) GROUP BY tconst""",
}
