"""Audits of the raw dumps: repeats, conflicts, orphans, gaps and list hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.functions.stats import rows
from episodic.sources.schemas import DUMP_ID_COLUMN


def dump_line_audit(dumps: dict[str, DataFrame]) -> DataFrame:
    """Per dump: rows, distinct rows, distinct ids and ids carrying differing rows.

    Distinct rows treat NULL as equal to NULL and NaN as equal to NaN.
    """
    parts = []
    for name, df in dumps.items():
        id_col = DUMP_ID_COLUMN[name]
        distinct_rows = df.distinct()
        per_id = distinct_rows.groupBy(id_col).agg(rows().alias("_variants"))
        figures = per_id.agg(F.sum("_variants").alias("distinct_rows"),
                             rows().alias("distinct_ids"),
                             F.count_if(F.col("_variants") > 1).alias("conflicting_ids"))
        total = df.agg(rows().alias("row_count"))
        parts.append(total.unionByName(figures, allowMissingColumns=True)
                     .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                            for c in ["row_count", "distinct_rows", "distinct_ids", "conflicting_ids"]])
                     .select(F.lit(name).alias("table_name"), "*"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def duplicate_episode_entries(title_episode: DataFrame) -> DataFrame:
    """Episode positions listed under two or more distinct ids."""
    pos = ["series_id", "season", "episode"]
    links = title_episode.select(F.col("parentTconst").alias("series_id"), F.col("seasonNumber").alias("season"),
                                 F.col("episodeNumber").alias("episode"), F.col("tconst").alias("episode_id"))
    distinct_ids = links.where(F.col("season").isNotNull() & F.col("episode").isNotNull()).distinct()
    return (distinct_ids.groupBy(*pos)
            .agg(rows().alias("id_count"), F.array_sort(F.collect_list("episode_id")).alias("episode_ids"))
            .where(F.col("id_count") >= 2))


def orphan_episodes(title_episode: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Parents of episode links that have no title row, with their link counts."""
    known = title_basics.select(F.col("tconst").alias("series_id"))
    per_parent = title_episode.groupBy(F.col("parentTconst").alias("series_id")).agg(
        rows().alias("episode_rows"), F.count_distinct("tconst").alias("episode_ids"))
    return per_parent.join(known, "series_id", "left_anti")


def orphan_ratings(title_ratings: DataFrame, title_basics: DataFrame, title_episode: DataFrame) -> DataFrame:
    """Rating ids found in neither the title dump nor the episode dump."""
    per_id = title_ratings.groupBy(F.col("tconst").alias("title_id")).agg(rows().alias("row_count"))
    titles = title_basics.select(F.col("tconst").alias("title_id"))
    linked = title_episode.select(F.col("tconst").alias("title_id")).distinct()
    return per_id.join(titles, "title_id", "left_anti").join(linked, "title_id", "left_anti")


def unrated_episodes(episodes: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Per series: distinct episode ids and how many have no rating line at all."""
    rated = title_ratings.select(F.col("tconst").alias("episode_id")).distinct().withColumn("_rated", F.lit(True))
    ids = episodes.select("series_id", "episode_id").distinct()
    return (ids.join(rated, "episode_id", "left")
            .groupBy("series_id")
            .agg(rows().alias("episodes"), F.count_if(F.col("_rated").isNull()).alias("unrated")))


def flag_ratings(title_ratings: DataFrame, low: float = 1.0, high: float = 10.0) -> DataFrame:
    """Every rating line with flags for the rating-range and positive-vote rules."""
    bad_rating = F.coalesce((F.col("averageRating") < F.lit(low)) | (F.col("averageRating") > F.lit(high)),
                            F.lit(False))
    bad_votes = F.coalesce(F.col("numVotes") <= 0, F.lit(False))
    return title_ratings.select(F.col("tconst").alias("title_id"), F.col("averageRating").alias("rating"),
                                F.col("numVotes").alias("votes"), bad_rating.alias("bad_rating"),
                                bad_votes.alias("bad_votes"))


def credit_list_hygiene(title_crew: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Defect counts of the comma-separated crew lists, per role and defect.

    Defects: 'empty' items, 'blank' items (surrounding white space), 'repeat'
    items (equal to an earlier item of the same list) and 'unresolved' ids
    (no people row).  Zero counts are reported too.
    """
    items = (title_crew.select("tconst", F.lit("director").alias("role"), F.col("directors").alias("_list"))
             .unionByName(title_crew.select("tconst", F.lit("writer").alias("role"), F.col("writers").alias("_list")))
             .where(F.col("_list").isNotNull())
             .select("tconst", "role", F.explode(F.split("_list", ",", -1)).alias("item")))
    # Repeats: within one list, every copy of an item after the first.  Items
    # are summed per (role, item) before the people join, so a person listed
    # on many titles is one row there.
    per_list = items.groupBy("tconst", "role", "item").agg(rows().alias("_copies"))
    per_item = per_list.groupBy("role", "item").agg(F.sum("_copies").alias("_copies"),
                                                    F.sum(F.col("_copies") - 1).alias("_repeats"))
    known = name_basics.select(F.col("nconst").alias("item")).withColumn("_known", F.lit(True))
    resolved = per_item.join(known, "item", "left")
    non_empty = F.col("item") != ""
    trimmed = F.regexp_replace("item", r"^\s+|\s+$", "")
    counts = resolved.groupBy("role").agg(
        F.sum(F.when(F.col("item") == "", F.col("_copies")).otherwise(0)).alias("empty"),
        F.sum(F.when(non_empty & (F.col("item") != trimmed), F.col("_copies")).otherwise(0)).alias("blank"),
        F.sum("_repeats").alias("repeat"),
        F.sum(F.when(non_empty & F.col("_known").isNull(), F.col("_copies")).otherwise(0)).alias("unresolved"),
    )
    long = counts.unpivot(["role"], ["empty", "blank", "repeat", "unresolved"], "defect", "item_count")
    spark = title_crew.sparkSession
    grid = spark.createDataFrame(
        [(r, d) for r in ("director", "writer") for d in ("empty", "blank", "repeat", "unresolved")],
        "role string, defect string")
    return grid.join(long, ["role", "defect"], "left").select(
        "role", "defect", F.coalesce(F.col("item_count"), F.lit(0)).cast("long").alias("item_count"))


DUMP_LINE_AUDIT_SQL_TEMPLATE = """
SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
       (SELECT COUNT(DISTINCT {id}) FROM {name}) AS distinct_ids,
       (SELECT COUNT(*) FROM (SELECT {id} FROM (SELECT DISTINCT * FROM {name}) GROUP BY {id} HAVING COUNT(*) > 1))
         AS conflicting_ids
"""

DUMP_LINE_AUDIT_SQL = " UNION ALL ".join(
    DUMP_LINE_AUDIT_SQL_TEMPLATE.format(name=n, id=i) for n, i in DUMP_ID_COLUMN.items())

DUPLICATE_EPISODE_ENTRIES_SQL = """
SELECT parentTconst AS series_id, seasonNumber AS season, episodeNumber AS episode,
       COUNT(DISTINCT tconst) AS id_count, list_sort(list(DISTINCT tconst)) AS episode_ids
FROM title_episode WHERE seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL
GROUP BY ALL HAVING COUNT(DISTINCT tconst) >= 2
"""

ORPHAN_EPISODES_SQL = """
SELECT parentTconst AS series_id, COUNT(*) AS episode_rows, COUNT(DISTINCT tconst) AS episode_ids
FROM title_episode WHERE parentTconst NOT IN (SELECT tconst FROM title_basics)
GROUP BY ALL
"""

ORPHAN_RATINGS_SQL = """
SELECT tconst AS title_id, COUNT(*) AS row_count FROM title_ratings
WHERE tconst NOT IN (SELECT tconst FROM title_basics) AND tconst NOT IN (SELECT tconst FROM title_episode)
GROUP BY ALL
"""

RATING_QUARANTINE_SQL = """
SELECT tconst AS title_id, averageRating AS rating, numVotes AS votes,
       COALESCE(averageRating < 1 OR averageRating > 10, false) AS bad_rating,
       COALESCE(numVotes <= 0, false) AS bad_votes
FROM title_ratings
"""

CREDIT_LIST_HYGIENE_SQL = """
WITH items AS (
  SELECT tconst, role, item, ROW_NUMBER() OVER (PARTITION BY tconst, role, item ORDER BY pos) AS copy_no
  FROM (SELECT tconst, role, UNNEST(string_split(lst, ',')) AS item, generate_subscripts(string_split(lst, ','), 1) AS pos
        FROM (SELECT tconst, 'director' AS role, directors AS lst FROM title_crew WHERE directors IS NOT NULL
              UNION ALL SELECT tconst, 'writer', writers FROM title_crew WHERE writers IS NOT NULL))
), counts AS (
  SELECT role,
         COUNT(*) FILTER (WHERE item = '') AS empty,
         COUNT(*) FILTER (WHERE item <> '' AND item <> trim(item, E' \\t\\n\\r\\x0B\\f')) AS blank,
         COUNT(*) FILTER (WHERE copy_no > 1) AS repeat,
         COUNT(*) FILTER (WHERE item <> '' AND item NOT IN (SELECT nconst FROM name_basics)) AS unresolved
  FROM items GROUP BY role
), grid AS (
  SELECT * FROM (VALUES ('director'), ('writer')) r(role),
                (VALUES ('empty'), ('blank'), ('repeat'), ('unresolved')) d(defect)
)
SELECT g.role, g.defect, CAST(COALESCE(CASE g.defect WHEN 'empty' THEN c.empty WHEN 'blank' THEN c.blank
       WHEN 'repeat' THEN c.repeat ELSE c.unresolved END, 0) AS BIGINT) AS item_count
FROM grid g LEFT JOIN counts c ON c.role = g.role
"""


def quarantine_ratings(title_ratings: DataFrame, clean_location: str, quarantine_location: str) -> DataFrame:
    """Split the ratings dump into clean rows and a quarantine of rule breakers.

    Both tables are written (with the flags kept, so a quarantined row says
    why); the returned rows are read back from the two tables together.
    """
    from episodic.sources.stages import write_complete

    flagged = flag_ratings(title_ratings)
    bad = F.col("bad_rating") | F.col("bad_votes")
    write_complete(flagged.where(~bad), clean_location)
    write_complete(flagged.where(bad), quarantine_location)
    spark = title_ratings.sparkSession
    return spark.read.parquet(clean_location).unionByName(spark.read.parquet(quarantine_location))


UNRATED_EPISODES_SQL = """
WITH series AS (SELECT tconst AS series_id FROM title_basics WHERE tconst IN (SELECT parentTconst FROM title_episode)),
ids AS (SELECT DISTINCT parentTconst AS series_id, tconst AS episode_id FROM title_episode
        WHERE parentTconst IN (SELECT series_id FROM series))
SELECT series_id, COUNT(*) AS episodes,
       COUNT(*) FILTER (WHERE episode_id NOT IN (SELECT tconst FROM title_ratings)) AS unrated
FROM ids GROUP BY series_id
"""
