"""Result tables behind the printed report and the run's audit line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.operators import analysis, people as people_ops
from episodic.session import checkpoint_root


def _long(df: DataFrame, section: str, label: str | None, metrics: list[str]) -> DataFrame:
    """Unpivot ``metrics`` of one analysis into (series_id, section, label, metric, value)."""
    label_col = F.col(label).cast("string") if label else F.lit(None).cast("string")
    base = df.select("series_id", label_col.alias("label"),
                     *[F.col(m).cast("double").alias(m) for m in metrics])
    return base.unpivot(["series_id", "label"], metrics, "metric", "value").select(
        "series_id", F.lit(section).alias("section"), "label", "metric", "value")


def findings(facts: DataFrame, directors: DataFrame, writers: DataFrame, people: DataFrame,
             materialize: bool = True) -> DataFrame:
    """All twelve analyses at their defaults, as one long table per series.

    The facts feed all twelve analyses, so by default they are materialised
    once (a reliable checkpoint) instead of being re-derived in each branch.
    """
    if materialize:
        checkpoint_root(facts.sparkSession)
        facts = facts.checkpoint(eager=True)
    # Nothing here is sorted, as the union would lose the order anyway.
    seasons = analysis.season_figures(facts)
    parts = [
        _long(analysis.early_late_fixed(facts), "early_late_fixed", "part_of_season", ["avg_rating", "episode_count"]),
        _long(analysis.early_late_midpoint(facts), "early_late_midpoint", "part_of_season",
              ["avg_rating", "episode_count"]),
        _long(analysis.lowest_vote_episodes(facts, in_order=False), "lowest_vote_episodes", "episode_id", ["rating", "votes"]),
        _long(seasons, "season_averages", "season", ["avg_rating", "episode_count"]),
        _long(seasons, "season_volatility", "season", ["rating_stddev", "episode_count"]),
        _long(analysis.votes_rating_correlation(facts), "votes_rating_correlation", None, ["r"]),
        _long(analysis.premiere_vs_finale(facts), "premiere_vs_finale", "episode_type",
              ["avg_rating", "episode_count"]),
        _long(analysis.season_rating_outliers(facts, in_order=False), "season_rating_outliers", "episode_id",
              ["rating", "z_score"]),
        _long(analysis.overall_trend(facts), "overall_trend", None, ["r"]),
        _long(seasons, "votes_per_season", "season", ["avg_votes", "episode_count"]),
        _long(people_ops.person_ratings(directors, facts, people, in_order=False), "director_ratings", "name",
              ["episode_count", "avg_rating"]),
        _long(people_ops.person_ratings(writers, facts, people, in_order=False), "writer_ratings", "name",
              ["episode_count", "avg_rating"]),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stage table: its name and row count, repeats included."""
    counted = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
               for name, df in tables.items()]
    result = counted[0]
    for c in counted[1:]:
        result = result.unionByName(c)
    return result


def _findings_sql() -> str:
    from episodic.operators import analysis as a, people as p

    def part(sql: str, section: str, label: str | None, metrics: list[str]) -> str:
        label_sql = f"CAST({label} AS VARCHAR)" if label else "CAST(NULL AS VARCHAR)"
        return " UNION ALL ".join(
            f"SELECT series_id, '{section}' AS section, {label_sql} AS label, '{m}' AS metric, "
            f"CAST({m} AS DOUBLE) AS value FROM ({sql})" for m in metrics)

    pieces = [
        part(a.EARLY_LATE_FIXED_SQL, "early_late_fixed", "part_of_season", ["avg_rating", "episode_count"]),
        part(a.LOWEST_VOTE_EPISODES_SQL, "lowest_vote_episodes", "episode_id", ["rating", "votes"]),
        part(a.SEASON_AVERAGES_SQL, "season_averages", "season", ["avg_rating", "episode_count"]),
        part(a.SEASON_VOLATILITY_SQL, "season_volatility", "season", ["rating_stddev", "episode_count"]),
        part(a.VOTES_RATING_CORRELATION_SQL, "votes_rating_correlation", None, ["r"]),
        part(a.SEASON_RATING_OUTLIERS_SQL, "season_rating_outliers", "episode_id", ["rating", "z_score"]),
        part(a.OVERALL_TREND_SQL, "overall_trend", None, ["r"]),
        part(a.VOTES_PER_SEASON_SQL, "votes_per_season", "season", ["avg_votes", "episode_count"]),
        part(p.DIRECTOR_RATINGS_SQL, "director_ratings", "name", ["episode_count", "avg_rating"]),
        part(p.WRITER_RATINGS_SQL, "writer_ratings", "name", ["episode_count", "avg_rating"]),
    ]
    return " UNION ALL ".join(pieces)


# Ten of the twelve sections; early_late_midpoint and premiere_vs_finale have no SQL.
FINDINGS_SQL = _findings_sql()


def _row_counts_sql() -> str:
    from episodic.operators.extract import STAGES_CTE

    names = ["series", "episodes", "ratings", "facts", "directors", "writers", "people"]
    return STAGES_CTE + " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM {n}" for n in names)


TABLE_ROW_COUNTS_SQL = _row_counts_sql()


def _stage_counts_sql(names: list[str]) -> str:
    from episodic.operators.extract import STAGES_CTE

    rolling = "rolling AS (SELECT * FROM facts)"
    return STAGES_CTE.replace("people AS (", rolling + ",\npeople AS (", 1) + " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM {n}" for n in names)


STAGE_COUNTS_SQL = {
    "extract_titles": _stage_counts_sql(["series", "episodes", "ratings"]),
    "extract_credits": _stage_counts_sql(["directors", "writers", "people"]),
    "transform_stage": _stage_counts_sql(["facts", "rolling"]),
}
