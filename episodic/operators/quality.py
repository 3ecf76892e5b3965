"""Data-quality checks and the gates that stop a run.

Each check is one aggregation that yields a single outcome row
``(check_name, severity, violations, passed, message)``.  Gates union the
outcome rows (a handful), bring only those rows to the driver and raise one
:class:`ValidationError` naming every failure.  Warning rows stay a DataFrame;
they are written or counted, never gathered.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episodic.operators.extract import CREDITED_PEOPLE_SQL, STAGES_CTE

log = logging.getLogger(__name__)

OUTCOME_COLUMNS = ["check_name", "severity", "violations", "passed", "message"]


class ValidationError(Exception):
    """A hard data-quality check failed; the message names every failure."""


def _outcome_row(name: str, violations: Column, message: Column, severity: str = "hard") -> Column:
    v = violations.cast("long")
    return F.struct(
        F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), v.alias("violations"),
        (v == 0).alias("passed"), F.when(v != 0, message).alias("message"))


def _outcome(aggregated: DataFrame, name: str, violations: Column, message: Column) -> DataFrame:
    return aggregated.select(F.inline(F.array(_outcome_row(name, violations, message))))


# A check of the facts: the figures it needs, and the outcome row made of them.
FactCheck = tuple[list[Column], Column]


def _rating_range(low: float = 1.0, high: float = 10.0) -> FactCheck:
    outside = F.count_if((F.col("rating") < F.lit(low)) | (F.col("rating") > F.lit(high)))
    return [outside.alias("outside")], _outcome_row(
        "rating_range", F.col("outside"),
        F.format_string("%d row(s) have averageRating outside [1, 10]", F.col("outside")))


def _unique_ids() -> FactCheck:
    figures = [F.count(F.lit(1)).alias("total"), F.count_distinct("episode_id").alias("distinct")]
    return figures, _outcome_row(
        "unique_ids", F.col("total") - F.col("distinct"),
        F.format_string("expected one fact per episode, found %d facts of %d episodes", F.col("total"), F.col("distinct")))


def _positive_votes() -> FactCheck:
    return [F.count_if(F.col("votes") <= 0).alias("voteless")], _outcome_row(
        "positive_votes", F.col("voteless"),
        F.format_string("%d row(s) have non-positive numVotes", F.col("voteless")))


def _in_one_pass(facts: DataFrame, *checks: FactCheck) -> DataFrame:
    figures = facts.agg(*[figure for needed, _ in checks for figure in needed])
    return figures.select(F.inline(F.array(*[outcome for _, outcome in checks])))


def check_rating_range(facts: DataFrame, low: float = 1.0, high: float = 10.0) -> DataFrame:
    """Count fact rows rated below ``low`` or above ``high`` (NaN counts as above)."""
    return _in_one_pass(facts, _rating_range(low, high))


def check_unique_ids(facts: DataFrame) -> DataFrame:
    """The facts must hold each episode id once."""
    return _in_one_pass(facts, _unique_ids())


def check_positive_votes(facts: DataFrame) -> DataFrame:
    """Count fact rows with zero or negative votes (NULL passes)."""
    return _in_one_pass(facts, _positive_votes())


def check_table_sizes(requested_ids: DataFrame, series: DataFrame, episodes: DataFrame, ratings: DataFrame,
                      facts: DataFrame) -> DataFrame:
    """Each requested id has exactly one title row; episodes, ratings and facts are non-empty.

    ``requested_ids`` is a one-column DataFrame of the series ids asked for.
    The message names the first breach in that order.
    """
    ids = requested_ids.select(F.col(requested_ids.columns[0]).alias("series_id")).distinct()
    per_id = ids.join(series.groupBy("series_id").agg(F.count(F.lit(1)).alias("_n")), "series_id", "left")
    id_breaches = per_id.agg(F.count_if(F.coalesce(F.col("_n"), F.lit(0)) != 1).alias("bad_ids"))

    def present(df: DataFrame, label: str) -> DataFrame:
        return df.limit(1).agg(F.count(F.lit(1)).alias(label))

    # Four one-row figures, stacked and folded into one row (no cross join).
    figures = [id_breaches, present(episodes, "n_episodes"), present(ratings, "n_ratings"),
               present(facts, "n_facts")]
    stacked = figures[0]
    for f in figures[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    folded = stacked.agg(*[F.sum(c).alias(c) for c in ["bad_ids", "n_episodes", "n_ratings", "n_facts"]])
    flags = folded.select("bad_ids", (F.col("n_episodes") == 0).alias("no_episodes"),
                          (F.col("n_ratings") == 0).alias("no_ratings"), (F.col("n_facts") == 0).alias("no_facts"))
    violations = (F.col("bad_ids") + F.col("no_episodes").cast("long") + F.col("no_ratings").cast("long")
                  + F.col("no_facts").cast("long"))
    message = (F.when(F.col("bad_ids") > 0,
                      F.format_string("%d requested series id(s) have other than exactly one title row",
                                      F.col("bad_ids")))
               .when(F.col("no_episodes"), F.lit("episodes is empty"))
               .when(F.col("no_ratings"), F.lit("ratings is empty"))
               .when(F.col("no_facts"), F.lit("facts is empty")))
    return _outcome(flags, "table_sizes", violations, message)


def check_credits_resolve(credited: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Count distinct credited person ids that have no people row."""
    known = name_basics.select(F.col("nconst").alias("person_id"))
    missing = credited.select("person_id").distinct().join(known, "person_id", "left_anti")
    agg = missing.agg(F.count(F.lit(1)).alias("n"))
    return _outcome(agg, "credits_resolve", F.col("n"),
                    F.format_string("no people row exists for %d credited id(s)", F.col("n")))


def low_vote_warnings(facts: DataFrame, threshold: int = 1000) -> DataFrame:
    """Fact rows with fewer than ``threshold`` votes, fewest first (never fails a run)."""
    return (facts.where(F.col("votes") < F.lit(threshold))
            .select("series_id", "episode_id", "season", "episode", "votes")
            .orderBy(F.col("votes").asc(), F.col("episode_id").asc()))


def hard_checks(facts: DataFrame, requested_ids: DataFrame, series: DataFrame, episodes: DataFrame,
                ratings: DataFrame) -> DataFrame:
    """The four hard checks on the facts, one outcome row each, in gate order."""
    return (_in_one_pass(facts, _rating_range(), _unique_ids(), _positive_votes())
            .unionByName(check_table_sizes(requested_ids, series, episodes, ratings, facts)))


def failures(outcomes: DataFrame, order: Sequence[str] | None = None) -> list[str]:
    """Messages of the failed checks, in ``order`` of check names (outcome rows are few)."""
    collected = {r["check_name"]: r for r in outcomes.collect()}
    names = list(order) if order else list(collected)
    return [collected[n]["message"] for n in names if n in collected and not collected[n]["passed"]]


def enforce(outcomes: DataFrame, order: Iterable[str], raise_on_failure: bool = True) -> bool:
    """Whether all checks passed; if not, raise or log one error joining every message with '; '."""
    failed = failures(outcomes, list(order))
    if failed and raise_on_failure:
        raise ValidationError("; ".join(failed))
    if failed:
        log.error("gate closed: %s", "; ".join(failed))
    return not failed


HARD_CHECK_ORDER = ["rating_range", "unique_ids", "positive_votes", "table_sizes"]


def quality_gate(facts: DataFrame, requested_ids: DataFrame, series: DataFrame, episodes: DataFrame,
                 ratings: DataFrame, threshold: int = 1000,
                 raise_on_failure: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """Run the hard gate; on success return (outcomes, low-vote warnings).

    All four checks are evaluated before deciding.  On failure one
    ValidationError carries every message, or without ``raise_on_failure`` one
    logged error does.  Warnings are produced only after a pass, as a DataFrame
    the caller writes or inspects; else None stands in their place.
    """
    outcomes = hard_checks(facts, requested_ids, series, episodes, ratings).cache()
    if not enforce(outcomes, HARD_CHECK_ORDER, raise_on_failure):
        return outcomes, None
    log.info("gate open: no violations in %s", ", ".join(HARD_CHECK_ORDER))
    return outcomes, low_vote_warnings(facts, threshold)


def credit_quality_gate(credited: DataFrame, name_basics: DataFrame, raise_on_failure: bool = True) -> DataFrame:
    """Fail if any credited person id has no people row; return the outcome row."""
    outcome = check_credits_resolve(credited, name_basics).cache()
    enforce(outcome, ["credits_resolve"], raise_on_failure)
    return outcome


def _outcome_sql(name: str, violations: str, message: str) -> str:
    return (f"SELECT '{name}' AS check_name, 'hard' AS severity, CAST({violations} AS BIGINT) AS violations, "
            f"({violations}) = 0 AS passed, CASE WHEN ({violations}) <> 0 THEN {message} END AS message")


CHECK_RATING_RANGE_SQL = STAGES_CTE + "SELECT * FROM (" + _outcome_sql(
    "rating_range", "n", "CAST(n AS VARCHAR) || ' row(s) have averageRating outside [1, 10]'") + \
    " FROM (SELECT COUNT(*) FILTER (WHERE rating < 1 OR rating > 10) AS n FROM facts))"

CHECK_UNIQUE_IDS_SQL = STAGES_CTE + "SELECT * FROM (" + _outcome_sql(
    "unique_ids", "total - n_distinct",
    "'expected one fact per episode, found ' || total || ' facts of ' || n_distinct || ' episodes'") + \
    " FROM (SELECT COUNT(*) AS total, COUNT(DISTINCT episode_id) AS n_distinct FROM facts))"

CHECK_POSITIVE_VOTES_SQL = STAGES_CTE + "SELECT * FROM (" + _outcome_sql(
    "positive_votes", "n", "CAST(n AS VARCHAR) || ' row(s) have non-positive numVotes'") + \
    " FROM (SELECT COUNT(*) FILTER (WHERE votes <= 0) AS n FROM facts))"

CHECK_TABLE_SIZES_SQL = STAGES_CTE + "SELECT * FROM (" + _outcome_sql(
    "table_sizes",
    "bad_ids + CAST(ne = 0 AS BIGINT) + CAST(nr = 0 AS BIGINT) + CAST(nf = 0 AS BIGINT)",
    "CASE WHEN bad_ids > 0 THEN bad_ids || ' requested series id(s) have other than exactly one title row' "
    "WHEN ne = 0 THEN 'episodes is empty' WHEN nr = 0 THEN 'ratings is empty' ELSE 'facts is empty' END") + """
 FROM (SELECT
   (SELECT COUNT(*) FROM (SELECT DISTINCT parentTconst AS id FROM title_episode) i
      WHERE (SELECT COUNT(*) FROM series s WHERE s.series_id = i.id) <> 1) AS bad_ids,
   (SELECT COUNT(*) FROM episodes) AS ne, (SELECT COUNT(*) FROM ratings) AS nr,
   (SELECT COUNT(*) FROM facts) AS nf))"""

CHECK_CREDITS_RESOLVE_SQL = STAGES_CTE + "SELECT * FROM (" + _outcome_sql(
    "credits_resolve", "n", "'no people row exists for ' || n || ' credited id(s)'") + \
    " FROM (SELECT COUNT(*) AS n FROM (" + CREDITED_PEOPLE_SQL + ") c " \
    "WHERE c.person_id NOT IN (SELECT nconst FROM name_basics)))"

QUALITY_GATE_SQL = (
    "SELECT * FROM (" + CHECK_RATING_RANGE_SQL + ") UNION ALL SELECT * FROM (" + CHECK_UNIQUE_IDS_SQL
    + ") UNION ALL SELECT * FROM (" + CHECK_POSITIVE_VOTES_SQL + ") UNION ALL SELECT * FROM ("
    + CHECK_TABLE_SIZES_SQL + ")"
)

CATALOGUE_CHECKS_SQL = QUALITY_GATE_SQL + " UNION ALL SELECT * FROM (" + CHECK_CREDITS_RESOLVE_SQL + ")"

LOW_VOTE_WARNINGS_SQL = STAGES_CTE + """
SELECT series_id, episode_id, season, episode, votes FROM facts WHERE votes < 1000
"""
