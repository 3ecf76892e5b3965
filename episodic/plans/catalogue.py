"""The end-to-end catalogue build: extract, transform, gate, analyse, export.

Every stage table is stored once under a work root (see
:mod:`episodic.sources.stages`), so a run that stops part-way is resumed by
starting it again: complete stages are reused, partial ones rebuilt, and no
stage is written twice.  The hard gate runs before any output is produced;
the credit gate decides only after the hard gate passes.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.operators import extract, quality, report
from episodic.operators.facts import episode_facts, in_watch_order, rolling_rating
from episodic.plans.stages import requested_series_ids
from episodic.sources.stages import StageStore, export_all, write_complete
from episodic.sources.tables import Dumps

log = logging.getLogger(__name__)


def _counts(spark: SparkSession, store: StageStore, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n, store.row_count(n)) for n in names], "table_name string, row_count long")


def extract_titles(dumps: Dumps, store: StageStore, ids: Iterable[str] | None = None,
                   year: int | None = None) -> DataFrame:
    """Store the series, episodes and ratings stages; return their row counts."""
    ids = list(ids) if ids is not None else None
    series = store.stage("series", lambda: extract.select_series(dumps.title_basics, dumps.title_episode, ids))
    episodes = store.stage("episodes", lambda: extract.select_episodes(dumps.title_episode, series, year))
    store.stage("ratings", lambda: extract.select_ratings(dumps.title_ratings, episodes))
    return _counts(store.spark, store, ["series", "episodes", "ratings"])


def extract_credits(dumps: Dumps, store: StageStore) -> DataFrame:
    """Store the directors, writers and people stages; return their row counts.

    Needs the stored episodes stage (see :func:`extract_titles`).
    """
    episodes = store.stage("episodes", _missing("episodes"))
    directors = store.stage("directors", lambda: extract.explode_directors(dumps.title_crew, episodes))
    writers = store.stage("writers", lambda: extract.explode_writers(dumps.title_crew, episodes))
    store.stage("people", lambda: extract.select_people(
        dumps.name_basics, extract.credited_people(directors, writers)))
    return _counts(store.spark, store, ["directors", "writers", "people"])


def transform_stage(store: StageStore, size: int = 5) -> DataFrame:
    """Store the facts and rolling stages from the stored episodes and ratings."""
    episodes = store.stage("episodes", _missing("episodes"))
    ratings = store.stage("ratings", _missing("ratings"))
    facts = store.stage("facts", lambda: in_watch_order(episode_facts(episodes, ratings)))
    store.stage("rolling", lambda: rolling_rating(facts, size))
    return _counts(store.spark, store, ["facts", "rolling"])


def selection_root(work_root: str, ids: list[str] | None, year: int | None) -> str:
    """Where the stages of a selection go: each narrower one has a folder of its own.

    So a run with other ``ids`` or another ``year`` never reuses stages of this one.
    """
    if ids is None and year is None:
        return work_root
    chosen = repr((sorted(set(ids)) if ids is not None else None, year))
    return f"{work_root.rstrip('/')}/selection-{hashlib.sha256(chosen.encode()).hexdigest()[:16]}"


def _missing(name: str):
    def fail() -> DataFrame:
        raise RuntimeError(f"stage '{name}' has not been built yet")
    return fail


@dataclass
class CatalogueRun:
    """Outcome of one build: the five check rows and, if it passed, what was written."""

    checks: DataFrame
    error: str | None
    outputs: dict[str, str] = field(default_factory=dict)

    @property
    def passed(self) -> bool:
        return self.error is None


def build_catalogue(dumps: Dumps, work_root: str, out_dir: str, ids: Iterable[str] | None = None,
                    year: int | None = None, low_vote_threshold: int = 1000,
                    raise_on_failure: bool = True) -> CatalogueRun:
    """Run the whole build over the five dumps.

    Stages go to ``work_root``; exports, findings, row counts and low-vote
    warnings go to ``out_dir`` only if every hard check passes.  With
    ``raise_on_failure`` a failed gate raises one ValidationError joining the
    failing messages with '; '; otherwise the run returns the check rows and
    the message.
    """
    spark = dumps.title_basics.sparkSession
    ids = list(ids) if ids is not None else None
    store = StageStore(spark, selection_root(work_root, ids, year))
    extract_titles(dumps, store, ids, year)
    extract_credits(dumps, store)
    transform_stage(store)

    s = {name: spark.read.parquet(store.location(name))
         for name in ["series", "episodes", "ratings", "facts", "rolling", "directors", "writers", "people"]}
    credited = extract.credited_people(s["directors"], s["writers"])
    hard = quality.hard_checks(s["facts"], requested_series_ids(dumps, ids), s["series"], s["episodes"],
                               s["ratings"])
    credit = quality.check_credits_resolve(credited, dumps.name_basics)
    rows = {r["check_name"]: r for r in hard.unionByName(credit).collect()}
    checks = spark.createDataFrame([tuple(rows[n][c] for c in quality.OUTCOME_COLUMNS)
                                    for n in [*quality.HARD_CHECK_ORDER, "credits_resolve"]],
                                   "check_name string, severity string, violations long, passed boolean, "
                                   "message string")

    failed = [rows[n]["message"] for n in quality.HARD_CHECK_ORDER if not rows[n]["passed"]]
    if not failed and not rows["credits_resolve"]["passed"]:
        failed = [rows["credits_resolve"]["message"]]
    if failed:
        error = "; ".join(failed)
        log.error("gate closed: %s", error)
        if raise_on_failure:
            raise quality.ValidationError(error)
        return CatalogueRun(checks, error)

    out_dir = out_dir.rstrip("/")
    warnings = quality.low_vote_warnings(s["facts"], low_vote_threshold)
    write_complete(warnings, f"{out_dir}/low_vote_warnings")
    exported = export_all({"facts": s["facts"], "rolling": s["rolling"]}, out_dir)
    write_complete(report.findings(s["facts"], s["directors"], s["writers"], s["people"], materialize=False),
                   f"{out_dir}/findings")
    counts = report.table_row_counts({n: s[n] for n in
                                      ["series", "episodes", "ratings", "facts", "directors", "writers", "people"]})
    write_complete(counts, f"{out_dir}/table_row_counts")
    outputs = {r["table_name"]: r["path"] for r in exported.collect()}
    outputs.update({n: f"{out_dir}/{n}" for n in ["low_vote_warnings", "findings", "table_row_counts"]})
    log.info("catalogue build complete: %s", outputs)
    return CatalogueRun(checks, None, outputs)


def checks_frame(run: CatalogueRun) -> DataFrame:
    """The five outcome rows of a run, in check order."""
    return run.checks.select(*quality.OUTCOME_COLUMNS).orderBy(
        F.array_position(F.array(*[F.lit(n) for n in [*quality.HARD_CHECK_ORDER, "credits_resolve"]]),
                         F.col("check_name")))
