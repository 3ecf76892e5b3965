"""One job per published result: ``job(spark, folder) -> DataFrame``.

``folder`` holds the five dumps as ``<dump>.parquet``.  Each job reads the
dumps, derives the default stages (all series, any start year) and applies
one operator, so a scheduler or notebook can run any result by name.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episodic.operators import (analysis, approx, audit, components, deliveries, effects, extract, facts as facts_ops, importance,
                                model, people as people_ops, quality, reach, report, same_person, turning_point)
from episodic.plans import catalogue
from episodic.plans.incremental import RatingTables
from episodic.plans.merge import merge_ratings, store_ratings
from episodic.plans.repair import build_repaired
from episodic.plans.stages import Stages, derive_stages
from episodic.session import scratch_location
from episodic.sources import stages as stages_io
from episodic.sources.stages import StageStore, materialize
from episodic.sources.tables import Dumps, load_dumps
from episodic.streaming import jobs as streams
from episodic.streaming.revisions import RevisedSeasonAverages


def _stages(spark: SparkSession, folder: str) -> tuple[Dumps, Stages]:
    dumps = load_dumps(spark, folder)
    return dumps, derive_stages(dumps)


# Extraction stages.

def select_series(spark: SparkSession, folder: str) -> DataFrame:
    """Title rows of every series that has episodes, all columns renamed once."""
    return _stages(spark, folder)[1].series


def select_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Episode links whose parent series has a title row; repeated lines kept."""
    return _stages(spark, folder)[1].episodes


def select_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating lines of the selected episodes (series and other titles left out)."""
    return _stages(spark, folder)[1].ratings


def explode_directors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed director of each selected episode, items verbatim."""
    return _stages(spark, folder)[1].directors


def explode_writers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed writer of each selected episode, items verbatim."""
    return _stages(spark, folder)[1].writers


def credited_people(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct person ids credited as director or writer on a selected episode."""
    return _stages(spark, folder)[1].credited


def select_people(spark: SparkSession, folder: str) -> DataFrame:
    """People rows of the credited ids: id and name."""
    return _stages(spark, folder)[1].people


# Facts and watch-order sequences.

def episode_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Selected episodes joined to their ratings, sorted per series in watch order."""
    return facts_ops.in_watch_order(_stages(spark, folder)[1].facts)


def rolling_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Five-episode rolling mean rating in watch order, per series, across seasons."""
    return facts_ops.rolling_rating(_stages(spark, folder)[1].facts)


def trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """Watch position and rolling mean of every rated episode: the data behind a trend plot."""
    return facts_ops.trend_series(_stages(spark, folder)[1].facts)


def episode_rating_change(spark: SparkSession, folder: str) -> DataFrame:
    """Rating change from the previous episode in watch order, to spot drops and jumps."""
    return facts_ops.episode_rating_change(_stages(spark, folder)[1].facts)


# Per-series analyses.

def early_late_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of early and late episodes, late meaning episode number above 15."""
    return analysis.early_late_fixed(_stages(spark, folder)[1].facts)


def early_late_midpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of early and late episodes, late meaning past the season's midpoint."""
    return analysis.early_late_midpoint(_stages(spark, folder)[1].facts)


def lowest_vote_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """The five episodes with the fewest votes in each series."""
    return analysis.lowest_vote_episodes(_stages(spark, folder)[1].facts)


def season_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and episode count per season of each series."""
    return analysis.season_averages(_stages(spark, folder)[1].facts)


def season_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of ratings per season, most volatile first."""
    return analysis.season_volatility(_stages(spark, folder)[1].facts)


def votes_rating_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r between votes and rating per series."""
    return analysis.votes_rating_correlation(_stages(spark, folder)[1].facts)


def premiere_vs_finale(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of season premieres versus season finales per series."""
    return analysis.premiere_vs_finale(_stages(spark, folder)[1].facts)


def season_rating_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Top five episodes per series by |z-score| against their own season."""
    return analysis.season_rating_outliers(_stages(spark, folder)[1].facts)


def overall_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r between watch position and rating per series."""
    return analysis.overall_trend(_stages(spark, folder)[1].facts)


def votes_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Mean votes and episode count per season of each series."""
    return analysis.votes_per_season(_stages(spark, folder)[1].facts)


def season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every per-season figure in one table."""
    return analysis.season_stats(_stages(spark, folder)[1].facts)


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of each series, with both correlations."""
    return analysis.series_summary(_stages(spark, folder)[1].facts)


def best_season(spark: SparkSession, folder: str) -> DataFrame:
    """The best-rated season of each series."""
    return analysis.best_season(_stages(spark, folder)[1].facts)


def season_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of each series' seasons by mean rating."""
    return analysis.season_rank(_stages(spark, folder)[1].facts)


def season_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rating slope over episode number in each season."""
    return analysis.season_trend(_stages(spark, folder)[1].facts)


def vote_weighted_season_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Vote-weighted season means over usable ratings."""
    return analysis.vote_weighted_season_averages(_stages(spark, folder)[1].facts)


def rating_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Rated episodes per series in the tiers great, good and meh."""
    return analysis.rating_tiers(_stages(spark, folder)[1].facts)


def highest_rated_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-rated episodes of each series."""
    return analysis.highest_rated_episodes(_stages(spark, folder)[1].facts)


def episode_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Rated episodes with their series title and their own title."""
    dumps, stages = _stages(spark, folder)
    return analysis.episode_titles(stages.facts, dumps.title_basics)


def rating_turning_point(spark: SparkSession, folder: str) -> DataFrame:
    """The point in each series' run where its rating level changes most clearly."""
    return turning_point.rating_turning_point(_stages(spark, folder)[1].facts)


def genre_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and counts per genre of the parent series, catalogue-wide."""
    stages = _stages(spark, folder)[1]
    return analysis.genre_ratings(stages.facts, stages.series)


def catalogue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Series, episodes and mean rating by genre, by start year, by both, and in total."""
    s = _stages(spark, folder)[1]
    return analysis.catalogue_rollup(s.facts, s.series)


# Contributors.

def director_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Credit count and mean rating per director name in each series (3+ credits)."""
    s = _stages(spark, folder)[1]
    return people_ops.director_ratings(s.directors, s.facts, s.names)


def writer_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Credit count and mean rating per writer name in each series (3+ credits)."""
    s = _stages(spark, folder)[1]
    return people_ops.writer_ratings(s.writers, s.facts, s.names)


def person_ratings_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue-wide figures per role and person id, namesakes kept apart."""
    s = _stages(spark, folder)[1]
    return people_ops.person_ratings_by_id(s.directors, s.writers, s.facts, s.names)


def person_career(spark: SparkSession, folder: str) -> DataFrame:
    """Each credited person's series reach, credits and span of series start years."""
    s = _stages(spark, folder)[1]
    return people_ops.person_career(s.directors, s.writers, s.facts, s.series)


def director_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each director's episodes around their season means."""
    s = _stages(spark, folder)[1]
    return people_ops.director_consistency(s.directors, s.facts, s.names)


def director_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating lift of each director's episodes over their own season's mean."""
    s = _stages(spark, folder)[1]
    return people_ops.director_lift(s.directors, s.facts, s.names)


def credited_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    """Names shared by several credited person ids."""
    return people_ops.credited_namesakes(_stages(spark, folder)[1].people)


# Data quality.

def check_rating_range(spark: SparkSession, folder: str) -> DataFrame:
    """Hard check: fact rows rated outside 1 to 10."""
    return quality.check_rating_range(_stages(spark, folder)[1].facts)


def check_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Hard check: every episode id appears once in the facts."""
    return quality.check_unique_ids(_stages(spark, folder)[1].facts)


def check_positive_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Hard check: fact rows with zero or negative votes."""
    return quality.check_positive_votes(_stages(spark, folder)[1].facts)


def check_table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Hard check: one title row per requested series; non-empty stages."""
    s = _stages(spark, folder)[1]
    return quality.check_table_sizes(s.requested_ids, s.series, s.episodes, s.ratings, s.facts)


def check_credits_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Hard check: credited person ids without a people row."""
    dumps, s = _stages(spark, folder)
    return quality.check_credits_resolve(s.credited, dumps.name_basics)


def low_vote_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Warning rows: fact rows with fewer than 1000 votes, fewest first."""
    return quality.low_vote_warnings(_stages(spark, folder)[1].facts)


def quality_gate_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hard gate and return its four outcome rows.

    A failure is logged as one error and not raised.  Low-vote warnings are
    written to a scratch location, and only after a pass.
    """
    s = _stages(spark, folder)[1]
    outcomes, warnings = quality.quality_gate(s.facts, s.requested_ids, s.series, s.episodes, s.ratings,
                                              raise_on_failure=False)
    if warnings is not None:
        stages_io.write_complete(warnings, scratch_location(spark, "low-vote-warnings"))
    return outcomes


def credit_gate_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Run the credit gate and return its outcome row; a failure is logged and not raised."""
    dumps, s = _stages(spark, folder)
    return quality.credit_quality_gate(s.credited, dumps.name_basics, raise_on_failure=False)


# Reports.

def findings(spark: SparkSession, folder: str) -> DataFrame:
    """All twelve analyses as one long table per series: the data behind the report."""
    s = _stages(spark, folder)[1]
    return report.findings(s.facts, s.directors, s.writers, s.names)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the seven stage tables."""
    s = _stages(spark, folder)[1]
    return report.table_row_counts({
        "series": s.series, "episodes": s.episodes, "ratings": s.ratings, "facts": s.facts,
        "directors": s.directors, "writers": s.writers, "people": s.people})


# Dump audits.

def dump_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump: rows, distinct rows, distinct ids and ids with conflicting rows."""
    return audit.dump_line_audit(load_dumps(spark, folder).as_dict())


def duplicate_episode_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Episode positions listed under more than one id."""
    return audit.duplicate_episode_entries(load_dumps(spark, folder).title_episode)


def orphan_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Parents of episode links that have no title row."""
    d = load_dumps(spark, folder)
    return audit.orphan_episodes(d.title_episode, d.title_basics)


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating ids found in neither the title dump nor the episode dump."""
    d = load_dumps(spark, folder)
    return audit.orphan_ratings(d.title_ratings, d.title_basics, d.title_episode)


def unrated_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: distinct episodes and how many have no rating line."""
    dumps, s = _stages(spark, folder)
    return audit.unrated_episodes(s.episodes, dumps.title_ratings)


def credit_list_hygiene(spark: SparkSession, folder: str) -> DataFrame:
    """Defect counts of the crew lists per role: empty, blank, repeated, unresolved."""
    d = load_dumps(spark, folder)
    return audit.credit_list_hygiene(d.title_crew, d.name_basics)


def rating_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Flag every rating line, writing clean and quarantined tables to a scratch location."""
    root = scratch_location(spark, "quarantine")
    return audit.quarantine_ratings(load_dumps(spark, folder).title_ratings, f"{root}/clean", f"{root}/quarantine")


# Dated rating deliveries, ``<folder>/rating_deliveries.parquet``.

def _delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.delivery_lines(spark.read.parquet(f"{folder}/rating_deliveries.parquet"))


def dated_ratings_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ratings dump and merge the dated deliveries into it; each title's newest line wins."""
    location = scratch_location(spark, "dated-ratings")
    undated = F.lit(None).cast("timestamp_ntz").alias("delivered_at")
    store_ratings(load_dumps(spark, folder).title_ratings, location, undated)
    return merge_ratings(spark, location, _delivery_lines(spark, folder), deliveries.upsert_newest)


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a title's delivered rating and votes stayed the same."""
    return deliveries.rating_history(_delivery_lines(spark, folder))


def rating_at_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Every title's delivered rating and votes as they stood at the end of each month of 2024 and 2025."""
    return deliveries.values_at_month_end(_delivery_lines(spark, folder), datetime.date(2024, 1, 1),
                                          datetime.date(2025, 12, 1))


# Stored stages and exports (written under the session's checkpoint folder).

def materialize_once(spark: SparkSession, folder: str) -> DataFrame:
    """Store the facts stage once and return the stored rows."""
    location = scratch_location(spark, "facts-stage")
    return materialize(facts_ops.in_watch_order(_stages(spark, folder)[1].facts), location)


def export_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Export the facts to a path with missing parents and read them back."""
    path = scratch_location(spark, "export") + "/nested/exports/facts.parquet"
    return stages_io.export_parquet(_stages(spark, folder)[1].facts, path)


def export_all(spark: SparkSession, folder: str) -> DataFrame:
    """Export facts and rolling under a fresh folder; report name, path and rows."""
    facts = _stages(spark, folder)[1].facts
    return stages_io.export_all({"facts": facts_ops.in_watch_order(facts), "rolling": facts_ops.rolling_rating(facts)},
                                scratch_location(spark, "exports"))


def read_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read back the rolling table from its Parquet export."""
    path = scratch_location(spark, "exports") + "/rolling.parquet"
    stages_io.export_parquet(facts_ops.rolling_rating(_stages(spark, folder)[1].facts), path)
    return stages_io.read_parquet(spark, path)


def extract_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Store the series, episodes and ratings stages once; report their row counts."""
    store = StageStore(spark, scratch_location(spark, "stages"))
    return catalogue.extract_titles(load_dumps(spark, folder), store)


def extract_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Store the directors, writers and people stages once; report their row counts."""
    dumps = load_dumps(spark, folder)
    store = StageStore(spark, scratch_location(spark, "stages"))
    catalogue.extract_titles(dumps, store)
    return catalogue.extract_credits(dumps, store)


def transform_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Store the facts and rolling stages once; report their row counts."""
    dumps = load_dumps(spark, folder)
    store = StageStore(spark, scratch_location(spark, "stages"))
    catalogue.extract_titles(dumps, store)
    return catalogue.transform_stage(store)


def catalogue_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole build; return the five check rows (a failed gate is reported, not raised)."""
    root = scratch_location(spark, "catalogue")
    run = catalogue.build_catalogue(load_dumps(spark, folder), f"{root}/stages", f"{root}/out",
                                    raise_on_failure=False)
    return catalogue.checks_frame(run)


def catalogue_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside what breaks a hard check, run the whole build on the rest, and return its findings."""
    run = build_repaired(load_dumps(spark, folder), scratch_location(spark, "repair"))
    return spark.read.parquet(run.outputs["findings"])


# Streaming: each file of a dump is a delivery.

def _delivered(spark: SparkSession, folder: str, schema: T.StructType, name: str) -> DataFrame:
    """A stream of the files of one dump, which may be a single file or a folder of part files."""
    # A pattern that only this name fits: a stream takes a single file by a pattern, but not by its plain path.
    return streams.read_deliveries(spark, f"{folder}/{name}.parque[t]", schema)


def stream_episode_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the episode links of the folder as a stream; return the episodes table."""
    root = scratch_location(spark, "stream-ingest")
    links = _delivered(spark, folder, streams.EPISODE_LINK_SCHEMA, "title_episode")
    streams.ingest_episode_links(links, load_dumps(spark, folder).title_basics, f"{root}/episodes",
                                 f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/episodes")


def stream_season_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Season means kept current while the folder's rating lines stream in."""
    root = scratch_location(spark, "stream-seasons")
    lines = _delivered(spark, folder, streams.RATING_LINE_SCHEMA, "title_ratings")
    # Stored once, or every micro-batch would derive the links again.
    episodes = materialize(_stages(spark, folder)[1].episodes, f"{root}/episodes")
    streams.keep_season_averages(lines, episodes, f"{root}/season_averages",
                                 f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/season_averages")


def stream_low_vote_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Low-vote warnings emitted while the folder's rating lines stream in."""
    root = scratch_location(spark, "stream-warnings")
    lines = _delivered(spark, folder, streams.RATING_LINE_SCHEMA, "title_ratings")
    # Stored once, or every micro-batch would derive the links again.
    episodes = materialize(_stages(spark, folder)[1].episodes, f"{root}/episodes")
    streams.emit_low_vote_warnings(lines, episodes, f"{root}/warnings",
                                   f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/warnings")


# Approximate figures, networks and the rating model.

def approx_credited_people(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct people credited per series (HyperLogLog++)."""
    s = _stages(spark, folder)[1]
    return approx.approx_credited_people(s.directors, s.writers, s.episodes)


def credit_reach_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated people behind each genre, start year and the whole catalogue, from stored summaries.

    Ended series are summed up first and the others added in a second run, which
    reads none of the first one's credits.
    """
    dumps, s = _stages(spark, folder)
    summaries = reach.ReachSummaries(spark, scratch_location(spark, "reach"))
    for chosen in ("end_year IS NOT NULL", "end_year IS NULL"):
        episodes = s.episodes.join(s.series.where(chosen), "series_id", "left_semi")
        summaries.add(extract.explode_directors(dumps.title_crew, episodes),
                      extract.explode_writers(dumps.title_crew, episodes), episodes)
    return summaries.people_behind(reach.catalogue_groups(s.series))


def probable_same_person(spark: SparkSession, folder: str) -> DataFrame:
    """People probably entered twice, for review before ratings are grouped by person."""
    dumps, s = _stages(spark, folder)
    return same_person.probable_same_person(s.directors, s.writers, s.episodes, dumps.name_basics)


def approx_season_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median rating per series and season."""
    return approx.approx_season_median(_stages(spark, folder)[1].facts)


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected networks of people credited on shared episodes."""
    s = _stages(spark, folder)[1]
    return components.collaboration_components(s.directors, s.writers)


def contributor_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Each credited person's own effect on ratings, apart from the season and from colleagues."""
    s = _stages(spark, folder)[1]
    return effects.contributor_effects(s.facts, s.directors, s.writers)


def contributor_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How central each credited person is among the people who work together."""
    s = _stages(spark, folder)[1]
    return importance.contributor_importance(s.directors, s.writers)


def rating_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on every usable rating and score the episodes that have none."""
    s = _stages(spark, folder)[1]
    return model.predict_unrated(s.episodes, s.facts, s.directors, s.writers, s.ratings)


def rating_prediction_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the rating model on a fifth of the episodes, those whose id ends in 0 or 5."""
    s = _stages(spark, folder)[1]
    return model.prediction_scores(s.episodes, s.facts, s.directors, s.writers, F.col("episode_id").rlike("[05]$"))


def incremental_rating_update(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling means, stored from the ratings dump and brought up to date with all dated deliveries."""
    root = scratch_location(spark, "rating-tables")
    dumps, s = _stages(spark, folder)
    tables = RatingTables(spark, root, materialize(s.episodes, f"{root}/episodes"))
    tables.build(dumps.title_ratings)
    tables.update(_delivery_lines(spark, folder))
    return tables.rolling.read()


def stream_revised_season_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Season means kept current while the folder's dated rating lines stream in and revise each other."""
    root = scratch_location(spark, "stream-revisions")
    dumps, s = _stages(spark, folder)
    averages = RevisedSeasonAverages(spark, root, materialize(s.episodes, f"{root}/episodes"), dumps.title_ratings)
    schema = spark.read.parquet(f"{folder}/rating_deliveries.parquet").schema
    averages.run(deliveries.delivery_lines(_delivered(spark, folder, schema, "rating_deliveries")))
    return averages.read()
