"""Stored summaries of the people behind series, compared with exact counts."""

import os

from pyspark.sql import functions as F

from episodic.operators.people import series_people
from episodic.operators.reach import ReachSummaries, catalogue_groups
from episodic.plans import jobs
from episodic.plans.stages import derive_stages
from episodic.sources.tables import load_dumps


def answers(summaries, groups):
    return {tuple(r)[:-1]: r.approx_people for r in summaries.people_behind(groups).collect()}


def test_runs_add_up_and_people_count_once(spark, scratch):
    episodes = spark.createDataFrame([("e1", "s1"), ("e2", "s1"), ("e3", "s2"), ("e4", "s3")], "episode_id string, series_id string")
    credits = spark.createDataFrame([("e1", "a"), ("e1", "b"), ("e2", "a"), ("e3", "b"), ("e3", "c"), ("e4", ""), ("e4", None)],
                                    "episode_id string, person_id string")
    groups = spark.createDataFrame([("both", "s1"), ("both", "s2"), ("both", "s2"), ("first", "s1"), ("nobody", "s3"), ("nobody", "s9"),
                                    (None, "s2")], "name string, series_id string")
    summaries = ReachSummaries(spark, scratch + "/reach")
    assert answers(summaries, groups) == {}
    summaries.add(credits, credits.limit(0), episodes.where("series_id = 's1'"))
    assert answers(summaries, groups) == {("both",): 2, ("first",): 2}
    later = episodes.where("series_id <> 's1'")
    for _ in range(2):  # a repeated run changes nothing
        summaries.add(credits.limit(0), credits, later)
        assert answers(summaries, groups) == {("both",): 3, ("first",): 2, (None,): 2}
    summaries.add(credits.limit(0), credits.limit(0), later)
    assert answers(summaries, groups) == {("both",): 3, ("first",): 2, (None,): 2}


def test_large_groups_are_within_the_stated_error(spark, scratch):
    people = spark.range(200_000).select((F.col("id") % 40).cast("string").alias("episode_id"), F.col("id").cast("string").alias("person_id"))
    episodes = spark.range(40).select(F.col("id").cast("string").alias("episode_id"), F.col("id").cast("string").alias("series_id"))
    summaries = ReachSummaries(spark, scratch + "/reach")
    summaries.add(people, people, episodes.where("series_id < 20"))
    summaries.add(people, people, episodes.where("series_id >= 20"))
    groups = episodes.select("series_id", F.explode(F.array(F.lit("all"), F.col("series_id"))).alias("name"))
    for (name,), found in answers(summaries, groups).items():
        exact = 200_000 if name == "all" else 5_000
        assert abs(found - exact) <= 0.05 * exact


def test_whole_catalogue(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    s = derive_stages(load_dumps(spark, folder))
    exact = {(r.group_type, r.group_value): r.people for r in catalogue_groups(s.series)
             .join(series_people(s.directors, s.writers, s.episodes), "series_id")
             .groupBy("group_type", "group_value").agg(F.count_distinct("person_id").alias("people")).collect()}
    found = {(r.group_type, r.group_value): r.approx_people for r in jobs.credit_reach_sketches(spark, folder).collect()}
    assert found.keys() == exact.keys() and {kind for kind, _ in exact} == {"genre", "start_year", "all"}
    errors = [abs(found[group] - exact[group]) / max(exact[group], 1 / 0.05) for group in exact]
    assert max(errors) <= 0.1 and sum(error > 0.05 for error in errors) <= 0.05 * len(errors)
