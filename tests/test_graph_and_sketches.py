import os

import pytest
from pyspark.sql import functions as F

from episodic.operators.approx import approx_credited_people, approx_season_median
from episodic.operators.components import collaboration_components
from episodic.plans.stages import derive_stages
from episodic.sources.tables import load_dumps


def union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_episode = {}
    for episode, person in pairs:
        find(person)
        by_episode.setdefault(episode, []).append(person)
    for people in by_episode.values():
        for other in people[1:]:
            a, b = find(people[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    return {p: (min(ms), len(ms)) for ms in members.values() for p in ms}


def test_components_small_chain(spark):
    # a chain a-b-c through two episodes, an isolated d, and a blank id left out
    credits = spark.createDataFrame([("e1", "c"), ("e1", "b"), ("e2", "b"), ("e2", "a"), ("e3", "d"), ("e3", "")],
                                    "episode_id string, person_id string")
    got = {r.person_id: (r.component_id, r.component_size)
           for r in collaboration_components(credits.limit(0), credits).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_dir, size):
    s = derive_stages(load_dumps(spark, os.path.join(data_dir, size)))
    credits = s.directors.unionByName(s.writers).where(F.col("person_id") != "")
    want = union_find([(r.episode_id, r.person_id) for r in credits.collect()])
    got = {r.person_id: (r.component_id, r.component_size)
           for r in collaboration_components(s.directors, s.writers).collect()}
    assert got == want


def test_series_with_few_people_are_counted_exactly(spark):
    """Their sketches list the people, instead of holding thousands of registers for each series."""
    credits = spark.range(5000).selectExpr("concat('e', id % 500) AS episode_id", "concat('p', id) AS person_id")
    episodes = credits.selectExpr("episode_id", "episode_id AS series_id")
    found = approx_credited_people(credits.limit(0), credits, episodes).groupBy("approx_people").count().collect()
    assert [tuple(row) for row in found] == [(10, 500)]


def test_sketches_within_bounds(spark, data_dir):
    s = derive_stages(load_dumps(spark, os.path.join(data_dir, "sf0.01")))
    exact = (s.directors.unionByName(s.writers)
             .join(s.episodes.select("episode_id", "series_id").distinct(), "episode_id")
             .groupBy("series_id").agg(F.count_distinct(F.when(F.col("person_id") != "", F.col("person_id")))
                                       .alias("exact")))
    joined = exact.join(approx_credited_people(s.directors, s.writers, s.episodes), "series_id").collect()
    assert len(joined) == exact.count()
    errors = [abs(r.approx_people - r.exact) / r.exact if r.exact else float(r.approx_people) for r in joined]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.99 * len(errors)
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 <= 0.05

    medians = approx_season_median(s.facts).collect()
    groups = {}
    for r in s.facts.where("season is not null and rating is not null and not isnan(rating)").collect():
        groups.setdefault((r.series_id, r.season), []).append(r.rating)
    assert len(medians) == len(groups)
    for m in medians:
        values = sorted(groups[(m.series_id, m.season)])
        n = len(values)
        assert m.rated_count == n
        positions = [i + 1 for i, v in enumerate(values) if v == m.median_rating]
        assert positions and min(abs(p - n / 2) for p in positions) <= 0.01 * n + 1
