import math

import pytest
from pyspark.sql import functions as F

from episodic.operators import people
from episodic.operators.facts import episode_facts, in_watch_order, rolling_rating, trend_series
from episodic.plans.stages import derive_stages
from tests.fixtures import CLEAN_EPISODES, make_dumps, series_row


def stages(spark, **kw):
    return derive_stages(make_dumps(spark, **kw))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_facts_join_and_watch_order(spark):
    s = stages(spark)
    rows = in_watch_order(s.facts).collect()
    assert len(rows) == 6
    assert [(r.season, r.episode) for r in rows] == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3)]
    assert rows[0].episode_id == "tt0001" and rows[0].rating == 8.0 and rows[0].votes == 5000


def test_rolling_mean(spark):
    rows = {r.episode_id: r.rolling_avg for r in rolling_rating(stages(spark).facts).collect()}
    expected = [8.0, 8.1, 8.2, 8.3, 8.4, 8.6]
    for i, want in enumerate(expected, start=1):
        assert rows[f"tt000{i}"] == pytest.approx(want)


def test_trend_series_positions(spark):
    rows = sorted(trend_series(stages(spark).facts).collect(), key=lambda r: r.watch_order)
    assert [r.watch_order for r in rows] == [1, 2, 3, 4, 5, 6]
    assert rows[-1].rolling_avg == pytest.approx(8.6)


def test_person_ratings(spark):
    s = stages(spark)
    three = people.director_ratings(s.directors, s.facts, s.people).collect()
    assert [(r.name, r.episode_count) for r in three] == [("Director A", 4)]
    one = people.director_ratings(s.directors, s.facts, s.people, min_episodes=1).collect()
    assert [r.name for r in one] == ["Director B", "Director A"]
    assert one[0].avg_rating == pytest.approx(8.7) and one[1].avg_rating == pytest.approx(8.4)
    w = people.writer_ratings(s.writers, s.facts, s.people).collect()
    assert [(r.name, r.episode_count) for r in w] == [("Writer X", 6)]
    assert w[0].avg_rating == pytest.approx(8.5)


# Edge cases: two series sharing season numbers, a one-episode season, a
# constant-rated series, NULL season/episode/votes, NaN ratings, an unrated finale.
EDGE = [
    ("tt0101", 1, 1, 7.0, 100, "nm001", "nm010", "tt0100"),
    ("tt0102", 1, 2, 9.0, 200, "nm001", "nm010", "tt0100"),
    ("tt0103", 2, 1, 6.0, 300, "nm001", "nm010", "tt0100"),
    ("tt0104", None, None, 5.0, None, "nm001", "nm010", "tt0100"),
    ("tt0105", 1, 3, "unrated", None, "nm001", "nm010", "tt0100"),
    ("tt0201", 1, 1, 8.0, 10, "nm002", "nm010", "tt0200"),
    ("tt0202", 1, 2, 8.0, 20, "nm002", "nm010", "tt0200"),
    ("tt0203", 1, 16, 8.0, 30, "nm002", "nm010", "tt0200"),
    ("tt0204", 1, 15, 8.0, 40, "nm002", "nm010", "tt0200"),
    ("tt0301", 1, 1, float("nan"), 5, "nm002", "nm010", "tt0300"),
    ("tt0302", 1, 2, 4.0, 6, "nm002", "nm010", "tt0300"),
]
EDGE_SERIES = [series_row("tt0100"), series_row("tt0200"), series_row("tt0300")]


def edge_facts(spark):
    return stages(spark, episodes=EDGE, series=EDGE_SERIES).facts


def test_namesakes_merge_by_name_and_split_by_id(spark):
    eps = [("tt0001", 1, 1, 8.0, 10, "nm001", "nm010"), ("tt0002", 1, 2, 6.0, 10, "nm002", "nm010"),
           ("tt0003", 1, 3, 7.0, 10, "nm001,nm001", "nm010")]
    s = stages(spark, episodes=eps, people=[("nm001", "Same Name"), ("nm002", "Same Name"), ("nm010", "W")])
    by_name = people.director_ratings(s.directors, s.facts, s.people, min_episodes=1).collect()
    assert [(r.name, r.episode_count) for r in by_name] == [("Same Name", 4)]
    by_id = people.person_ratings_by_id(s.directors, s.writers, s.facts, s.people, min_episodes=1)
    counts = {(r.role, r.person_id): r.episode_count for r in by_id.collect()}
    assert counts[("director", "nm001")] == 3 and counts[("director", "nm002")] == 1
    names = people.credited_namesakes(s.people).collect()
    assert names[0].person_ids == ["nm001", "nm002"]


def test_director_lift_against_season_means(spark):
    s = stages(spark)
    lift = {r.person_id: r for r in people.director_lift(s.directors, s.facts, s.people, min_episodes=1).collect()}
    # season 1 mean 8.2 (A: -0.2, 0, +0.2); season 2 mean 8.8 (B: -0.2, 0; A: +0.2)
    assert lift["nm001"].episode_count == 4 and lift["nm001"].avg_lift == pytest.approx(0.05)
    assert lift["nm002"].avg_lift == pytest.approx(-0.1) and lift["nm002"].name == "Director B"
