"""Figures by person: directors and writers are summed in tasks of their own."""

import pytest

from episodic.operators.people import person_career, person_ratings_by_id
from episodic.plans.stages import derive_stages
from tests.fixtures import make_dumps, plan_of

EPISODES = [("a", 1, 1, 8.0, 9, "p,q", "p"), ("b", 1, 2, 6.0, 9, "p", "p,q"), ("c", 1, 3, 7.0, 9, "p", None)]


@pytest.fixture()
def no_broadcast(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def joins_in_one_stage(df):
    """The most sort-merge joins between two exchanges of a plan."""
    most, open_stages = 0, []
    for line in plan_of(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        while open_stages and open_stages[-1][0] >= depth:
            open_stages.pop()
        if "Exchange " in line:
            open_stages.append([depth, 0])
        elif "SortMergeJoin" in line and open_stages:
            open_stages[-1][1] += 1
            most = max(most, open_stages[-1][1])
    return most


def test_roles_do_not_share_tasks(spark, no_broadcast):
    stages = derive_stages(make_dumps(spark, EPISODES))
    ratings = person_ratings_by_id(stages.directors, stages.writers, stages.facts, stages.names, min_episodes=2)
    career = person_career(stages.directors, stages.writers, stages.facts, stages.series)
    assert joins_in_one_stage(ratings) <= 2 and joins_in_one_stage(career) <= 2
    assert {(row.role, row.person_id): (row.series_count, row.episode_count, row.avg_rating) for row in ratings.collect()} == {
        ("director", "p"): (1, 3, 7.0), ("writer", "p"): (1, 2, 7.0)}
    assert {row.person_id: (row.series_count, row.credit_count) for row in career.collect()} == {"p": (1, 5), "q": (1, 2)}
