"""Contributor effects against a dense solution."""

import os

import numpy as np
import pytest

from episodic.operators import effects as operator
from episodic.operators.effects import contributor_effects
from episodic.plans.stages import derive_stages
from episodic.sources.tables import load_dumps
from tests.fixtures import make_dumps, plan_of, series_row


def dense_effects(facts, credits, penalty=10.0):
    """Levels and effects as one matrix, with a row of its own for each effect's penalty."""
    facts = [row for row in facts if row.rating is not None and 1 <= row.rating <= 10]
    people_of = {}
    for episode, person in credits:
        if person:
            people_of.setdefault(episode, set()).add(person)
    people = sorted({person for row in facts for person in people_of.get(row.episode_id, ())})
    levels = sorted({(row.series_id, row.season) for row in facts}, key=str)
    places = {key: n for n, key in enumerate(people + levels)}
    matrix = np.zeros((len(facts) + len(people), len(places)))
    for line, row in zip(matrix, facts):
        for key in [(row.series_id, row.season), *people_of.get(row.episode_id, ())]:
            line[places[key]] = 1
    matrix[np.arange(len(people)) + len(facts), np.arange(len(people))] = penalty ** 0.5
    wanted = np.array([row.rating for row in facts] + [0.0] * len(people))
    solution = np.linalg.lstsq(matrix, wanted, rcond=None)[0]
    return {person: (sum(person in people_of.get(row.episode_id, ()) for row in facts), solution[places[person]])
            for person in people}


def effects(stages):
    return {row.person_id: (row.episode_count, row.effect)
            for row in contributor_effects(stages.facts, stages.directors, stages.writers).collect()}


def assert_close(found, wanted):
    assert found.keys() == wanted.keys()
    assert all(found[p][0] == wanted[p][0] and abs(found[p][1] - wanted[p][1]) < 1e-4 for p in wanted)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_effects_match_a_dense_solution(spark, data_dir, folder):
    stages = derive_stages(load_dumps(spark, os.path.join(data_dir, folder)))
    credits = stages.directors.select("episode_id", "person_id").union(stages.writers.select("episode_id", "person_id"))
    assert_close(effects(stages), dense_effects(stages.facts.collect(), [tuple(row) for row in credits.collect()]))


# Two directors share a season; the writer has every row of it.  A NULL season, a NaN and an 11 are among the ratings.
EPISODES = [("a", 1, 1, 8.0, 9, "good", "w"), ("b", 1, 2, 8.0, 9, "good", "w"), ("c", 1, 3, 6.0, 9, "bad", "w"),
            ("d", 1, 4, 7.0, 9, None, "w"), ("e", None, 1, 5.0, 9, "good", "w,x"), ("f", None, 2, 4.0, 9, "bad", "w, x"),
            ("g", 1, 5, float("nan"), 9, "other", "w"), ("h", 1, 6, 11.0, 9, "other", "w")]


def test_season_levels_do_not_count(spark):
    found = effects(derive_stages(make_dumps(spark, EPISODES)))
    assert found["good"][1] > 0 > found["bad"][1] and found["good"][0] == 3
    assert abs(found["w"][1]) < 1e-4 and "other" not in found
    raised = [(*row[:3], row[3] + (row[1] is None), *row[4:]) for row in EPISODES]
    assert_close(effects(derive_stages(make_dumps(spark, raised))), found)


def test_nothing_to_explain(spark):
    alone = derive_stages(make_dumps(spark, [("a", 1, 1, 8.0, 9, "d", "w")], [series_row("tt0000")]))
    assert effects(alone) == {"d": (1, 0.0), "w": (1, 0.0)}
    unrated = derive_stages(make_dumps(spark, [("a", 1, 1, "unrated", 9, "d", "w")], extra_ratings=[("x", 5.0, 5)]))
    assert effects(unrated) == {}


def test_a_step_moves_credits_to_their_season_and_back(spark, monkeypatch):
    """Everything else that a step joins lies ready by person."""
    plans, pull = [], operator._pull

    def explained(*args):
        found = pull(*args)
        plans.append(plan_of(found))
        return found

    monkeypatch.setattr(operator, "_pull", explained)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        effects(derive_stages(make_dumps(spark, EPISODES)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) > 2 and all(plan.count("Exchange hashpartitioning") == 2 for plan in plans[1:])
    assert not [table.name for table in spark.catalog.listTables() if "effects" in table.name]
