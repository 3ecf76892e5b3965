import os

import numpy as np
import pytest

from episodic.operators import importance
from episodic.operators.importance import contributor_importance
from episodic.plans.stages import derive_stages
from episodic.sources.stages import materialize
from episodic.sources.tables import load_dumps
from tests.fixtures import plan_of

CREDITS = "episode_id string, person_id string"


def exact_importance(pairs):
    """The same sharing as a dense system of equations."""
    pairs = {(episode, person) for episode, person in pairs if person}
    episodes, people = (sorted({pair[side] for pair in pairs}) for side in (0, 1))
    credited = np.zeros((len(episodes), len(people)))
    for episode, person in pairs:
        credited[episodes.index(episode), people.index(person)] = 1
    own = credited.sum(axis=0)
    given = (credited / credited.sum(axis=1, keepdims=True)).T @ (credited / own)
    solved = np.linalg.solve(np.eye(len(people)) - 0.85 * given, np.full(len(people), 0.15))
    return {person: (count, value) for person, count, value in zip(people, own, solved)}


def check(directors, writers):
    found = {r.person_id: (r.episode_count, r.importance) for r in contributor_importance(directors, writers).collect()}
    wanted = exact_importance([tuple(r) for r in directors.union(writers).collect()])
    assert found.keys() == wanted.keys()
    for person, (count, value) in wanted.items():
        assert found[person] == (count, pytest.approx(value, rel=1e-3))
    return found


def test_links_to_central_people_count_more(spark):
    # "hub" works with everyone; "a" and "b" also meet each other; "solo" is alone; repeats and blanks don't count.
    writers = spark.createDataFrame([("e1", "hub"), ("e1", "a"), ("e2", "hub"), ("e2", "b"), ("e3", "hub"), ("e3", "c"),
                                     ("e4", "a"), ("e4", "b"), ("e5", "solo"), ("e5", "solo"), ("e5", ""), ("e6", None)], CREDITS)
    found = check(writers.limit(0), writers)
    assert found["hub"][1] > found["a"][1] > found["c"][1]
    assert found["solo"] == (1, pytest.approx(1.0))


def test_a_long_chain_and_a_crowded_episode(spark):
    chain = [(f"e{n:02}", f"p{n + side:02}") for n in range(40) for side in (0, 1)]
    crowd = [("all", f"p{n:02}") for n in range(0, 40, 2)] + [(f"x{n}", "p00") for n in range(60)]
    check(spark.createDataFrame(chain, CREDITS), spark.createDataFrame(crowd, CREDITS))


def test_no_credits(spark):
    assert contributor_importance(*[spark.createDataFrame([], CREDITS)] * 2).isEmpty()


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_whole_catalogue(spark, data_dir, size):
    s = derive_stages(load_dumps(spark, os.path.join(data_dir, size)))
    check(s.directors, s.writers)


def test_rounds_move_numbers_instead_of_ids(spark, monkeypatch):
    plans = []

    def recorded(df, location):
        plans.append(plan_of(df))
        return materialize(df, location)

    monkeypatch.setattr(importance, "materialize", recorded)
    writers = spark.createDataFrame([("e1", "a"), ("e1", "b"), ("e2", "b")], CREDITS)
    contributor_importance(writers.limit(0), writers)
    assert "person_id" in plans[0] and "person_id" not in plans[-1] and "episode_id" not in plans[-1]
