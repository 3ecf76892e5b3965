"""Turning points against trying every split."""

import random
from statistics import fmean

from episodic.operators.turning_point import rating_turning_point

FACTS = "series_id string, episode_id string, season long, episode long, rating double, votes long"


def tried_splits(ratings):
    def errors(part):
        return sum((x - fmean(part)) ** 2 for x in part)

    costs = [errors(ratings[:k]) + errors(ratings[k:]) for k in range(1, len(ratings))]
    k = next(k for k, cost in enumerate(costs, 1) if cost <= min(costs) + 1e-6)
    return k, fmean(ratings[:k]), fmean(ratings[k:])


def test_every_split_is_tried(spark):
    """Made-up runs: noise, a jump, a constant run, two rows, repeats, and one row; in blocks of seven rows."""
    rng = random.Random(2)
    runs = {"noise": [rng.randint(10, 100) / 10 for _ in range(60)], "jump": [7.1] * 23 + [8.3] * 20, "flat": [6.2] * 40,
            "two": [3.0, 9.0], "copies": [5.0] * 30 + [6.0] * 3, "one": [5.0]}
    rows = [(name, f"e{n:03}", n // 10 if n < 50 else None, n % 10, rating, 5)
            for name, run in runs.items() for n, rating in enumerate(run)]
    rows += [("noise", "x", 0, 0, value, 5) for value in (0.0, 11.0, None, float("nan"))]
    found = {row.series_id: row for row in rating_turning_point(spark.createDataFrame(rows, FACTS).repartition(3), 7).collect()}
    assert found.keys() == runs.keys() - {"one"}
    for name, row in found.items():
        k, before, after = tried_splits(runs[name])
        assert (row.episode_count, row.episodes_before, row.turn_episode_id) == (len(runs[name]), k, f"e{k:03}")
        assert abs(row.avg_before - before) < 1e-9 and abs(row.avg_after - after) < 1e-9


def test_repeated_rows_count_each(spark):
    rows = [("s", "a", 1, 1, 5.0, 5)] * 4 + [("s", "b", 1, 2, 9.0, 5)] * 3
    row = rating_turning_point(spark.createDataFrame(rows, FACTS)).first()
    assert (row.episode_count, row.episodes_before, row.turn_episode_id, row.avg_before, row.avg_after) == (7, 4, "b", 5.0, 9.0)
