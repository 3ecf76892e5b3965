"""Correlations and deviations with too few, missing and NaN values, by hand-worked rows."""

import math

import pytest

from episodic.functions.stats import exact_mean
from episodic.operators.people import director_consistency

NAN = float("nan")
FACTS = "series_id string, episode_id string, season long, episode long, rating double, votes long"


def same(found, wanted):
    return found is None if wanted is None else found is not None and (
        math.isnan(found) if math.isnan(wanted) else found == pytest.approx(wanted, abs=1e-9))


def test_means_keep_every_digit_of_a_rating(spark):
    rows = spark.createDataFrame([(7.12345678,), (7.12345679,)], "x double")
    assert rows.agg(exact_mean("x")).first()[0] == 7.123456785


def test_director_consistency(spark):
    """Season means are 7 and 5; p's lifts are -1, 1, -1 and q has too few episodes."""
    facts = spark.createDataFrame([("a", "1", 1, 1, 6.0, 9), ("a", "2", 1, 2, 8.0, 9), ("b", "3", None, 1, 4.0, 9),
                                   ("b", "4", None, 2, 6.0, 9), ("b", "5", None, 3, NAN, 9), ("b", "6", None, 4, 11.0, 9)],
                                  FACTS)
    directors = spark.createDataFrame([(e, "p") for e in "12356"] + [("4", "q"), ("1", "")],
                                      "episode_id string, person_id string")
    people = spark.createDataFrame([("q", "Q")], "person_id string, name string")
    found = director_consistency(directors, facts, people).collect()
    assert [(r["person_id"], r["name"], r["episode_count"]) for r in found] == [("p", None, 3)]
    assert found[0]["lift_stddev"] == pytest.approx(math.sqrt(4 / 3))
