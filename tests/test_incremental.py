"""Partial updates equal a full rebuild and leave other series' files alone."""

import datetime
import os

import pytest
from episodic.operators.facts import episode_facts, rolling_rating
from episodic.plans.incremental import RatingTables
from episodic.plans.stages import derive_stages
from episodic.sources.tables import load_dumps
from tests.fixtures import make_dumps, series_row

LINES = "title_id string, rating double, votes long, delivered_at timestamp_ntz"


def test_other_series_keep_their_files(spark, scratch):
    """Made-up series, of which one gets its first rating for an episode."""
    names = [f"tt{n}" for n in range(12)]
    rows = [(f"{name}-{n}", 1, n, "unrated" if n == 2 else 5.0 + n, 10, None, None, name) for name in names for n in range(1, 5)]
    dumps = make_dumps(spark, rows, [series_row(name) for name in names])
    tables = RatingTables(spark, scratch, derive_stages(dumps).episodes, slices=8)
    tables.build(dumps.title_ratings)
    before = tables.rolling.folders()
    assert len(before) > 2
    tables.update(spark.createDataFrame([("tt3-2", 9.0, 7, datetime.datetime(2024, 1, 1))], LINES))
    after = tables.rolling.folders()
    assert sum(before[number] != after[number] for number in before) == 1
    found = sorted((row.episode, row.rolling_avg) for row in tables.rolling.read().where("series_id = 'tt3'").collect())
    assert found == [(1, 6.0), (2, 7.5), (3, 23 / 3), (4, 8.0)]
    assert tables.rolling.read().count() == 12 * 3 + 1
    tables.update(spark.createDataFrame([("nobody", 9.0, 7, datetime.datetime(2024, 1, 1))], LINES))
    assert tables.rolling.folders() == after
