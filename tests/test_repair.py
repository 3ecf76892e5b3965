"""Dirty dumps are cleaned, what is left out is kept with its reason, and results come from the rest."""

import json
import os

import pytest

from episodic.operators import report
from episodic.operators.quality import ValidationError
from episodic.plans import jobs
from episodic.plans.repair import CLEAN_DUMPS_SQL, build_repaired, repair_dumps
from tests.fixtures import CLEAN_EPISODES, make_dumps
from tests.sql_compare import duck, normalise, same_result


def dirty(spark):
    episodes = CLEAN_EPISODES + [("tt0001", 1, 1, 8.0, 5000, "nm001", "nm010"),  # delivered twice
                                 ("tt0007", 2, 4, 11.0, 0, "nm001", "nm010"),
                                 ("tt0008", 2, 5, float("nan"), 10, "nm001", "nm010"),
                                 ("tt0009", 2, 6, None, None, "nm001", "nm010"),
                                 ("tt0010", 1, 1, 7.0, 10, "nm001", "nm010", "tt9999")]
    crew = [("tt0001", " nm001,nm404,,nm002,nm001 ", "nm404"), ("tt0002", "nm001", None), ("tt0003", "", "nm010,nm404"),
            ("tt0004", "nm002,nm001", ",")]
    return make_dumps(spark, episodes, crew=crew)


def test_what_is_cleaned_and_why(spark, scratch):
    clean, quarantine = repair_dumps(dirty(spark), scratch)
    assert sorted(r.tconst for r in clean.title_episode.collect()) == [f"tt000{n}" for n in range(1, 10)]
    assert sorted(r.tconst for r in clean.title_ratings.collect()) == [f"tt00{n:02}" for n in [1, 2, 3, 4, 5, 6, 9, 10]]
    assert {tuple(r) for r in clean.title_crew.collect()} == {
        ("tt0001", "nm001,nm002", None), ("tt0002", "nm001", None), ("tt0003", None, "nm010"), ("tt0004", "nm002,nm001", None)}
    rows = quarantine.collect()
    assert sorted((r.table_name, r.tconst, r.reason) for r in rows) == [
        ("title_crew", "tt0001", "person without a people row"), ("title_crew", "tt0003", "person without a people row"),
        ("title_episode", "tt0010", "series without a title row"),
        ("title_ratings", "tt0007", "rating outside 1 to 10 and votes not positive"),
        ("title_ratings", "tt0008", "rating outside 1 to 10")]
    lines = {r.tconst: json.loads(r.line) for r in rows}
    assert lines["tt0010"] == {"tconst": "tt0010", "parentTconst": "tt9999", "seasonNumber": 1, "episodeNumber": 1}
    assert lines["tt0001"]["nconst"] == "nm404"


def test_build_passes_and_writes_everything(spark, scratch):
    run = build_repaired(dirty(spark), scratch)
    assert run.passed and run.checks.where("NOT passed").isEmpty()
    assert {"facts", "rolling", "findings", "table_row_counts"} <= run.outputs.keys()
    assert spark.read.parquet(run.outputs["facts"]).count() == 7


def test_two_ratings_of_one_title_still_close_the_gate(spark, scratch):
    dumps = make_dumps(spark, extra_ratings=[("tt0001", 3.0, 10)])
    with pytest.raises(ValidationError):
        build_repaired(dumps, scratch)
    assert not os.path.exists(scratch + "/out")


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_whole_catalogue(spark, data_dir, scratch, size):
    folder = os.path.join(data_dir, size)
    clean, quarantine = repair_dumps(jobs.load_dumps(spark, folder), scratch + "/once")
    assert not quarantine.isEmpty()
    con = duck(folder)
    for name, sql in CLEAN_DUMPS_SQL.items():
        ok, detail = same_result(getattr(clean, name), con, sql)
        assert ok, (name, detail)
        con.execute(f"CREATE TABLE clean_{name} AS {sql}")
    again, nothing = repair_dumps(clean, scratch + "/twice")
    assert nothing.isEmpty()
    for name in CLEAN_DUMPS_SQL:
        assert normalise(getattr(again, name).collect()) == normalise(getattr(clean, name).collect())
    for name in CLEAN_DUMPS_SQL:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM clean_{name}")
    found = jobs.catalogue_repair(spark, folder).where("section NOT IN ('early_late_midpoint', 'premiere_vs_finale')")
    ok, detail = same_result(found, con, report.FINDINGS_SQL)
    assert ok, detail
