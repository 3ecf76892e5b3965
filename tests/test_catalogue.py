import os

import pytest

from episodic.operators import quality
from episodic.plans import catalogue
from episodic.sources.stages import StageStore, is_complete
from tests.fixtures import CLEAN_EPISODES, PEOPLE, make_dumps


def test_clean_build_writes_everything(spark, scratch):
    run = catalogue.build_catalogue(make_dumps(spark), os.path.join(scratch, "stages"), os.path.join(scratch, "out"))
    assert run.passed
    rows = catalogue.checks_frame(run).collect()
    assert [r.check_name for r in rows] == ["rating_range", "unique_ids", "positive_votes", "table_sizes",
                                            "credits_resolve"]
    assert spark.read.parquet(run.outputs["facts"]).count() == 6
    assert spark.read.parquet(run.outputs["rolling"]).count() == 6
    counts = {r.table_name: r.row_count for r in spark.read.parquet(run.outputs["table_row_counts"]).collect()}
    assert counts == {"series": 1, "episodes": 6, "ratings": 6, "facts": 6, "directors": 6, "writers": 6,
                      "people": 3}
    assert spark.read.parquet(run.outputs["findings"]).count() > 0


def test_failed_gate_writes_no_output(spark, scratch):
    bad = [("tt0001", 1, 1, 11.0, -1, "nm001", "nm010")] + CLEAN_EPISODES[1:]
    out = os.path.join(scratch, "out")
    with pytest.raises(quality.ValidationError) as err:
        catalogue.build_catalogue(make_dumps(spark, episodes=bad), os.path.join(scratch, "stages"), out)
    assert "averageRating" in str(err.value) and "numVotes" in str(err.value)
    assert not os.path.exists(out)


def test_credit_gate_decides_after_hard_gate(spark, scratch):
    dumps = make_dumps(spark, people=[p for p in PEOPLE if p[0] != "nm010"])
    run = catalogue.build_catalogue(dumps, os.path.join(scratch, "s"), os.path.join(scratch, "o"),
                                    raise_on_failure=False)
    assert not run.passed and "people row" in run.error
    assert not os.path.exists(os.path.join(scratch, "o"))


def test_resume_after_partial_stage(spark, scratch):
    dumps = make_dumps(spark)
    root = os.path.join(scratch, "stages")
    store = StageStore(spark, root)
    catalogue.extract_titles(dumps, store)
    # stop while writing the facts stage: some rows, no completion marker
    spark.read.parquet(store.location("episodes")).limit(2).write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(store.location("facts"))
    run = catalogue.build_catalogue(dumps, root, os.path.join(scratch, "out"))
    assert run.passed
    assert is_complete(spark, store.location("facts"))
    assert spark.read.parquet(store.location("facts")).count() == 6
    assert spark.read.parquet(store.location("series")).count() == 1
