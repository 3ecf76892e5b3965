"""Physical plans stay JVM-side, partition every window and prune scans."""

import os
import re

import pytest

from episodic.plans import jobs

PLANNED = ["episode_facts", "season_averages", "season_rating_outliers", "lowest_vote_episodes",
           "early_late_midpoint", "premiere_vs_finale", "director_ratings", "person_ratings_by_id",
           "genre_ratings", "season_rank", "credit_list_hygiene", "dump_line_audit", "quality_gate_outcomes",
           "approx_credited_people", "approx_season_median"]


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="extended")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_unpartitioned_window(spark, data_dir, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")), capsys)
    physical = text.split("== Physical Plan ==")[1]
    assert "Python" not in physical and "ArrowEval" not in physical
    for line in physical.splitlines():
        if re.search(r"\bWindow \[", line):
            assert ", [], [" not in line, line


def test_scans_read_only_needed_columns(spark, data_dir, capsys):
    text = plan_text(jobs.season_averages(spark, os.path.join(data_dir, "sf0.001")), capsys)
    physical = text.split("== Physical Plan ==")[1]
    schemas = re.findall(r"title_(\w+)\.parquet\], PartitionFilters: \[[^\]]*\], PushedFilters: \[[^\]]*\], "
                         r"ReadSchema: (struct<[^>]*>)", physical)
    read = {(table, schema) for table, schema in schemas}
    assert ("basics", "struct<tconst:string>") in read
    assert not any(t in ("crew",) for t, _ in read)
    assert "name_basics" not in physical
    assert "IsNotNull(parentTconst)" in physical
