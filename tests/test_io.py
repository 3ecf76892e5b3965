import gzip
import os

import pytest
from pyspark.sql import functions as F

from episodic.sources import stages as st

HEADER = "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\n"


def write_gz(path, text):
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write(text)
    return path


def facts(spark):
    return spark.createDataFrame([("s", "e1", 1, 1, 8.0, 10), ("s", "e2", 1, 2, float("nan"), None)],
                                 "series_id string, episode_id string, season long, episode long, "
                                 "rating double, votes long")


def test_materialize_reuses_rebuilds_and_refreshes(spark, scratch):
    loc = os.path.join(scratch, "facts")
    first = st.materialize(facts(spark), loc)
    assert first.count() == 2 and st.is_complete(spark, loc)
    # a complete copy is reused even when the input changed
    assert st.materialize(facts(spark).limit(1), loc).count() == 2
    # an interrupted write (no completion marker) is rebuilt
    facts(spark).limit(1).write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(loc)
    assert not st.is_complete(spark, loc)
    assert st.materialize(facts(spark), loc).count() == 2
    # refresh replaces a complete copy
    assert st.materialize(facts(spark).limit(1), loc, refresh=True).count() == 1


def test_builder_is_not_called_for_complete_stage(spark, scratch):
    loc = os.path.join(scratch, "stage")
    st.materialize(facts(spark), loc)

    def explode():
        raise AssertionError("recomputed")

    assert st.materialize(explode, loc).count() == 2


def test_export_parquet_creates_parents_and_replaces(spark, scratch):
    path = os.path.join(scratch, "a", "b", "facts.parquet")
    back = st.export_parquet(facts(spark), path)
    assert back.count() == 2 and back.schema == facts(spark).schema
    assert st.export_parquet(facts(spark).limit(1), path).count() == 1
    back = st.export_parquet(facts(spark), path)
    assert back.where(F.isnan("rating")).count() == 1 and back.where(F.col("votes").isNull()).count() == 1


def test_export_all_reports_rows(spark, scratch):
    report = st.export_all({"facts": facts(spark), "rolling": facts(spark).limit(1)}, os.path.join(scratch, "out"))
    rows = {r.table_name: r for r in report.collect()}
    assert rows["facts"].row_count == 2 and rows["rolling"].row_count == 1
    assert rows["facts"].path.endswith("facts.parquet")
