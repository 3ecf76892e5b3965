"""How many different people stand behind any group of series, from small stored summaries.

Each series has a HyperLogLog sketch of its credited people, of 8 KB at most.
Sketches merge without counting anyone twice, so any group of series is answered
from them alone, and the credits are read only when a series is summed up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.operators.people import series_people
from episodic.sources.versions import VersionedTable

# Sketches of 2^13 registers: a standard error of about 1.2% after merging.
REGISTERS_LOG2 = 13


class ReachSummaries:
    """Summaries of series under the folder ``root``, gathered in as many runs as needed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _table(self, run: int = 0) -> VersionedTable:
        return VersionedTable(self.spark, self.root, "series_id string, people binary", str(run))

    def add(self, directors: DataFrame, writers: DataFrame, episodes: DataFrame) -> None:
        """Sum up the people credited on ``episodes`` and keep that beside what earlier runs stored.

        The series may be new or known: people whom a series already has count once,
        so repeating a run changes no answer.
        """
        run = self._table().version() + 1
        summaries = series_people(directors, writers, episodes).groupBy("series_id").agg(
            F.hll_sketch_agg("person_id", REGISTERS_LOG2).alias("people"))
        self._table(run).publish(summaries, [run])

    def people_behind(self, groups: DataFrame) -> DataFrame:
        """Estimated number of different people for each group of series.

        ``groups`` has one row per series of a group: series_id and any columns that
        name the group.  Returns those columns and approx_people; groups without a
        credited person are left out.
        """
        names = [column for column in groups.columns if column != "series_id"]
        return (groups.distinct().join(self._table().read(), "series_id").groupBy(*names)
                .agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("approx_people")))


def catalogue_groups(series: DataFrame) -> DataFrame:
    """Groups of series by genre, by start year, and all together: group_type, group_value, series_id.

    A series counts in each of its genres; one without genres or start year is in
    no such group.
    """
    def group(kind: str, value) -> DataFrame:
        return series.select(F.lit(kind).alias("group_type"), value.alias("group_value"), "series_id")

    return (group("genre", F.explode(F.split("genres", ",", -1)))
            .union(group("start_year", F.col("start_year").cast("string")).where("group_value IS NOT NULL"))
            .union(group("all", F.lit("all"))))
