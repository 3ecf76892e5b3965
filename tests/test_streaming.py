import os

from episodic.operators import quality
from episodic.plans import jobs
from tests.fixtures import make_dumps
from tests.test_analysis import EDGE, EDGE_SERIES


def deliver(df, landing, parts, prefix="delivery"):
    """Write ``df`` as ``parts`` separate files into the landing folder, one batch each."""
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=1)):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"batch-{i}"))
        for name in os.listdir(os.path.join(landing, f"batch-{i}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(landing, f"batch-{i}", name), os.path.join(landing, f"{prefix}-{i}.parquet"))


def rows(df):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()),
                  key=repr)


def part_files(spark, scratch):
    """The five dumps, each stored as a folder of part files."""
    for name, dump in make_dumps(spark, episodes=EDGE, series=EDGE_SERIES).as_dict().items():
        dump.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_episode_ingest_from_part_files(spark, scratch):
    folder = part_files(spark, scratch)
    assert rows(jobs.stream_episode_ingest(spark, folder)) == rows(jobs.select_episodes(spark, folder))


def test_low_vote_warnings_from_part_files(spark, scratch):
    folder = part_files(spark, scratch)
    assert rows(jobs.stream_low_vote_warnings(spark, folder)) == rows(jobs.low_vote_warnings(spark, folder))


def test_season_averages_from_part_files(spark, scratch):
    folder = part_files(spark, scratch)
    assert rows(jobs.stream_season_averages(spark, folder)) == rows(jobs.season_averages(spark, folder))


def test_revised_season_averages_from_part_files(spark, scratch):
    """Dated lines, made up for the test, that give every title the rating 5.0."""
    folder = part_files(spark, scratch)
    lines = spark.read.parquet(f"{folder}/title_ratings.parquet").selectExpr(
        "tconst", "5.0D AS averageRating", "numVotes", "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS deliveredAt").distinct()
    lines.repartition(3).write.parquet(f"{folder}/rating_deliveries.parquet")
    found = jobs.stream_revised_season_averages(spark, folder).collect()
    assert found and {row.avg_rating for row in found} == {5.0}
