"""Loading the five dumps from typed Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from episodic.sources.schemas import DUMP_SCHEMAS


@dataclass(frozen=True)
class Dumps:
    """The five raw catalogue dumps as DataFrames, under their raw column names."""

    title_basics: DataFrame
    title_episode: DataFrame
    title_ratings: DataFrame
    title_crew: DataFrame
    name_basics: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DUMP_SCHEMAS}


def read_dump_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one dump stored as Parquet, under its declared schema."""
    return spark.read.schema(DUMP_SCHEMAS[name]).parquet(path)


def load_dumps(spark: SparkSession, folder: str) -> Dumps:
    """Read ``<folder>/<dump>.parquet`` for each of the five dumps."""
    folder = folder.rstrip("/")
    frames = {name: read_dump_parquet(spark, f"{folder}/{name}.parquet", name) for name in DUMP_SCHEMAS}
    return Dumps(**frames)
