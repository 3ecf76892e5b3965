"""Stage tables and exports stored as Parquet.

A stage is complete when its folder holds the ``_SUCCESS`` marker that Spark's
committer writes last.  A rerun reuses complete stages and rebuilds anything
else (missing, or left partial by an interrupted write), so a stopped run can
simply be started again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"


def filesystem_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, location: str) -> bool:
    path, fs = filesystem_path(spark, location)
    return bool(fs.exists(path))


def is_complete(spark: SparkSession, location: str) -> bool:
    """True when ``location`` holds a completely written table."""
    return path_exists(spark, f"{location.rstrip('/')}/{SUCCESS_MARKER}")


def write_complete(df: DataFrame, location: str) -> None:
    """Write ``df`` as Parquet at ``location``, replacing what is there.

    Spark's committer writes the completion marker only after every file is
    in place, so a write that is interrupted leaves an incomplete copy.
    """
    (df.write.mode("overwrite")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
     .parquet(location))


def materialize(df_or_builder: DataFrame | Callable[[], DataFrame], location: str,
                refresh: bool = False) -> DataFrame:
    """Store a stage result at ``location`` unless a complete copy is there.

    Returns the stored rows.  A complete copy is reused unchanged (nothing is
    recomputed, even if the inputs changed); ``refresh=True`` rebuilds it.
    A builder callable is only invoked when the stage must be (re)built.
    """
    if isinstance(df_or_builder, DataFrame):
        def builder() -> DataFrame:
            return df_or_builder
    else:
        builder = df_or_builder
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("materialize needs an active Spark session")
    if refresh or not is_complete(spark, location):
        log.info("building stage at %s", location)
        write_complete(builder(), location)
    else:
        log.info("reusing complete stage at %s", location)
    return spark.read.parquet(location)


class StageStore:
    """Named stages under one root folder, each stored once."""

    def __init__(self, spark: SparkSession, root: str, refresh: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.refresh = refresh

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stage(self, name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        return materialize(builder, self.location(name), refresh=self.refresh)

    def row_count(self, name: str) -> int:
        return self.spark.read.parquet(self.location(name)).count()


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (parents created, earlier export replaced).

    Returns the rows read back from the export.
    """
    write_complete(df, path)
    return df.sparkSession.read.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported Parquet table back."""
    return spark.read.parquet(path)


def export_all(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Export each table as ``<out_dir>/<name>.parquet``; report name, path and rows read back."""
    out_dir = out_dir.rstrip("/")
    written = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        path = f"{out_dir}/{name}.parquet"
        written.append((name, path, export_parquet(df, path).count()))
    return spark.createDataFrame(written, "table_name string, path string, row_count long")
