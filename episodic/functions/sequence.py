"""Positions and sliding frames along an ordered sequence, without hot keys.

A window partitioned by series alone puts a whole series into one task; when
one series holds a large share of all rows, that task dominates the job.  Here
exact repeated rows are first collapsed into one row with a count, and the
distinct rows are range-partitioned on (key, order), which splits a long series
into balanced contiguous slices.  Each slice numbers its own rows, a small
table of slice sizes gives every slice its starting offset, and positions
follow; copies are then expanded back, large groups of copies in chunks.
Sliding frames then run as windows over blocks of consecutive positions
(bounded in size), each block also receiving the few rows before its start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episodic.session import checkpoint_root


def _slices(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Copies of one row expanded by a single task, at most; larger groups of exact
# repeats are split into chunks of this many positions and spread over tasks.
CHUNK_ROWS = 1 << 20


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   name: str = "position", slices: int | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``name``: 1-based position of each row within its key, in ``order``.

    Exact repeated rows take consecutive positions.  They are first collapsed
    into one row with a multiplicity (a map-side aggregation), so a large group
    of copies neither lands in one range slice nor is expanded by one task.
    """
    n = slices or _slices(df.sparkSession)
    columns = df.columns
    collapsed = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_m"))
    key_order = [F.col(k).asc_nulls_last() for k in keys]
    sliced = collapsed.repartitionByRange(n, *key_order, *order).withColumn("_slice", F.spark_partition_id())
    running = (Window.partitionBy(*keys, "_slice").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Range bounds are sampled per exchange, so two branches reading the same
    # range shuffle could disagree on slices.  Materialising the numbered rows
    # once (a reliable checkpoint in the shared checkpoint folder) makes the
    # slice sizes and the rows agree, and also cuts the lineage.
    checkpoint_root(df.sparkSession)
    numbered = sliced.withColumn("_end", F.sum("_m").over(running)).checkpoint(eager=True)
    sizes = numbered.groupBy(*keys, "_slice").agg(F.max("_end").alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_slice", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    starts = (numbered.join(offsets, [*keys, "_slice"])
              .withColumn("_start", F.col("_offset") + F.col("_end") - F.col("_m") + 1)
              .drop("_slice", "_end", "_offset"))
    few = starts.where(F.col("_m") <= F.lit(chunk_rows)).withColumn(
        "_i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_m") - 1)))
    many = (starts.where(F.col("_m") > F.lit(chunk_rows))
            .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                       F.floor((F.col("_m") - 1) / F.lit(chunk_rows)))))
            .repartition(n, "_start", "_chunk")
            .withColumn("_i", F.explode(F.sequence(
                F.col("_chunk") * F.lit(chunk_rows),
                F.least(F.col("_m"), (F.col("_chunk") + 1) * F.lit(chunk_rows)) - 1)))
            .drop("_chunk"))
    return (few.unionByName(many)
            .withColumn(name, (F.col("_start") + F.col("_i")).cast("long"))
            .select(*columns, name))


# Rows per block when a frame is evaluated along positions; bounds the size of
# any one window partition, however long a series is.
BLOCK_ROWS = 1 << 20


def _blocked(positioned: DataFrame, position: str, halo: int, block_rows: int) -> DataFrame:
    """Rows tagged with their position block, plus copies of each block's last
    ``halo`` rows sent to the following block(s) so frames can look back across
    the edge.  One pass: every row explodes into itself and, only near a block
    end, its halo copies."""
    block = F.floor((F.col(position) - 1) / F.lit(block_rows)).cast("long")
    targets = [F.struct(block.alias("b"), F.lit(False).alias("h"))]
    # A row is carried to each later block whose start lies at most ``halo``
    # positions after it (one block ahead unless blocks are shorter than halo).
    for ahead in range(1, -(-halo // block_rows) + 1 if halo > 0 else 1):
        later = block + ahead
        targets.append(F.when(F.col(position) >= later * F.lit(block_rows) + 1 - F.lit(halo),
                              F.struct(later.alias("b"), F.lit(True).alias("h"))))
    return (positioned.withColumn("_t", F.explode(F.array(*targets))).where(F.col("_t").isNotNull())
            .withColumn("_block", F.col("_t.b")).withColumn("_halo", F.col("_t.h")).drop("_t"))


def trailing_mean(positioned: DataFrame, keys: Sequence[str], value: str, size: int, name: str,
                  position: str = "position", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Mean of ``value`` over each row and the ``size - 1`` rows before it.

    NULL values are skipped, all-NULL frames give NULL and a NaN gives NaN, as
    ``avg`` does.  Windows run per (key, position block); each block also
    receives the last ``size - 1`` rows of the block before it.
    """
    blocked = _blocked(positioned, position, size - 1, block_rows)
    frame = Window.partitionBy(*keys, "_block").orderBy(position).rowsBetween(-(size - 1), 0)
    return (blocked.withColumn(name, F.avg(value).over(frame))
            .where(~F.col("_halo")).drop("_block", "_halo"))


def previous_value(positioned: DataFrame, keys: Sequence[str], value: str, name: str,
                   position: str = "position", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``name``: ``value`` of the row just before, NULL for the first row."""
    blocked = _blocked(positioned, position, 1, block_rows)
    ordered = Window.partitionBy(*keys, "_block").orderBy(position)
    return (blocked.withColumn(name, F.lag(value).over(ordered))
            .where(~F.col("_halo")).drop("_block", "_halo"))


def running_sum(positioned: DataFrame, keys: Sequence[str], value: str, name: str,
                position: str = "position", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``name``: sum of ``value`` over each row and all rows before it.

    Each block of positions is summed on its own and starts from the total of the
    blocks before it, so no task holds a whole sequence.
    """
    block = F.floor((F.col(position) - 1) / F.lit(block_rows)).cast("long")
    blocked = positioned.withColumn("_block", block)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocked.groupBy(*keys, "_block").agg(F.sum(value).alias("_total"))
               .select(*keys, "_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(*keys, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (blocked.withColumn("_inside", F.sum(value).over(inside)).join(offsets, [*keys, "_block"])
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_block", "_before", "_inside"))
