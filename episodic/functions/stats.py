"""Statistics and grouping helpers with NULL-safe, error-free semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEY = ("series_id",)


def watch_order() -> list[Column]:
    """Watch order: season, then episode, NULLs last, then episode id."""
    return [
        F.col("season").asc_nulls_last(),
        F.col("episode").asc_nulls_last(),
        F.col("episode_id").asc_nulls_last(),
    ]


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both inputs are non-NULL.

    NULL with fewer than two pairs, whatever they hold; else NaN if a used value
    is NaN; else NULL (never a division error) when either side is constant.  Constancy is decided exactly
    (smallest equals largest value), because the streaming moment sums can
    leave rounding residue on a constant column.  Rounding noise is clamped to
    [-1, 1].
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    nan_seen = F.max(F.isnan(x) | F.isnan(y))
    constant = (F.min(x) == F.max(x)) | (F.min(y) == F.max(y))
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    # greatest and least skip NULL, so only an existing r is clamped.
    clamped = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return (F.when(F.count(x) < 2, F.lit(None).cast("double"))
            .when(nan_seen, F.lit(float("nan")))
            .when(constant, F.lit(None).cast("double")).otherwise(clamped))


def exact_stddev(c: Column | str) -> Column:
    """Sample standard deviation: NULL below two values, else NaN if any is NaN,
    exactly 0 when all values are equal, else ``stddev_samp``."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(F.count(c) < 2, F.lit(None).cast("double"))
            .when(F.max(F.isnan(c)), F.lit(float("nan")))
            .when(F.min(c) == F.max(c), F.lit(0.0))
            .otherwise(F.stddev_samp(c)))


def rows() -> Column:
    """COUNT(*) as a bigint."""
    return F.count(F.lit(1))


def join_on_group(rows_df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join per-group figures back onto rows; NULL keys match NULL keys.

    ``groups`` holds one row per key combination.  A NULL season is a group of
    its own, so the join uses null-safe equality.  Adaptive execution turns this
    into a broadcast when the group table is small at run time, or splits a hot
    key's partitions when it is not.
    """
    tagged = groups.select([F.col(k).alias(f"_g_{k}") for k in keys]
                           + [F.col(c) for c in groups.columns if c not in keys])
    cond = [rows_df[k].eqNullSafe(tagged[f"_g_{k}"]) for k in keys]
    return rows_df.join(tagged, cond, how).drop(*[f"_g_{k}" for k in keys])


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each key group in ``order``.

    ``row_number() <= n`` lets Spark apply a map-side group limit before the
    shuffle, so a hot group sends at most ``n`` rows per input task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


# Ratings are summed as decimals with this type, which is exact and therefore
# independent of summation order: equal means compare equal however the rows
# were partitioned, and partial sums can be combined across levels.  It holds 17
# decimals, as many as a double between 1 and 10 can need, and sums below 1e21.
EXACT_SUM_TYPE = "decimal(38,17)"


def exact_sum(c: Column | str) -> Column:
    """Exact sum of the non-NULL, non-NaN values (NULL if none), as a decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(F.when(~F.isnan(c), c).try_cast(EXACT_SUM_TYPE))


def has_nan(c: Column | str) -> Column:
    """True if any value is NaN, NULL if all values are NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.max(F.isnan(c))


def mean_from_sums(total: Column, count: Column, nan_seen: Column) -> Column:
    """Mean from an exact sum and a count; NaN if a NaN was seen, NULL if nothing was summed."""
    return F.when(nan_seen, F.lit(float("nan"))).otherwise(F.try_divide(total.cast("double"), count.cast("double")))


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values: NULL if none, NaN if any is NaN, else sum / count.

    The sum is exact, so the result is the correctly rounded quotient whatever
    the row order.  Where a value is too large for the exact sum's type, such as
    infinity, it is the plain mean.
    """
    c = F.col(c) if isinstance(c, str) else c
    exact = mean_from_sums(exact_sum(c), F.count(F.when(~F.isnan(c), c)), has_nan(c))
    return F.when(F.max(F.abs(c)) >= 1e20, F.avg(c)).otherwise(exact)


# The same mean in DuckDB SQL, over a column named by {c}.
EXACT_MEAN_SQL = ("CASE WHEN bool_or(isnan({c})) THEN CAST('NaN' AS DOUBLE) "
                  "ELSE CAST(SUM(CAST(CAST(CASE WHEN NOT isnan({c}) THEN {c} END AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) "
                  "/ COUNT({c}) END")

# The same deviation in DuckDB SQL.
EXACT_STDDEV_SQL = ("CASE WHEN COUNT({c}) < 2 THEN NULL WHEN bool_or(isnan({c})) THEN CAST('NaN' AS DOUBLE) "
                    "WHEN MIN({c}) = MAX({c}) THEN 0.0 ELSE STDDEV_SAMP({c}) END")

# Pearson r in DuckDB SQL over pairs of non-NULL {x} and {y}, as safe_corr defines it.
SAFE_CORR_SQL = (
    "CASE WHEN COUNT(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) < 2 THEN NULL WHEN bool_or(isnan({x}) OR isnan({y})) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) "
    "THEN CAST('NaN' AS DOUBLE) "
    "WHEN MIN({x}) FILTER (WHERE {y} IS NOT NULL) = MAX({x}) FILTER (WHERE {y} IS NOT NULL) "
    "OR MIN({y}) FILTER (WHERE {x} IS NOT NULL) = MAX({y}) FILTER (WHERE {x} IS NOT NULL) THEN NULL "
    "ELSE greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")
