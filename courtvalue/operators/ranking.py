"""Ranks and exact medians within a group, without funnelling a group into one task.

``rank()`` over ``Window.partitionBy(season)`` sorts a whole season in one
task. Here the rank of a value is ``1 + (rows with a strictly better value
in the group)``, computed in three distributed steps:

1. count rows per (group, value) with a grouped aggregation (pre-reduced on
   the map side, so a value shared by many rows costs one row);
2. split each group's distinct values into value buckets; a running count
   over distinct values runs per (group, bucket), and a running count over
   bucket totals (few per group) per group;
3. join the position of each distinct value back where it is needed.

The ranks equal SQL ``RANK()`` (ties share the lowest rank); the same
positions give exact medians without collecting a group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_positions(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    bucket: Column,
    descending: bool = True,
) -> DataFrame:
    """Distinct (group, value) rows with ``_n`` (rows holding the value),
    ``_rank`` (1 + rows with a strictly better value) and ``_total`` (rows
    with a non-NULL value in the group).

    ``bucket`` is a monotone, coarse function of ``value`` (for example the
    salary in units of 250,000); it bounds how many distinct values a single
    window task orders.
    """
    group = list(group)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_b", bucket)
    )
    better = F.desc if descending else F.asc
    within = Window.partitionBy(*group, "_b").orderBy(better(value)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_value = counts.withColumn("_ahead_in_bucket", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    across = Window.partitionBy(*group).orderBy(better("_b")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = (
        counts.groupBy(*group, "_b")
        .agg(F.sum("_n").alias("_bn"))
        .withColumn("_ahead_buckets", F.coalesce(F.sum("_bn").over(across), F.lit(0)))
        .withColumn("_total", F.sum("_bn").over(Window.partitionBy(*group)))
    )
    return per_value.join(buckets, [*group, "_b"]).select(
        *group,
        value,
        "_n",
        (F.col("_ahead_buckets") + F.col("_ahead_in_bucket") + 1).alias("_rank"),
        "_total",
    )


def rank_in_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    bucket: Column,
    descending: bool = True,
    rank_col: str = "rank",
    count_col: str | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1 + rows of the same group with a strictly better
    value. Rows with a NULL value get a NULL rank. With ``count_col`` the
    number of ranked rows in the group is added too."""
    positions = value_positions(df, group, value, bucket, descending)
    extra = [F.col("_total").alias(count_col)] if count_col else []
    ranks = positions.select(*group, value, F.col("_rank").cast(T.IntegerType()).alias(rank_col), *extra)
    return df.join(ranks, [*group, value], "left")


def exact_median(df: DataFrame, group: Sequence[str], value: str, bucket: Column) -> DataFrame:
    """Per group: ``median`` (the middle value, or the two middle values
    summed and halved exactly as a decimal) and ``count`` of non-NULL values.

    Returns (group..., count, median_low, median_high, median) where
    ``median`` is a decimal; callers round it as they need.
    """
    group = list(group)
    pos = value_positions(df, group, value, bucket, descending=False)
    low_pos = F.floor((F.col("_total") + 1) / 2)
    high_pos = F.floor(F.col("_total") / 2) + 1
    last = F.col("_rank") + F.col("_n") - 1

    def holds(position):
        return (F.col("_rank") <= position) & (last >= position)

    picked = pos.where(holds(low_pos) | holds(high_pos)).groupBy(*group).agg(
        F.max("_total").alias("count"),
        F.max(F.when(holds(low_pos), F.col(value))).alias("median_low"),
        F.max(F.when(holds(high_pos), F.col(value))).alias("median_high"),
    )
    exact = (
        F.col("median_low").cast(T.DecimalType(38, 3)) + F.col("median_high").cast(T.DecimalType(38, 3))
    ) / F.lit(2)
    return picked.withColumn("median", exact.cast(T.DecimalType(38, 4)))
