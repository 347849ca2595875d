"""Joining each row to the newest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of a time span whose rows of one key are handled together.
SPAN = "30 days"


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str, span: str = SPAN) -> DataFrame:
    """Add ``found``: of the right rows with the same keys, the one with the latest time not after the left row's.

    ``found`` is a struct of the right columns, or NULL. Equal times on the right resolve to the greatest row. Keys
    are split by time, so a key with very many rows is handled by many tasks: within a span rows are matched in
    order, and each span takes over the last right row of the spans before it.
    """
    own, found = F.struct(*left.columns), F.struct(*right.columns)

    def timed(rows: DataFrame, time: str, left_row, right_row) -> DataFrame:
        return rows.select(*keys, F.window(time, span).start.alias("_span"), F.col(time).alias("_time"), left_row.alias("_left"), right_row.alias("_right"))

    known = right.dropna(subset=[*keys, right_time])
    kinds = {"left": left.schema.simpleString(), "right": right.schema.simpleString()}
    both = timed(left.where(F.col(left_time).isNotNull()), left_time, own, F.lit(None).cast(kinds["right"])).union(
        timed(known, right_time, F.lit(None).cast(kinds["left"]), found)
    )
    order = Window.partitionBy(*keys, "_span").orderBy("_time", F.col("_left").isNotNull(), "_right")
    matched = both.withColumn("_found", F.last("_right", ignorenulls=True).over(order)).where(F.col("_left").isNotNull())

    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    ends = both.groupBy(*keys, "_span").agg(F.max(F.when(F.col("_right").isNotNull(), F.struct("_time", "_right"))).alias("_end"))
    ends = ends.withColumn("_earlier", F.last("_end._right", ignorenulls=True).over(before)).drop("_end")
    joined = matched.join(ends.where(F.col("_earlier").isNotNull()), [*keys, "_span"], "left")
    timeless = left.where(F.col(left_time).isNull()).withColumn("found", F.lit(None).cast(kinds["right"]))
    return joined.select("_left.*", F.coalesce("_found", "_earlier").alias("found")).union(timeless)
