"""Newest record per key, for feeds that redeliver and rescrape.

Both helpers are single grouped aggregations over structs, so exact copies
collapse on the map side and a hot key is pre-reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row that is greatest by ``order`` (in sequence).

    Rows equal on ``order`` are broken by the payload values, so the result
    is deterministic; exact copies are the same row.
    """
    payload = [c for c in (payload or df.columns) if c not in keys]
    value = F.struct(*[F.col(c) for c in payload])
    rank = F.struct(*[F.col(c) for c in order], value)
    return df.groupBy(*keys).agg(F.max_by(value, rank).alias("_r")).select(*keys, "_r.*")


def _micros(col: Column) -> Column:
    return F.unix_micros(col)


def latest_with_ambiguity(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """Newest row per key by timestamp ``ts``, flagging ties.

    ``ambiguous`` is 1 when two different rows share the newest timestamp;
    the largest of them (by payload) is returned. Exact copies count once.
    The highest and the lowest payload at the newest timestamp are found in
    one pass; they differ exactly when the newest timestamp is shared by
    distinct rows.
    """
    payload = [c for c in (payload or df.columns) if c not in keys and c != ts]
    value = F.struct(*[F.col(c) for c in payload])
    t = _micros(F.col(ts))
    top = F.max(F.struct(t.alias("t"), value.alias("v")))
    bottom = F.min(F.struct((-t).alias("t"), value.alias("v")))
    return (
        df.groupBy(*keys)
        .agg(top.alias("_hi"), bottom.alias("_lo"))
        .select(
            *keys,
            "_hi.v.*",
            F.timestamp_micros(F.col("_hi.t")).alias(ts),
            F.when(F.col("_hi.v").eqNullSafe(F.col("_lo.v")), 0).otherwise(1).alias("ambiguous"),
        )
    )
