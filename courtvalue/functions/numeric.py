"""Exact rounding of quotients.

Reports round a quotient such as payroll per win share half away from zero
on the exact decimal value. Spark's decimal division keeps only a few
fractional digits (and floating point cannot represent most decimals), so
rounding its result can round twice. Instead the rounded quotient is formed
with exact decimal arithmetic:

    round(n / d, k) = sign(n / d) * floor((2 * |n| * 10^k + |d|) / (2 * |d|)) / 10^k

where the floor of a quotient of non-negative decimals is ``(a - a % b) / b``
(the remainder and the division of an exact multiple are both exact). One
formula serves operands of every size.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Inputs carry at most three fractional digits (the warehouse uses
# decimal(9,3)); sums and products of them keep that scale.
DEFAULT_SCALE = 3
# Operands are read as decimals with this many digits in all: 25 integer
# digits cover any sum of salaries, and the scaled numerator still fits
# Spark's 38-digit decimals.
_OPERAND_PRECISION = 28


def _as_col(value) -> Column:
    """Columns pass through, strings name columns, numbers become literals."""
    if isinstance(value, Column):
        return value
    return F.col(value) if isinstance(value, str) else F.lit(value)


def ratio(num, den, places: int, scale: int = DEFAULT_SCALE) -> Column:
    """``num / den`` rounded half away from zero to ``places`` digits.

    NULL when either side is NULL or ``den`` is zero. Returns a long for
    ``places == 0`` and a double otherwise. Operands are exact numbers
    (integers or decimals) with at most ``scale`` fractional digits.
    """
    operand = f"decimal({_OPERAND_PRECISION},{scale})"
    n, d = _as_col(num).cast(operand), _as_col(den).cast(operand)
    top = F.abs(n) * F.lit(Decimal(2 * 10**places)) + F.abs(d)
    bottom = F.nullif(F.abs(d), F.lit(0)) * F.lit(Decimal(2))
    sign = F.when((n < 0) != (d < 0), F.lit(Decimal(-1))).otherwise(F.lit(Decimal(1)))
    signed = (top - top % bottom) / bottom * sign
    if places == 0:
        return signed.cast("bigint")
    return (signed / F.lit(Decimal(10**places))).cast(f"decimal(38,{places})").cast("double")


def mean(col, places: int, scale: int = DEFAULT_SCALE) -> Column:
    """Aggregate: mean of the non-NULL values, exactly rounded."""
    c = _as_col(col)
    return ratio(F.sum(c), F.count(c), places, scale)


class Mean(NamedTuple):
    """An exactly rounded mean to compute in ``aggregate``."""

    col: object
    places: int
    alias: str
    scale: int = DEFAULT_SCALE


def aggregate(grouped: GroupedData, *outputs: Column | Mean) -> DataFrame:
    """``grouped.agg(*outputs)`` where ``Mean`` outputs are exactly rounded means.

    The aggregation keeps only plain sums and counts; each mean's rounding
    runs afterwards as a projection over the (far fewer) grouped rows. This
    keeps the aggregate's generated code small and evaluates the rounding
    once per group rather than inside the aggregation's result code.
    Output columns keep the order given, after the grouping keys.
    """
    aggs: list[Column] = []
    finals: list[Column | None] = []
    for i, out in enumerate(outputs):
        if isinstance(out, Mean):
            value = _as_col(out.col)
            total, count = f"__mean{i}_sum", f"__mean{i}_count"
            aggs += [F.sum(value).alias(total), F.count(value).alias(count)]
            finals.append(ratio(F.col(total), F.col(count), out.places, out.scale).alias(out.alias))
        else:
            aggs.append(out)
            finals.append(None)
    agged = grouped.agg(*aggs)
    n_keys = len(agged.columns) - len(aggs)
    columns = [agged[c] for c in agged.columns[:n_keys]]
    produced = iter(agged.columns[n_keys:])
    for final in finals:
        name = next(produced)
        if final is None:
            columns.append(agged[name])
        else:
            next(produced)
            columns.append(final)
    return agged.select(*columns)


def round_half_away(col, places: int) -> Column:
    """Round an exact decimal half away from zero, returned as double.

    Spark rounds decimals with HALF_UP, which for decimals is away from zero.
    """
    c = _as_col(col)
    rounded = F.round(c, places)
    return rounded.cast(T.LongType()) if places == 0 else rounded.cast(T.DoubleType())


def guarded_ratio(num, den, places: int, scale: int = DEFAULT_SCALE) -> Column:
    """``ratio`` that is NULL unless both operands are positive."""
    n, d = _as_col(num), _as_col(den)
    return F.when((n > 0) & (d > 0), ratio(n, d, places, scale))
