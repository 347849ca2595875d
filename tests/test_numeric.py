"""Exact rounding of quotients against Python's exact fractions.

The inputs are made up for the test: random three-digit decimals plus odd
rows (zeros, negatives, exact halves, NULLs and values too large for the
64-bit path, which must take the decimal path and agree with it).
"""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtvalue.functions import numeric


def _round_half_away(value: Fraction, places: int) -> Fraction:
    scaled = value * 10**places
    magnitude = (2 * abs(scaled.numerator) + scaled.denominator) // (2 * scaled.denominator)
    signed = -magnitude if scaled < 0 else magnitude
    return Fraction(signed, 10**places)


def _pairs():
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        n = Decimal(rng.randint(-10**9, 10**9)) / 1000
        d = Decimal(rng.randint(-10**6, 10**6)) / 1000
        rows.append((n, d))
    rows += [
        (Decimal("1.000"), Decimal("8.000")),  # 0.125: a half at two places
        (Decimal("-1.000"), Decimal("8.000")),
        (Decimal("5.000"), Decimal("2.000")),  # 2.5: a half at zero places
        (Decimal("-5.000"), Decimal("2.000")),
        (Decimal("0.000"), Decimal("3.000")),
        (Decimal("3.000"), Decimal("0.000")),
        (None, Decimal("3.000")),
        (Decimal("3.000"), None),
        (Decimal("999999999999999.999"), Decimal("0.007")),  # beyond the 64-bit bound
        (Decimal("-123456789012345.678"), Decimal("98765.432")),
        (Decimal("0.001"), Decimal("999999999999.999")),
    ]
    return rows


@pytest.mark.parametrize("places", [0, 2, 3, 5])
def test_ratio_matches_exact_fraction(spark, places):
    schema = T.StructType(
        [T.StructField("n", T.DecimalType(18, 3)), T.StructField("d", T.DecimalType(18, 3))]
    )
    rows = _pairs()
    df = spark.createDataFrame(rows, schema).withColumn("i", F.monotonically_increasing_id())
    got = df.select(
        "n", "d", numeric.ratio("n", "d", places).alias("q"), F.col("i")
    ).orderBy("i").collect()
    assert len(got) == len(rows)
    for row in got:
        if row.n is None or row.d is None or row.d == 0:
            assert row.q is None
            continue
        expected = _round_half_away(Fraction(row.n) / Fraction(row.d), places)
        if places == 0:
            assert row.q == int(expected), (row.n, row.d)
        else:
            assert row.q == float(expected), (row.n, row.d, row.q, float(expected))


def test_mean_matches_exact_fraction(spark):
    values = [Decimal("1.001"), Decimal("2.002"), Decimal("2.500"), None, Decimal("-0.004")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(9,3)")
    got = df.select(numeric.mean("v", 3).alias("m")).first().m
    present = [Fraction(v) for v in values if v is not None]
    assert got == float(_round_half_away(sum(present) / len(present), 3))


def test_aggregate_keeps_order_and_rounds_means_exactly(spark):
    # Made-up rows: a group of halves, a group whose values are all NULL and
    # a NULL key.
    rows = [
        ("a", Decimal("1.005"), 1),
        ("a", Decimal("1.000"), 2),
        ("a", None, 3),
        ("b", None, 4),
        (None, Decimal("-2.125"), 5),
    ]
    df = spark.createDataFrame(rows, "k string, v decimal(9,3), w int")
    out = numeric.aggregate(
        df.groupBy("k"),
        F.count(F.lit(1)).alias("n"),
        numeric.Mean("v", 2, "avg_v"),
        F.max("w").alias("max_w"),
        numeric.Mean("w", 0, "avg_w"),
    )
    assert out.columns == ["k", "n", "avg_v", "max_w", "avg_w"]
    got = {r.k: r for r in out.collect()}
    assert len(got) == 3
    assert got["a"].n == 3 and got["a"].max_w == 3 and got["a"].avg_w == 2
    assert got["a"].avg_v == float(_round_half_away(Fraction("2.005") / 2, 2))
    assert got["b"].avg_v is None and got["b"].avg_w == 4
    assert got[None].avg_v == float(_round_half_away(Fraction("-2.125"), 2))
