"""Ratios round half away from zero on their exact value."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.formatting import percent
from ledgerlens.functions.numeric import round_double, round_ratio, units, whole


def test_ties_round_away_from_zero(spark):
    row = spark.range(1).select(
        round_double(F.lit(-0.17624999999999996), 4).alias("a"), round_double(F.lit(0.6749999999999999), 2).alias("b"),
        percent(F.lit(23) / F.lit(160)).alias("c")).first()
    assert tuple(row) == (-0.1763, 0.68, "14.38%")


def test_ratio_is_rounded_once(spark):
    cases = [("0.1549999997", 0.15), ("0.155", 0.16), ("-0.155", -0.16), ("0", 0.0)]
    for text, want in cases:
        value = F.lit(Decimal(text).scaleb(10)).cast("decimal(20,0)")
        got = spark.range(1).select(round_ratio(value, F.lit(10 ** 10).cast("decimal(20,0)"), 2)).first()[0]
        assert float(got) == want
    empty = spark.range(1).select(round_ratio(units(F.lit(Decimal("1.5"))), whole(F.lit(0)), 2)).first()[0]
    assert empty is None
