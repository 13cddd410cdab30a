"""Exact means and percentages against Python's decimal arithmetic on random inputs."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.numeric import mean_half_even, mean_half_up, pct_half_even

values = st.lists(
    st.lists(st.integers(min_value=-50, max_value=500).map(lambda v: v / 10), min_size=1, max_size=9),
    min_size=1,
    max_size=25,
)


def _expected_mean(xs, places, mode):
    mean = sum(Decimal(str(x)) for x in xs) / Decimal(len(xs))
    return float(mean.quantize(Decimal(1).scaleb(-places), rounding=mode))


@settings(max_examples=15, deadline=None)
@given(values)
def test_group_means_round_like_decimal(spark, groups):
    rows = [(g, x) for g, xs in enumerate(groups) for x in xs]
    df = spark.createDataFrame(rows, "g int, x double").repartition(3)
    got = {
        r.g: (r.even1, r.even2, r.up2)
        for r in df.groupBy("g").agg(
            mean_half_even("x", 1).alias("even1"), mean_half_even("x", 2).alias("even2"), mean_half_up("x", 2).alias("up2")
        ).collect()
    }
    for g, xs in enumerate(groups):
        assert got[g] == (
            _expected_mean(xs, 1, ROUND_HALF_EVEN),
            _expected_mean(xs, 2, ROUND_HALF_EVEN),
            _expected_mean(xs, 2, ROUND_HALF_UP),
        )


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(-10**6, 10**6)), min_size=1, max_size=30))
def test_percentages_round_half_even(spark, pairs):
    df = spark.createDataFrame([(i, Decimal(a) / 100, Decimal(b) / 100) for i, (a, b) in enumerate(pairs)],
                               "i int, a decimal(18,2), b decimal(18,2)")
    got = {r.i: r.p for r in df.select("i", pct_half_even(F.col("a"), F.col("b")).alias("p")).collect()}
    for i, (a, b) in enumerate(pairs):
        expected = None if b == 0 else float((Decimal(a) * 100 / Decimal(b)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        assert got[i] == expected
