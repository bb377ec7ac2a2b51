"""Check millimetre arithmetic against Python's decimal module."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sagwatch.functions import millimetres as mm
from tests.tables import create_df

SERIES = st.lists(st.decimals(-200, 200, places=3), min_size=1, max_size=12)


@given(st.lists(SERIES, min_size=1, max_size=40))
@example(
    [
        list(map(Decimal, tie.split()))
        for tie in ("20.12 20.13", "-1.005", "0.1 0.2 7.725")
    ]
)
def test_means_match_decimal_arithmetic(all_series):
    df = create_df(
        "series int, value double",
        [(n, float(v)) for n, series in enumerate(all_series) for v in series],
    )
    mean_exprs = (
        mm.round_mm(mean_fn(F.col("value")))
        for mean_fn in (mm.exact_mean, mm.series_mean)
    )
    means_df = df.repartition(4).groupBy("series").agg(*mean_exprs)
    expected = [
        float((sum(series) / len(series)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for series in all_series
    ]
    assert sorted(means_df.collect()) == [
        (n, mean, mean) for n, mean in enumerate(expected)
    ]


def test_large_sum_and_mean_at_rounding_tie_are_independent_of_partitioning(spark):
    value_col = F.expr("if(id % 2 = 0, 3284.499999999D, 3284.510000001D)")
    for num_partitions in (1, 4, 7):
        totals_df = spark.range(0, 1_000_000, 1, num_partitions).agg(
            mm.round_mm(mm.exact_mean(value_col)), mm.exact_sum(value_col)
        )
        assert totals_df.first() == (3284.51, 3_284_505_000.0)


def test_exact_mean_handles_extreme_values():
    df = create_df("value double", [(1e30,), (1.0,)])
    assert df.agg(mm.round_mm(mm.exact_mean(F.col("value")))).first()[0] > 4.9e29


def test_decimal_formatting():
    expected = {
        27.26: ("27.26", "27.3"),
        27.6: ("27.6", "27.6"),
        37.65: ("37.65", "37.7"),
        45.0: ("45.0", "45.0"),
        -0.04: ("-0.04", "0.0"),
        -0.05: ("-0.05", "-0.1"),
        20000000.0: ("20000000.0", "20000000.0"),
        None: (None, None),
    }
    value_col = F.col("value")
    formatted_col = F.struct(
        mm.format_trimmed_decimal(value_col), mm.format_one_decimal(value_col)
    )
    assert (
        dict(
            create_df("value double", [(key,) for key in expected])
            .select(value_col, formatted_col)
            .collect()
        )
        == expected
    )
