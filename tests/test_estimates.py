"""Test that sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from sagwatch.operators import sketches
from sagwatch.queries import cleaning, summaries
from sagwatch.queries.common_sql import TYPED_READING_LINES
from tests.tables import collect_sorted_rows, run_duckdb_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, statement):
    return [
        tuple(row.values()) for row in run_duckdb_sql(data_dir, statement).to_pylist()
    ]


def test_rate_quantiles_are_within_rank_error_bounds(spark, data_dir):
    monthly_rates_sql = """SELECT CAST(date_trunc('month', obs_date) AS DATE), list(settlement_rate ORDER BY settlement_rate)
                FROM settlement_observations WHERE settlement_rate IS NOT NULL GROUP BY 1 ORDER BY 1"""
    approx_rows = collect_sorted_rows(summaries.approx_rate_quantiles(spark, data_dir))
    for (month, rates), (obs_month, count, *estimates) in zip(
        query_exact_rows(data_dir, monthly_rates_sql), approx_rows, strict=True
    ):
        assert (obs_month, count) == (month, len(rates))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(rates, estimate) + 1, bisect_right(rates, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_feed_cardinality_is_within_error_bounds(spark, data_dir):
    daily_counts_sql = f"""
        WITH lines AS (
            SELECT CAST(received_at AS DATE) AS received_on, point_name, (point_name, obs_date) AS reading
            FROM ({TYPED_READING_LINES}) WHERE point_name IS NOT NULL AND obs_date IS NOT NULL)
        SELECT received_on, count(*), count(DISTINCT point_name), count(DISTINCT reading),
               (SELECT count(DISTINCT reading) FROM lines WHERE received_on <= today.received_on)
        FROM lines today GROUP BY received_on ORDER BY received_on"""
    approx_rows = collect_sorted_rows(cleaning.approx_feed_cardinality(spark, data_dir))
    for exact_row, approx_row in zip(
        query_exact_rows(data_dir, daily_counts_sql), approx_rows, strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_frequent_point_counts_are_within_error_bounds(spark, data_dir):
    point_counts_sql = f"SELECT point_name, count(*) FROM ({TYPED_READING_LINES}) WHERE point_name IS NOT NULL GROUP BY 1"
    exact_counts = dict(query_exact_rows(data_dir, point_counts_sql))
    total = sum(exact_counts.values())
    approx_rows = collect_sorted_rows(cleaning.approx_busiest_points(spark, data_dir))
    assert {name for name, *_ in approx_rows} >= {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    }
    for name, estimate, named_line_count in approx_rows:
        assert named_line_count == total
        assert exact_counts[name] >= 0.001 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total


def test_finds_frequent_points_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 500 = 0 THEN 'just enough' WHEN id % 500 < 167 THEN 'logger' ELSE string(id) END"
    frequent_points_df = sketches.find_frequent_points(
        spark.range(1_000_000).selectExpr(f"{name_expr} AS point_name")
    )
    estimates = dict(
        collect_sorted_rows(frequent_points_df, "point_name", "approx_lines")
    )
    assert estimates == pytest.approx(
        {"just enough": 2_000, "logger": 332_000}, abs=1_000
    )
