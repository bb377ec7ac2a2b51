"""Summaries, rankings and risk ratings of the stored readings."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sagwatch.functions.rules import WATCH_RATE_MM, RiskRule
from sagwatch.operators import analysis, charts, sketches, summary
from sagwatch.operators.statements import run_statement
from sagwatch.queries.common import read_statistics, read_stored_tables
from sagwatch.sources.inputs import read_readings

FAST_READINGS_STATEMENT = """
    SELECT point_name, obs_date, chainage, settlement_rate, cumulative_settlement
    FROM settlement_observations JOIN survey_points USING (point_name)
    WHERE obs_date >= :first_day AND obs_date <= :last_day AND settlement_rate >= :min_rate
"""


def settlement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, maximum and minimum of each point's readings, ranked by descending maximum."""
    return summary.build_ranked_summary(read_statistics(spark, data_dir))


def risk_levels(
    spark: SparkSession, data_dir: str, medium_mm: float = 45, high_mm: float = 50
) -> DataFrame:
    """Classify each point as low, medium or high risk by maximum settlement, and include its mean and latest value."""
    return summary.risk_levels(
        read_statistics(spark, data_dir), RiskRule(medium_mm, high_mm)
    )


def top_settlement_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten observed points with the largest settlement."""
    return summary.get_top_points(read_statistics(spark, data_dir))


def settlement_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all points by ascending maximum settlement and add bar chart labels."""
    return charts.ranking(read_statistics(spark, data_dir))


def network_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise point maxima in one row: mean, range, shares at 35-42 mm and above 45 mm, and top and bottom three."""
    return summary.compute_network_statistics(read_statistics(spark, data_dir))


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten points by settlement, plus the top point's trend and its neighbours within 500 m."""
    return analysis.analysis_report(
        read_statistics(spark, data_dir), read_readings(spark, data_dir)
    )


def monthly_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points at each risk level as of each month end."""
    return summary.compute_monthly_risk_counts(*read_stored_tables(spark, data_dir))


def rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rates and alerts by point type and month, with subtotals and a grand total."""
    return summary.compute_rate_rollup(*read_stored_tables(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each month's rates, for tuning the watch threshold."""
    return sketches.estimate_rate_quantiles(read_readings(spark, data_dir))


def parameterised_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 2024 readings with a rate at or above the watch threshold, using SQL with named parameters."""
    parameters = {
        "first_day": dt.date(2024, 1, 1),
        "last_day": dt.date(2024, 12, 31),
        "min_rate": WATCH_RATE_MM,
    }
    return run_statement(
        *read_stored_tables(spark, data_dir), FAST_READINGS_STATEMENT, parameters
    )
