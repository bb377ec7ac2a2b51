"""Time series queries on each point's readings."""

from pyspark.sql import DataFrame, SparkSession

from sagwatch.operators import followup, gauges, series
from sagwatch.plans.exports import filter_outliers
from sagwatch.queries.common import read_stored_tables
from sagwatch.schemas import READING_KEY
from sagwatch.sources.inputs import read_readings, read_table
from sagwatch.sources.scratch import new_scratch_path


def point_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for the point named in each request."""
    return series.get_point_trends(
        read_table(spark, data_dir, "point_requests"), read_readings(spark, data_dir)
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed point's latest reading and its staleness in days."""
    return series.get_latest_readings(read_readings(spark, data_dir))


def rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading as normal, or as an alert if its rate is at least 5 mm per period."""
    return series.flag_rate_alerts(read_readings(spark, data_dir))


def running_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of the rates, with and without the 0.1 mm floor, and drift from the reported total."""
    return series.compute_running_settlement(read_readings(spark, data_dir))


def observation_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's twelve due dates and the reading matched to each, if any."""
    return series.build_observation_calendar(*read_stored_tables(spark, data_dir))


def survey_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 45 days in each point's readings, including open gaps for overdue points."""
    return series.find_survey_gaps(read_readings(spark, data_dir))


def phase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each point's mean rate during and after construction to find where settlement has not slowed."""
    return series.compute_phase_rates(read_readings(spark, data_dir))


def stability_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each point's stability by its current run of readings with at most 2 mm of movement per period."""
    return followup.classify_stability(read_readings(spark, data_dir))


def followup_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule each point's next reading: 30 days after the last at low risk, 15 at medium and 7 at high."""
    return followup.followup_schedule(*read_stored_tables(spark, data_dir))


def jumps_and_rebounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings where settlement increased by at least 10 mm, or decreased at all, since the previous reading."""
    return series.find_jumps_and_rebounds(read_readings(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's runs of consecutive readings at or above the rate alert threshold."""
    return series.find_alert_episodes(read_readings(spark, data_dir))


def resampled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series to a shared 30-day grid so that points measured on different days can be compared."""
    return series.resample(read_readings(spark, data_dir))


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-period rate outliers separately from the other readings; return the outliers."""
    outputs = filter_outliers(
        read_readings(spark, data_dir), new_scratch_path(spark, "outliers")
    )
    return (
        outputs["outliers"]
        .read()
        .select(*READING_KEY, "period", "settlement_rate", "q1", "q3")
    )


def sensor_survey_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manual reading with the most recent gauge value at the same point."""
    return gauges.survey_agreement(
        read_readings(spark, data_dir), read_table(spark, data_dir, "sensor_readings")
    )
