"""Streaming jobs, each run until it has processed all available data in its input table."""

from pyspark.sql import DataFrame, SparkSession

from sagwatch.queries.common import create_seeded_warehouse
from sagwatch.sources.inputs import read_points, table_path
from sagwatch.sources.scratch import new_scratch_path
from sagwatch.streaming import gauges, readings


def stream_ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and upsert incoming feed records, and return the stored readings."""
    feed_path = table_path(data_dir, "observation_feed")
    return readings.ReadingIngest(
        create_seeded_warehouse(spark, data_dir), feed_path
    ).follow(feed_path)


def stream_point_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the summary and risk level for each point name as records and corrections arrive."""
    job = readings.PointRisk(spark, new_scratch_path(spark, "point-risk"))
    return job.follow(table_path(data_dir, "observation_feed"))


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid observation feed records per hour of arrival."""
    job = readings.FeedQuality(
        spark, new_scratch_path(spark, "feed-quality"), read_points(spark, data_dir)
    )
    return job.follow(table_path(data_dir, "observation_feed"))


def stream_sensor_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate gauge messages and archive or quarantine each one."""
    job = gauges.MessageArchive(
        spark, new_scratch_path(spark, "gauge-archive"), read_points(spark, data_dir)
    )
    return job.follow(table_path(data_dir, "sensor_readings"))


def stream_sensor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gauge messages into one reading per point and day."""
    job = gauges.DailyReadingsAggregate(spark, new_scratch_path(spark, "gauge-days"))
    return job.follow(table_path(data_dir, "sensor_readings"))


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first gauge message per point to reach each of the 45 mm and 50 mm thresholds."""
    job = gauges.ThresholdAlertsAggregate(
        spark, new_scratch_path(spark, "gauge-alerts"), read_points(spark, data_dir)
    )
    return job.follow(table_path(data_dir, "sensor_readings"))


def stream_sliding_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gauge's settlement increase over sliding 30-day windows, flagging 5 mm or more."""
    job = gauges.SlidingRiseAggregate(spark, new_scratch_path(spark, "gauge-rise"))
    return job.follow(table_path(data_dir, "sensor_readings"))


def stream_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each gauge's messages, so that outages appear as gaps between sessions."""
    job = gauges.ReportingSessionsAggregate(
        spark, new_scratch_path(spark, "gauge-sessions")
    )
    return job.follow(table_path(data_dir, "sensor_readings"))
