"""Cleaning and data quality queries for the input feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sagwatch.operators import (
    changes,
    cleaning,
    corrections,
    profiles,
    reports,
    screening,
    sketches,
    uploads,
)
from sagwatch.operators.cleaning import POINT_FEED, READING_FEED, Feed
from sagwatch.plans import quality
from sagwatch.queries.common import read_delivery, create_seeded_warehouse
from sagwatch.schemas import POINT_COLUMNS, READING_COLUMNS, READING_KEY
from sagwatch.sources.inputs import read_points, read_table
from sagwatch.sources.scratch import new_scratch_path
from sagwatch.sources.warehouse import Warehouse


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate the point feed, keeping the last valid line per point name."""
    return _read_cleaned_feed(spark, data_dir, POINT_FEED).select(
        *POINT_COLUMNS, "line_id"
    )


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate the reading feed, keeping the last valid line per point and day."""
    return _read_cleaned_feed(spark, data_dir, READING_FEED).select(
        *READING_COLUMNS, "line_id"
    )


def discarded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading line that cleaning discards, with the reason and any line that superseded it."""
    return cleaning.get_discarded_lines(
        read_table(spark, data_dir, READING_FEED.name), READING_FEED
    )


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's versions and validity intervals (SCD Type 2), which an upsert would not retain."""
    return corrections.correction_history(
        read_table(spark, data_dir, READING_FEED.name)
    )


def csv_upload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable uploads as strings, mapped to columns by each file's header."""
    return uploads.scan_uploads(read_table(spark, data_dir, "csv_uploads"))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing required columns and the extra columns of each upload."""
    return uploads.check_headers(read_table(spark, data_dir, "csv_uploads"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON quality report for each cleaned feed, and read back its key metrics."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "quality"))
    deliveries = (
        read_delivery(spark, data_dir, feed.name) for feed in (POINT_FEED, READING_FEED)
    )
    quality.write_delivery_reports(warehouse, *deliveries)
    return reports.flatten_reports(warehouse.reports()).drop("run")


def quality_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a quality report for each delivery day, and read the history back to show drift."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "quality"))
    quality.write_daily_reports(
        warehouse, read_delivery(spark, data_dir, READING_FEED.name)
    )
    return reports.compute_quality_drift(warehouse.reports()).drop("dataset", "run")


def stored_table_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON quality report for each warehouse table, and read back its key metrics."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    quality.write_stored_table_reports(warehouse)
    return reports.flatten_reports(warehouse.reports()).drop(
        "dropped_rows", "deduped_rows", "run"
    )


def cleaning_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crew's lines by cleaning outcome: blank name, dropped, deduplicated or kept."""
    return _union_feed_metrics(spark, data_dir, profiles.cleaning_counters)


def column_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values in each column of the raw feeds."""
    return _union_feed_metrics(spark, data_dir, profiles.column_profile)


def raw_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and full-row duplicates in the raw feeds."""
    return _union_feed_metrics(spark, data_dir, profiles.duplicate_profile)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines that violate each not-null, length and uniqueness constraint of the warehouse tables."""
    return _union_feed_metrics(spark, data_dir, profiles.constraint_audit)


def file_load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file as a dry run, reporting whether the import would accept it and, if not, why."""
    lines = cleaning.parse_lines(
        read_table(spark, data_dir, READING_FEED.name), READING_FEED
    )
    results = screening.file_verdicts(lines, read_points(spark, data_dir))
    return results.select(
        "file_id",
        "line_count",
        "kept_rows",
        "unknown_point_rows",
        "long_remark_rows",
        "accepted",
    )


def orphan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned readings of unregistered points, flagging those whose point is in the incoming point feed."""
    readings = _read_cleaned_feed(spark, data_dir, READING_FEED).select(
        *READING_KEY, "line_id", "file_id"
    )
    orphans = screening.unregistered(readings, read_points(spark, data_dir))
    return changes.flag_listed_points(
        orphans, _read_cleaned_feed(spark, data_dir, POINT_FEED), "in_point_feed"
    )


def point_register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that the incoming point feed adds, removes, moves or otherwise changes."""
    return changes.register_changes(
        read_points(spark, data_dir), _read_cleaned_feed(spark, data_dir, POINT_FEED)
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct points and readings per delivery day before running a full deduplication."""
    return sketches.estimate_feed_cardinality(
        read_table(spark, data_dir, READING_FEED.name)
    )


def approx_busiest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent point names (heavy hitters) in the reading feed, such as those of faulty loggers."""
    return sketches.find_frequent_points(read_table(spark, data_dir, READING_FEED.name))


def _read_cleaned_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return cleaning.clean_lines(read_table(spark, data_dir, feed.name), feed)


def _union_feed_metrics(
    spark: SparkSession, data_dir: str, measure: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    points, readings = (
        measure(read_table(spark, data_dir, feed.name), feed)
        for feed in (POINT_FEED, READING_FEED)
    )
    return points.unionByName(readings)
