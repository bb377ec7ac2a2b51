"""Jobs that load incoming data into a copy of the stored tables."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sagwatch.operators import changes, screening
from sagwatch.operators.cleaning import READING_FEED, parse_lines
from sagwatch.plans import gauge_load, imports
from sagwatch.plans.daily import DailyRun, get_file_arrival_dates
from sagwatch.queries.common import (
    read_delivery,
    read_stored_tables,
    create_seeded_warehouse,
)
from sagwatch.schemas import READING_COLUMNS, READING_KEY
from sagwatch.sources.inputs import read_table
from sagwatch.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def import_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load manual CSV uploads, rejecting invalid files in full; return the readings with their source upload ID."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    imports.import_uploads(warehouse, read_delivery(spark, data_dir, "csv_uploads"))
    return warehouse.readings.read().select(*READING_COLUMNS, "upload_id")


def load_gauge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert daily gauge values where the point and date have no manual reading; return the updated readings table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    gauge_load.load_gauge_readings(
        warehouse, read_delivery(spark, data_dir, "sensor_readings")
    )
    return warehouse.readings.read().select(*READING_COLUMNS, "reading_id")


def upsert_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid reading lines and quarantine the rest; return each merged line's outcome and old and new values."""
    feed = read_delivery(spark, data_dir, "observation_feed")
    return imports.import_reading_lines(
        create_seeded_warehouse(spark, data_dir), feed
    ).selectExpr(
        *READING_KEY,
        "line_id",
        "outcome",
        "stored.cumulative_settlement AS old_settlement",
        "cumulative_settlement AS new_settlement",
    )


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2024, 10, 1),
    last_day: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Backfill a date range into a materialised copy of the readings; return a monthly summary of the result."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    warehouse.readings.replace(warehouse.readings.read())
    return imports.backfill(
        warehouse,
        read_delivery(spark, data_dir, "observation_feed"),
        first_day,
        last_day,
    )


def refresh_points_keep_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the points table but keep the readings; return the orphaned series that have no matching point."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    delivery = read_delivery(spark, data_dir, "point_feed")
    try:
        imports.import_points(warehouse, delivery)
    except imports.LoadRefusedError as error:
        log.warning("the old register stays: %s", error)
    return changes.find_orphaned_series(
        warehouse.readings.read(), warehouse.points.read(), delivery.rows
    )


def daily_run_with_retry(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Run the daily job for the feed's last ``runs`` arrival dates in order; return the run log.

    The first run also processes the backlog of earlier files.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    feed = read_delivery(spark, data_dir, "observation_feed")
    latest_dates = (
        get_file_arrival_dates(feed.rows)
        .select("file_day")
        .distinct()
        .orderBy(F.desc("file_day"))
        .take(runs)
    )
    for (run_date,) in reversed(latest_dates):
        DailyRun(warehouse, feed, run_date).run()
    return warehouse.daily_runs.read()


def risk_changes_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points whose risk level would change if the incoming files were loaded (dry run)."""
    points, stored_readings = read_stored_tables(spark, data_dir)
    lines = parse_lines(read_table(spark, data_dir, "observation_feed"), READING_FEED)
    validation_results = checkpoint(
        screening.file_verdicts(lines, points).select("file_id", "accepted")
    )
    return changes.risk_changes(
        stored_readings, screening.accepted_readings(lines, validation_results), points
    )
