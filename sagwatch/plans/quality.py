"""Jobs that append data quality reports to the warehouse's report history without loading any data."""

import datetime as dt

from sagwatch.operators import reports
from sagwatch.operators.cleaning import POINT_FEED, READING_FEED, Feed
from sagwatch.plans.imports import Delivery
from sagwatch.session import run_concurrently
from sagwatch.sources.warehouse import Warehouse, new_run_id


def write_delivery_reports(
    warehouse: Warehouse, points: Delivery, readings: Delivery
) -> None:
    """Write a quality report for each delivery after cleaning."""

    def write_report(delivery: Delivery, feed: Feed) -> None:
        report = reports.build_cleaning_report(
            delivery.rows, feed, delivery.source, delivery.run_at
        )
        warehouse.add_reports(report, feed.dataset, delivery.run)

    run_concurrently(
        warehouse.spark,
        lambda: write_report(readings, READING_FEED),
        lambda: write_report(points, POINT_FEED),
    )


def write_daily_reports(warehouse: Warehouse, readings: Delivery) -> None:
    """Write a quality report for each day on which lines were received. Existing reports are not overwritten."""
    daily_reports = reports.build_daily_cleaning_reports(
        readings.rows, READING_FEED, readings.source, readings.run_at
    )
    warehouse.add_reports(daily_reports, READING_FEED.dataset)


def write_stored_table_reports(warehouse: Warehouse) -> None:
    """Write a quality report on the business columns of each warehouse table's current snapshot."""
    run_at = dt.datetime.now()
    run_id = new_run_id(run_at)
    for table, feed in (
        (warehouse.points, POINT_FEED),
        (warehouse.readings, READING_FEED),
    ):
        df = table.read().select(*feed.columns)
        report = reports.build_table_report(
            df, feed.dataset, table.versions.folder, run_at, feed.key
        )
        warehouse.add_reports(report, feed.dataset, run_id)
