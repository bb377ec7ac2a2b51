"""Load daily gauge values into the readings table so that summaries and exports include them."""

import logging

from sagwatch.operators import gauges, reports, screening
from sagwatch.plans.imports import Delivery
from sagwatch.plans.upsert import stage_readings, upsert_readings
from sagwatch.schemas import READING_COLUMNS, READING_KEY
from sagwatch.sources.outputs import publish
from sagwatch.sources.scratch import staged
from sagwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DATASET = "gauge_readings"


def load_gauge_readings(warehouse: Warehouse, messages: Delivery) -> None:
    """Insert the latest gauge value for each registered point and day that has no reading yet.

    Existing rows are never updated, so the load is idempotent. Inserted rows keep their message's ``reading_id``,
    which distinguishes them from surveyed readings. Unregistered point names are written to ``unknown_gauges/<run>``.
    """
    points = warehouse.points.read()
    daily_values = staged(gauges.get_latest_daily_messages(messages.rows))
    unregistered = (
        screening.unregistered(daily_values, points)
        .groupBy("point_name")
        .count()
        .toDF("point_name", "days")
    )
    if unregistered_count := unregistered.count():
        output = publish(
            unregistered, warehouse.path("unknown_gauges", messages.run), "json"
        )
        log.warning(
            "%d gauges of %s name no point; see %s",
            unregistered_count,
            messages.source,
            output.path,
        )

    inserts = stage_readings(
        gauges.fill_survey_gaps(
            screening.registered(daily_values, points), warehouse.readings.read()
        )
    )
    upsert_readings(warehouse, inserts, messages.run_at, origin="reading_id")
    df = inserts.select(*READING_COLUMNS)
    notes = {"unknown_gauges": unregistered_count}
    report = reports.build_table_report(
        df, DATASET, messages.source, messages.run_at, READING_KEY, notes
    )
    warehouse.add_reports(report, DATASET, messages.run)
