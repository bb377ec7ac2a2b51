"""CLI command handlers. Each takes the warehouse for the folder argument and the parsed options."""

from argparse import Namespace
from collections.abc import Mapping

from pyspark.sql import DataFrame

from sagwatch.functions.rules import Calendar, RiskRule
from sagwatch.operators import neighbours, reports, series
from sagwatch.operators.cleaning import POINT_FEED, READING_FEED, Feed
from sagwatch.operators.roads import LayoutConfig
from sagwatch.operators.statements import run_statement
from sagwatch.plans import exports, gauge_load, imports, learning
from sagwatch.plans.daily import DailyRun
from sagwatch.plans.full_run import STAGES, run_pipeline
from sagwatch.plans.imports import Delivery
from sagwatch.plans.survey_plan import plan_survey, export_survey_points
from sagwatch.queries.catalog import QUERIES
from sagwatch.schemas import GAUGE_MESSAGES_SCHEMA
from sagwatch.sources.csv_files import read_uploads
from sagwatch.sources.outputs import PublishedOutput
from sagwatch.sources.road_layers import read_road_features
from sagwatch.sources.warehouse import Warehouse
from sagwatch.streaming import gauges
from sagwatch.streaming.readings import (
    CsvFolderIngest,
    FeedQuality,
    PointRisk,
    ReadingIngest,
    SheetFolderIngest,
)

# A DataFrame to display, or named outputs to list.
CommandResult = DataFrame | Mapping[str, PublishedOutput | str]

# Streaming job factories. Each takes the warehouse, the job's directory within it, and the input directory.
STREAM_FACTORIES = {
    "ingest": lambda warehouse, _, input_dir: ReadingIngest(warehouse, input_dir),
    "point-risk": lambda warehouse, job_dir, _: PointRisk(warehouse.spark, job_dir),
    "feed-quality": lambda warehouse, job_dir, _: FeedQuality(
        warehouse.spark, job_dir, warehouse.points.read()
    ),
    "gauge-archive": lambda warehouse, job_dir, _: gauges.MessageArchive(
        warehouse.spark, job_dir, warehouse.points.read()
    ),
    "gauge-alerts": lambda warehouse, job_dir, _: gauges.ThresholdAlertsAggregate(
        warehouse.spark, job_dir, warehouse.points.read()
    ),
    "gauge-days": lambda warehouse, job_dir, _: gauges.DailyReadingsAggregate(
        warehouse.spark, job_dir
    ),
    "gauge-rise": lambda warehouse, job_dir, _: gauges.SlidingRiseAggregate(
        warehouse.spark, job_dir
    ),
    "gauge-sessions": lambda warehouse, job_dir, _: gauges.ReportingSessionsAggregate(
        warehouse.spark, job_dir
    ),
}


def run(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Run a full load of points and readings, then write the report, chart data and training sets."""
    points = options.points and _load_delivery(
        warehouse, options.points, POINT_FEED, options
    )
    readings = options.readings and _load_delivery(
        warehouse, options.readings, READING_FEED, options
    )
    return run_pipeline(
        warehouse, points, readings, options.stage or STAGES, _build_risk_rule(options)
    )


def import_all(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Truncate and reload the points and readings tables, then show the row counts."""
    points = _load_delivery(warehouse, options.points, POINT_FEED, options)
    return imports.import_from_scratch(
        warehouse, points, _load_reading_delivery(warehouse, options)
    )


def import_points(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Overwrite the points table."""
    imports.import_points(
        warehouse,
        _load_delivery(warehouse, options.points, POINT_FEED, options),
        options.cascade,
    )
    return warehouse.row_counts()


def import_readings(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Upsert readings, either atomically per file or row by row with invalid rows quarantined."""
    import_fn = (
        imports.import_reading_lines
        if options.quarantine
        else imports.import_reading_files
    )
    import_fn(warehouse, _load_reading_delivery(warehouse, options))
    return warehouse.row_counts()


def import_uploads(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Upsert manually prepared CSV uploads with any column layout, and show the rejected files."""
    return imports.import_uploads(
        warehouse,
        Delivery(read_uploads(warehouse.spark, options.uploads), options.uploads),
    )


def import_gauges(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Load daily gauge values for each point and date that has no manual reading."""
    messages_df = warehouse.spark.read.schema(GAUGE_MESSAGES_SCHEMA).parquet(
        options.messages
    )
    gauge_load.load_gauge_readings(warehouse, Delivery(messages_df, options.messages))
    return warehouse.row_counts()


def backfill(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Upsert readings within an observation date range, leaving the rest of the history unchanged."""
    months_df = imports.backfill(
        warehouse,
        _load_reading_delivery(warehouse, options),
        options.first_day,
        options.last_day,
    )
    return months_df.orderBy("obs_month")


def daily(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Incrementally load files up to the run date, then analyse and export. The run is idempotent."""
    source = (
        _load_reading_delivery(warehouse, options)
        if _is_parquet_path(options.readings)
        else options.readings
    )
    return DailyRun(
        warehouse,
        source,
        options.date,
        options.retries,
        options.retry_delay,
        _build_risk_rule(options),
    ).run()


def watch(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Stream CSV files from a directory and upsert their readings, resuming from the last checkpoint."""
    if options.whole_files:
        job = SheetFolderIngest(warehouse, options.inbox)
    else:
        job = CsvFolderIngest(warehouse, options.inbox, name="watch")
    job.start(job.arrivals(), options.every).awaitTermination()
    return warehouse.row_counts()


def stream(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Run a streaming job on Parquet files arriving in a directory, resuming from the last checkpoint."""
    job = STREAM_FACTORIES[options.name](
        warehouse, warehouse.path("streams", options.name), options.inbox
    )
    return job.follow(options.inbox, options.every)


def analyse(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Report the top ten points by settlement, plus the trend and neighbours of the top-ranked point."""
    report_df = run_pipeline(warehouse, stages=["analysis"])["analysis"].read()
    return report_df.orderBy(
        report_df["report_block"] == "nearby", "report_block", "row_no"
    )


def drift(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Show data quality drift across loads."""
    return reports.compute_quality_drift(warehouse.reports()).orderBy(
        "dataset", "report_date", "run"
    )


def trend(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Show the time series of readings for a point."""
    return series.get_point_trend(warehouse.readings.read(), options.point)


def nearby(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Show the points within a radius of the given point."""
    return neighbours.points_near(
        warehouse.points.read(), options.point, options.radius
    )


def sql(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Run a SQL statement against survey_points and settlement_observations."""
    return run_statement(
        warehouse.points.read(),
        warehouse.readings.read(),
        options.statement,
        dict(options.param),
    )


def export_training(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Write the fine-tuning and evaluation sets as JSON Lines."""
    figure_paths = options.figure or list(
        exports.chart_folders(warehouse.path("output")).values()
    )
    return exports.export_training_sets(
        warehouse.points.read(),
        warehouse.readings.read(),
        options.out or warehouse.path("output"),
        limit=options.limit,
        dataset_tag=options.tag,
        figure_paths=[] if options.no_figures else figure_paths,
        rule=_build_risk_rule(options),
    )


def export_csv(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Export the points and readings tables as CSV that can be re-imported."""
    out_dir = options.out or warehouse.path("output")
    return exports.export_tables_csv(
        warehouse.points.read(), warehouse.readings.read(), out_dir
    )


def plan(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Generate survey points and a schedule for a layer's longest main road, and write them to survey_plan."""
    roads_df = read_road_features(warehouse.spark, options.roads, options.format)
    layout = LayoutConfig(
        options.interval, options.max_points, options.start_chainage, options.zone
    )
    if options.all_roads:
        return export_survey_points(
            roads_df, warehouse.path("survey_plan"), layout
        ).orderBy("feature_id", "point_name")
    plan_df = plan_survey(
        roads_df,
        warehouse.path("survey_plan"),
        layout,
        Calendar(options.start, options.periods),
    )
    return plan_df.orderBy("period", "point_name")


def train(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Train a model on the stored readings, save it under models, and show its holdout metrics."""
    train_fn = (
        learning.train_early_risk
        if options.model == "early-risk"
        else learning.train_next_rate
    )
    return train_fn(warehouse.readings.read(), warehouse.path("models")).quality


def predict(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Apply a saved model to the stored readings."""
    if options.model == "early-risk":
        return learning.predict_early_risk(
            warehouse.readings.read(), warehouse.path("models")
        )
    return learning.predict_next_rates(
        warehouse.readings.read(), warehouse.path("models"), options.date
    )


def query(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Run a named query on a warehouse or a directory of input tables. List the queries if no name is given."""
    if options.name is None:
        return {name: query_fn.__doc__ for name, query_fn in QUERIES.items()}
    return QUERIES[options.name](warehouse.spark, warehouse.root)


def superseded(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """List table directories that are no longer referenced, so a retention job can delete them."""
    return {
        "superseded": " ".join(
            warehouse.points.superseded() + warehouse.readings.superseded()
        )
    }


def _build_risk_rule(options: Namespace) -> RiskRule:
    return RiskRule(options.medium_mm, options.high_mm)


def _load_reading_delivery(warehouse: Warehouse, options: Namespace) -> Delivery:
    return _load_delivery(warehouse, options.readings, READING_FEED, options)


def _load_delivery(
    warehouse: Warehouse, path: str, feed: Feed, options: Namespace
) -> Delivery:
    if _is_parquet_path(path):
        return Delivery(warehouse.spark.read.parquet(path), path)
    return Delivery.from_csv(warehouse.spark, path, feed)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
