"""The warehouse: a root directory that holds the stored tables, ingestion logs, reports and exports."""

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sagwatch import schemas
from sagwatch.operators.changes import point_geometry
from sagwatch.operators.reports import REPORT_SCHEMA
from sagwatch.sources import files
from sagwatch.sources.scratch import checkpoint
from sagwatch.sources.table import KeyedTable

MONTH_PARTITION_EXPR = "trunc(obs_date, 'month')"

_POINTS_TABLE = "survey_points"
_READINGS_TABLE = "settlement_observations"


def new_run_id(run_at: dt.datetime) -> str:
    """Return a time-sortable run ID with a random suffix to distinguish runs in the same second."""
    return f"{run_at:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


def with_month(readings: DataFrame) -> DataFrame:
    return readings.withColumn("obs_month", F.trunc("obs_date", "month"))


class Warehouse:
    """Provides access to all data stored under ``root``. Assumes a single writer at a time.

    To migrate existing tables, pass them as ``points`` and ``readings``. Each is a read-only initial
    snapshot, used in place of the stored table until a job first modifies that table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        points: DataFrame | None = None,
        readings: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        if points is not None:
            points = points.withColumn("geom", point_geometry())
        if readings is not None:
            readings = with_month(readings)
        self.points = KeyedTable(
            spark,
            self.path(_POINTS_TABLE),
            schemas.STORED_POINTS_SCHEMA,
            schemas.POINT_KEY,
            initial=points,
        )
        self.readings = KeyedTable(
            spark,
            self.path(_READINGS_TABLE),
            schemas.STORED_READINGS_SCHEMA,
            schemas.READING_KEY,
            MONTH_PARTITION_EXPR,
            initial=readings,
        )

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether the points table has ever been written under ``root``."""
        return files.exists(spark, f"{root}/{_POINTS_TABLE}")

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    @cached_property
    def quarantine(self) -> KeyedTable:
        """Quarantined reading lines, with their raw values and rejection reason."""
        key_columns = ["source", "file_id", "line_id"]
        return KeyedTable(
            self.spark,
            self.path("quarantine"),
            schemas.QUARANTINED_LINES_SCHEMA,
            key_columns,
            "date(received_at)",
        )

    @cached_property
    def taken_files(self) -> KeyedTable:
        """Log of which daily run processed each input file and whether the file was accepted."""
        return KeyedTable(
            self.spark,
            self.path("taken_files"),
            schemas.PROCESSED_FILES_SCHEMA,
            ["file_id"],
            "run_date",
        )

    @cached_property
    def daily_runs(self) -> KeyedTable:
        """Log of daily runs, with the files processed and the resulting state of the survey network."""
        return KeyedTable(
            self.spark, self.path("daily_runs"), schemas.DAILY_RUNS_SCHEMA, ["run_date"]
        )

    def since_reset(self, name: str) -> str:
        """Suffix ``name`` with the last reset ID, if any, so that a reset invalidates state such as checkpoints."""
        last_reset = files.read_json_value(self.spark, self.path("_last_reset"))
        return f"{name}_after_{last_reset}" if last_reset else name

    def reset(self) -> None:
        """Truncate both stored tables and clear the ingestion logs so that every file is reprocessed.

        Logs are cleared first and points last, so an interrupted reset cannot cause skipped files or
        orphaned readings. Quality reports are retained.
        """
        if self.exists(self.spark, self.root) or self.readings.versions.current():
            files.write_json_value(
                self.spark, self.path("_last_reset"), new_run_id(dt.datetime.now())
            )
            for log in (self.taken_files, self.daily_runs, self.quarantine):
                log.clear()
        self.readings.clear()
        self.points.clear()

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for the points and readings tables."""
        points, readings = (
            table.read().agg(
                F.lit(name).alias("table_name"), F.count("*").alias("row_count")
            )
            for name, table in (
                (_POINTS_TABLE, self.points),
                (_READINGS_TABLE, self.readings),
            )
        )
        return points.unionByName(readings)

    def add_reports(
        self, reports: DataFrame, dataset: str, run_id: str | None = None
    ) -> None:
        """Append quality reports as JSON, partitioned by dataset and ``run_id`` (default: the ``run`` column).

        Runs that were already written are skipped, so retries are idempotent.
        """
        folder = self.path("quality_reports", f"dataset_name={dataset}")
        reports = (
            reports.withColumn("run", F.lit(run_id)) if run_id else checkpoint(reports)
        )
        run_ids = [run_id] if run_id else reports.agg(F.collect_set("run")).first()[0]
        if new_run_ids := [
            name
            for name in run_ids
            if not files.exists(self.spark, f"{folder}/run={name}")
        ]:
            writer = reports.filter(F.col("run").isin(new_run_ids)).write.partitionBy(
                "run"
            )
            writer.json(folder, "append", ignoreNullFields=False)

    def reports(self) -> DataFrame:
        """Return all quality reports, or an empty DataFrame if none have been written."""
        folder = self.path("quality_reports")
        folders = [folder] if files.exists(self.spark, folder) else []
        return self.spark.read.json(
            folders, f"{REPORT_SCHEMA}, dataset_name string"
        ).drop("dataset_name")
