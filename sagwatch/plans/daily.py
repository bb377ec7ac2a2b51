"""Daily pipeline: incrementally load the day's files, then analyse and export.

Any scheduler can call it repeatedly with a run date. A completed stage writes a marker and is skipped on
reruns, and every stage is idempotent, so it can be retried after an interruption at any point. An incomplete
run is finished before any other starts, so a retry can never overwrite a later day's results.
"""

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sagwatch.functions.rules import RiskRule
from sagwatch.operators.cleaning import READING_FEED
from sagwatch.operators.joins import lookup_join
from sagwatch.operators.summary import worst_point
from sagwatch.plans.full_run import ReportingStages
from sagwatch.plans.imports import Delivery, import_reading_files
from sagwatch.schemas import READING_LINES_SCHEMA
from sagwatch.session import run_concurrently
from sagwatch.sources import files
from sagwatch.sources.csv_files import list_files
from sagwatch.sources.scratch import checkpoint
from sagwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a stage exhausts its retries. Downstream stages are skipped."""

    def __init__(self, stage: str, run_date: dt.date):
        super().__init__(f"stage '{stage}' of the run for {run_date} failed")
        self.stage = stage


def get_file_arrival_dates(lines: DataFrame) -> DataFrame:
    """Return each ``file_id`` with its ``file_day``, the date on which its first line was received."""
    return lines.groupBy("file_id").agg(
        F.to_date(F.min("received_at")).alias("file_day")
    )


class DailyRun:
    """Pipeline run for one date. Ingests every unprocessed file received on or before that date.

    ``feed`` is either a ``Delivery`` of lines or the path of a landing directory for CSV files.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feed: Delivery | str,
        run_date: dt.date,
        retries: int = 1,
        retry_delay_s: float = 0,
        rule: RiskRule = RiskRule(),
    ):
        if retries < 0:
            raise ValueError(
                f"the number of retries must not be negative, but is {retries}"
            )
        self.warehouse = warehouse
        self.feed = feed
        self.run_date = run_date
        self.retries = retries
        self.retry_delay_s = retry_delay_s
        self.rule = rule

    def run(self) -> DataFrame:
        """Run the unfinished stages and return this run's row of ``warehouse.daily_runs``."""
        spark = self.warehouse.spark
        state_path = self._marker("_last_begun")
        if (last_started_date := files.read_json_value(spark, state_path)) != str(
            self.run_date
        ):
            if last_started_date:
                settings = (self.retries, self.retry_delay_s, self.rule)
                DailyRun(
                    self.warehouse,
                    self.feed,
                    dt.date.fromisoformat(last_started_date),
                    *settings,
                ).run()
            files.write_json_value(spark, state_path, str(self.run_date))
        self._stage("import", self._import)
        self._stage("analysis", self._analyse)
        run_concurrently(
            spark,
            lambda: self._stage("charts", lambda: self._reporting.charts()),
            lambda: self._stage("training", lambda: self._reporting.training()),
        )
        return self.warehouse.daily_runs.read().filter(
            F.col("run_date") == self.run_date
        )

    def _marker(self, *path_parts: str) -> str:
        return self.warehouse.path(
            self.warehouse.since_reset("finished_stages"), *path_parts
        )

    def _stage(self, name: str, action: Callable[[], object]) -> None:
        marker_path = self._marker(str(self.run_date), name)
        if files.exists(self.warehouse.spark, marker_path):
            log.debug(
                "stage '%s' of the run for %s has already finished", name, self.run_date
            )
            return
        for retries_left in range(self.retries, -1, -1):
            try:
                action()
                break
            except Exception as error:
                if not retries_left:
                    raise StageFailedError(name, self.run_date) from error
                log.warning(
                    "stage '%s' failed and will be retried", name, exc_info=True
                )
                time.sleep(self.retry_delay_s)
        files.create_marker(self.warehouse.spark, marker_path)

    def _import(self) -> None:
        """Load pending files, then mark them as processed. If interrupted in between, the reload is a no-op."""
        load_results = (
            self._import_folder(self.feed)
            if isinstance(self.feed, str)
            else self._import_lines(self.feed)
        )
        self.warehouse.taken_files.upsert(
            load_results.withColumn("run_date", F.lit(self.run_date))
        )

    def _import_lines(self, feed: Delivery) -> DataFrame:
        pending = self._due(get_file_arrival_dates(feed.rows)).select("file_id")
        # Unlike the join, this filter is pushed down to the scan, which can then skip most of the feed's history.
        recent = feed.rows.filter(
            F.col("file_id") >= pending.agg(F.min("file_id")).first()[0]
        )
        return self._load(
            replace(
                feed,
                rows=lookup_join(
                    recent, pending, ["file_id"], "left_semi", spread_by="line_id"
                ),
            )
        )

    def _import_folder(self, landing_dir: str) -> DataFrame:
        """Read only the pending files. Files with no load result, such as header-only files, are still recorded."""
        spark = self.warehouse.spark
        pending = self._due(
            list_files(spark, landing_dir).withColumn(
                "file_day", F.to_date("received_at")
            )
        )
        if paths := pending.agg(F.collect_list("path")).first()[0]:
            delivery = Delivery.from_csv(
                spark, landing_dir, READING_FEED, paths, strict_headers=False
            )
        else:
            delivery = Delivery(
                spark.createDataFrame([], READING_LINES_SCHEMA), landing_dir
            )
        return self._load(delivery).join(pending.select("file_id"), "file_id", "full")

    def _due(self, delivered_files: DataFrame) -> DataFrame:
        eligible_files = delivered_files.filter(F.col("file_day") <= self.run_date)
        return checkpoint(
            eligible_files.join(
                self.warehouse.taken_files.read(), "file_id", "left_anti"
            )
        )

    def _load(self, delivery: Delivery) -> DataFrame:
        run_id = self.warehouse.since_reset(f"daily_{self.run_date}")
        return import_reading_files(self.warehouse, replace(delivery, run=run_id))

    def _analyse(self) -> None:
        run_concurrently(
            self.warehouse.spark, self._reporting.analysis, self._record_status
        )

    def _record_status(self) -> None:
        run_files = self.warehouse.taken_files.read().filter(
            F.col("run_date") == self.run_date
        )
        max_mm = F.col("max_settlement")
        status = self._reporting.statistics.agg(
            F.count_if(self.rule.is_medium(max_mm)).alias("medium_points"),
            F.count_if(self.rule.is_high(max_mm)).alias("high_points"),
            worst_point().alias("worst_point"),
        )
        dfs_to_count = {
            "files_accepted": run_files.filter("accepted"),
            "files_refused": run_files.filter("NOT accepted"),
            "stored_readings": self._reporting.readings,
        }
        counts = {
            name: df.agg(F.count("*")).scalar() for name, df in dfs_to_count.items()
        }
        self.warehouse.daily_runs.upsert(
            status.withColumns({"run_date": F.lit(self.run_date), **counts})
        )

    @cached_property
    def _reporting(self) -> ReportingStages:
        return ReportingStages(self.warehouse, self.rule)
