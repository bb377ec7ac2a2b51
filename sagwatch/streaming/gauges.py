"""Streaming jobs for messages from automatic gauges.

A gateway may resend a message at any time. Streaming deduplication would have to keep every ID in its
state indefinitely, so messages are instead written once to a ``MessageLog``, which checks for duplicates
only on the dates present in a batch. Jobs that count messages then stream from the log.
"""

import datetime as dt
from abc import abstractmethod
from collections.abc import Collection
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sagwatch.functions.rules import RiskRule
from sagwatch.operators import gauges
from sagwatch.schemas import GAUGE_MESSAGES_SCHEMA, READING_KEY
from sagwatch.session import run_concurrently
from sagwatch.sources import files
from sagwatch.sources.scratch import checkpoint, staged
from sagwatch.sources.table import KeyedTable
from sagwatch.sources.warehouse import MONTH_PARTITION_EXPR
from sagwatch.streaming.job import StreamJob, stream_files

# Partition date for messages with a null timestamp.
MISSING_DATE_SENTINEL = dt.date(9999, 12, 31)

# Keep state on disk rather than on the heap, and upload only each batch's changes to the checkpoint.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class PartitionedMessageTable:
    """An append-only Parquet table of messages, with partitions such as ``day=2025-03-09`` or ``month=2025-03``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        filed_by: Literal["day", "month"],
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.filed_by = filed_by
        self._label_length = len({"day": "yyyy-MM-dd", "month": "yyyy-MM"}[filed_by])

    def read(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        """Read messages for the given dates (default: all). Other partitions are pruned before file listing."""
        partitions = {
            name
            for name in files.names_in(self.spark, self.folder)
            if name.startswith(f"{self.filed_by}=")
        }
        if dates is not None:
            partitions &= {
                f"{self.filed_by}={date.isoformat()[: self._label_length]}"
                for date in dates
            }
        paths = (f"{self.folder}/{name}" for name in sorted(partitions))
        messages = self.spark.read.schema(f"{self.schema}, measured_on date").parquet(
            *paths
        )
        if dates is not None:
            messages = messages.filter(F.col("measured_on").isin(list(dates)))
        return messages.drop("measured_on")

    def stream(self) -> DataFrame:
        return stream_files(self.spark, f"{self.folder}/{self.filed_by}=*", self.schema)

    def append(self, messages: DataFrame) -> None:
        """Append messages, sorting files by the required ``measured_on`` column to enable data skipping."""
        partitioned = messages.withColumn(
            self.filed_by, F.substring("measured_on", 1, self._label_length)
        )
        partitioned = partitioned.hint("rebalance", self.filed_by).sortWithinPartitions(
            self.filed_by, "measured_on"
        )
        partitioned.write.parquet(self.folder, "append", self.filed_by)


def deduplicate_messages(
    batch: DataFrame, *existing_tables: PartitionedMessageTable
) -> DataFrame:
    """Return the distinct messages not yet in ``existing_tables``, with a ``measured_on`` column added.

    Duplicates are identical in all columns, so only stored messages with the same date need checking.
    """
    dated = batch.withColumn(
        "measured_on",
        F.coalesce(F.to_date("measured_at"), F.lit(MISSING_DATE_SENTINEL)),
    )
    dates = dated.agg(F.collect_set("measured_on")).first()[0]
    new_messages = dated.distinct()
    for table in existing_tables:
        new_messages = new_messages.join(table.read(dates), "reading_id", "left_anti")
    return new_messages


class MessageLog(StreamJob):
    """Writes each message exactly once. Downstream jobs consume ``messages.stream()``."""

    input_schema = GAUGE_MESSAGES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.messages = PartitionedMessageTable(
            spark, f"{folder}/messages", GAUGE_MESSAGES_SCHEMA, filed_by="month"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.messages.append(deduplicate_messages(batch, self.messages))

    def result(self) -> DataFrame:
        return self.messages.read()


class MessageArchive(StreamJob):
    """Writes each message exactly once: to the archive, or to quarantine if incomplete or from an unknown point."""

    input_schema = GAUGE_MESSAGES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, points: DataFrame):
        super().__init__(spark, folder)
        self.points = points
        schema = f"{GAUGE_MESSAGES_SCHEMA}, outcome string, delay_s bigint"
        self.archive = PartitionedMessageTable(
            spark, f"{folder}/archive", schema, filed_by="day"
        )
        self.quarantine = PartitionedMessageTable(
            spark, f"{folder}/quarantine", schema, filed_by="month"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_messages = checkpoint(
            deduplicate_messages(batch, self.archive, self.quarantine)
        )
        classified = gauges.classify_messages(new_messages, self.points)
        is_archived = F.col("outcome") == gauges.ARCHIVED
        run_concurrently(
            self.spark,
            lambda: self.archive.append(classified.filter(is_archived)),
            lambda: self.quarantine.append(classified.filter(~is_archived)),
        )

    def result(self) -> DataFrame:
        return (
            self.archive.read().unionByName(self.quarantine.read()).drop("received_at")
        )


class GaugeAggregate(StreamJob):
    """A stateful aggregation of messages whose changed rows are upserted into a table after each batch."""

    input_schema = GAUGE_MESSAGES_SCHEMA
    output_mode = "update"
    settings = _ROCKSDB_STATE_CONFIG
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/table", self.schema, self.key, self.filed_by()
        )

    def filed_by(self) -> str:
        """Return the table's SQL partition expression. A batch rewrites only the partitions it changes."""
        return MONTH_PARTITION_EXPR

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Aggregate the message stream."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)

    def result(self) -> DataFrame:
        return self.table.read()


class ExactlyOnceAggregate(GaugeAggregate):
    """An aggregation that requires deduplicated input and therefore streams from a ``MessageLog``."""

    def follow(self, path: str, every: str | None = None) -> DataFrame:
        """Stream raw messages through a dedicated ``MessageLog``. If either query terminates, stop both."""
        message_log = MessageLog(self.spark, f"{self.folder}/log")
        raw_stream = stream_files(self.spark, path, self.input_schema)
        if every is None:
            message_log.start(raw_stream).awaitTermination()
            return self.catch_up(message_log.messages.stream())
        queries = [
            message_log.start(raw_stream, every),
            self.start(message_log.messages.stream(), every),
        ]
        try:
            while not any(query.awaitTermination(timeout=1) for query in queries):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.result()


class DailyReadingsAggregate(ExactlyOnceAggregate):
    """Maintains one reading per point and day, updating it as late messages arrive."""

    schema = """point_name string, obs_date date, cumulative_settlement double, message_count bigint,
                min_mm double, max_mm double"""
    key = READING_KEY

    def transform(self, stream: DataFrame) -> DataFrame:
        return gauges.daily_readings(stream)


class SlidingRiseAggregate(ExactlyOnceAggregate):
    """Evaluates the watch rule over sliding 30-day windows.

    A message belongs to six windows but only one five-day pane, so the stream aggregates by gauge and pane.
    Each batch then recomputes the affected windows from their panes.
    """

    schema = "point_name string, window_start date, message_count bigint, rise_mm double, watch boolean"
    key = ("point_name", "window_start")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "point_name string, pane_start date, message_count bigint, first_mm double, last_mm double"
        self.panes = KeyedTable(
            spark,
            f"{folder}/panes",
            schema,
            ["point_name", "pane_start"],
            "trunc(pane_start, 'month')",
        )

    def filed_by(self) -> str:
        return "trunc(window_start, 'month')"

    def transform(self, stream: DataFrame) -> DataFrame:
        return gauges.message_panes(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        changed_panes = staged(batch)
        self.panes.upsert(changed_panes)
        shift = F.explode(
            F.lit(list(range(0, gauges.WINDOW_DAYS, gauges.SLIDE_DAYS)))
        ).alias("shift")
        pane_shifts = changed_panes.select("pane_start").distinct().select("*", shift)
        window_starts = pane_shifts.select(
            F.date_sub("pane_start", "shift").alias("window_start")
        )
        required_pane_starts = window_starts.select("*", shift).select(
            F.date_add("window_start", "shift").alias("pane_start")
        )
        panes = self.panes.read(self.panes.parts_of(required_pane_starts)).join(
            changed_panes, "point_name", "left_semi"
        )
        # Keep only the affected windows; others may extend into month partitions that were not read.
        windows = gauges.sliding_window_rise(panes).join(
            F.broadcast(window_starts.distinct()), "window_start", "left_semi"
        )
        super().write_batch(windows, batch_id)


class ReportingSessionsAggregate(ExactlyOnceAggregate):
    """Groups each gauge's messages into sessions of continuous reporting.

    Sessions are never closed, so a session window would have to emit its entire state in every batch.
    Instead, the stream aggregates by gauge and day, and those aggregates are merged into sessions on read.
    """

    schema = """point_name string, obs_date date, first_at timestamp_ntz, last_at timestamp_ntz,
                message_count bigint, null_values bigint"""
    key = READING_KEY

    def transform(self, stream: DataFrame) -> DataFrame:
        return gauges.reporting_days(stream)

    def result(self) -> DataFrame:
        return gauges.reporting_sessions(self.table.read())


class ThresholdAlertsAggregate(GaugeAggregate):
    """Maintains one alert per registered point and risk level. Reads the raw stream, as duplicates have no effect."""

    schema = """point_name string, risk_level string, chainage string, reading_id bigint,
                measured_at timestamp_ntz, cumulative_settlement double"""
    key = ("point_name", "risk_level")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        points: DataFrame,
        rule: RiskRule = RiskRule(),
    ):
        super().__init__(spark, folder)
        self.register = points.select("point_name", "chainage")
        self.rule = rule

    def filed_by(self) -> str:
        return self.name_buckets()

    def transform(self, stream: DataFrame) -> DataFrame:
        return gauges.first_threshold_crossings(stream, self.rule)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch to commit its state; a join with an empty points table would never evaluate it.
        super().write_batch(
            checkpoint(batch).join(self.register, "point_name"), batch_id
        )
