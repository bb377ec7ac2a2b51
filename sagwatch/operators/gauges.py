"""Transformations for messages from automatic gauges.

The aggregations accept both batch and streaming DataFrames. Those that count expect deduplicated messages.
All of them use partial aggregation before the shuffle, so a high-volume gauge cannot overload a task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sagwatch.functions import millimetres as mm
from sagwatch.functions.rules import WATCH_RATE_MM, RiskRule
from sagwatch.operators.joins import lookup_join
from sagwatch.operators.ordering import keep_last_per_key
from sagwatch.operators.screening import UNKNOWN_POINT
from sagwatch.operators.series import (
    point_date_window,
    so_far,
    filter_non_null_settlement,
)
from sagwatch.schemas import READING_KEY

ARCHIVED = "archived"
INCOMPLETE = "incomplete"

# Sliding window duration and slide interval.
WINDOW_DAYS = 30
SLIDE_DAYS = 5

_IS_COMPLETE_SQL = "point_name IS NOT NULL AND measured_at IS NOT NULL AND cumulative_settlement IS NOT NULL"

# A struct of these fields sorts messages by time, with the id as tiebreaker and the value as payload.
_TIME_ORDER_COLUMNS = ("measured_at", "reading_id", "cumulative_settlement")


def classify_messages(messages: DataFrame, points: DataFrame) -> DataFrame:
    """Add each message's ``outcome`` and ``delay_s``, its latency to the gateway in whole seconds."""
    outcome = (
        F.when(~F.expr(_IS_COMPLETE_SQL), INCOMPLETE)
        .when(F.col("registered"), ARCHIVED)
        .otherwise(UNKNOWN_POINT)
    )
    delay = F.floor(
        (F.col("received_at") - F.col("measured_at")).cast("decimal(24, 6)")
    ).cast("bigint")
    registered_points = points.selectExpr("point_name", "true AS registered")
    joined = lookup_join(
        messages, registered_points, ["point_name"], "left", spread_by="reading_id"
    )
    return joined.withColumns({"outcome": outcome, "delay_s": delay}).drop("registered")


def daily_readings(messages: DataFrame) -> DataFrame:
    """Aggregate messages per point and day into the latest value, message count, minimum and maximum."""
    return (
        messages.filter(_IS_COMPLETE_SQL)
        .groupBy("point_name", F.to_date("measured_at").alias("obs_date"))
        .agg(
            F.max(F.struct(*_TIME_ORDER_COLUMNS))["cumulative_settlement"].alias(
                "cumulative_settlement"
            ),
            F.count("*").alias("message_count"),
            F.min("cumulative_settlement").alias("min_mm"),
            F.max("cumulative_settlement").alias("max_mm"),
        )
    )


def get_latest_daily_messages(messages: DataFrame) -> DataFrame:
    """Return the ``reading_id`` and value of the latest complete message per point and day."""
    by_day = messages.filter(_IS_COMPLETE_SQL).groupBy(
        "point_name", F.to_date("measured_at").alias("obs_date")
    )
    return (
        by_day.agg(F.max(F.struct(*_TIME_ORDER_COLUMNS)).alias("last"))
        .select(*READING_KEY, "last.*")
        .drop("measured_at")
    )


def fill_survey_gaps(
    daily_messages: DataFrame, stored_readings: DataFrame
) -> DataFrame:
    """Build readings from ``get_latest_daily_messages`` for days that have no stored reading.

    The rate is the movement since the last manually surveyed value, i.e. a stored row with a null ``reading_id``.
    """
    history = stored_readings.join(
        daily_messages, "point_name", "left_semi"
    ).selectExpr(
        *READING_KEY,
        "true AS is_stored",
        "if(reading_id IS NULL, cumulative_settlement, NULL) AS surveyed",
    )
    movement = mm.exact_difference(
        F.col("cumulative_settlement"),
        F.last("surveyed", ignorenulls=True).over(so_far()),
    )
    return (
        daily_messages.join(history, list(READING_KEY), "full")
        .withColumn("settlement_rate", mm.round_mm(movement))
        .filter("is_stored IS NULL")
        .withColumns(
            {"period": F.lit(None).cast("int"), "remark": F.lit(None).cast("string")}
        )
        .drop("is_stored", "surveyed")
    )


def first_threshold_crossings(
    messages: DataFrame, rule: RiskRule = RiskRule()
) -> DataFrame:
    """Return each point's earliest message to reach each risk level. Duplicates do not affect the result."""
    value = mm.round_mm(F.col("cumulative_settlement"))
    levels = F.when(rule.is_high(value), F.lit(["medium", "high"])).when(
        rule.at_risk(value), F.lit(["medium"])
    )
    return (
        messages.filter(_IS_COMPLETE_SQL)
        .withColumn("risk_level", F.explode(levels))
        .groupBy("point_name", "risk_level")
        .agg(F.min(F.struct(*_TIME_ORDER_COLUMNS)).alias("first"))
        .select("point_name", "risk_level", "first.*")
    )


def message_panes(messages: DataFrame, pane_days: int = SLIDE_DAYS) -> DataFrame:
    """Compute each gauge's message count and first and last value per epoch-aligned pane of ``pane_days`` days."""
    first, last = (
        agg_fn(F.struct(*_TIME_ORDER_COLUMNS))["cumulative_settlement"]
        for agg_fn in (F.min, F.max)
    )
    day = F.to_date("measured_at")
    return (
        messages.filter(_IS_COMPLETE_SQL)
        .groupBy(
            "point_name",
            F.date_sub(day, F.pmod(F.unix_date(day), F.lit(pane_days))).alias(
                "pane_start"
            ),
        )
        .agg(
            F.count("*").alias("message_count"),
            first.alias("first_mm"),
            last.alias("last_mm"),
        )
    )


def sliding_window_rise(
    panes: DataFrame,
    window_days: int = WINDOW_DAYS,
    slide_days: int = SLIDE_DAYS,
    watch_rate: float = WATCH_RATE_MM,
) -> DataFrame:
    """Compute the increase from the first to the last value in each sliding window with at least two messages.

    Windows are built from stored ``message_panes``, whose length must divide both ``window_days`` and ``slide_days``.
    This replicates panes instead of messages across overlapping windows, and aggregates them without a sort.
    """
    first = F.min_by("first_mm", "pane_start")
    last = F.max_by("last_mm", "pane_start")
    window = F.window(
        F.col("pane_start").cast("timestamp_ntz"),
        f"{window_days} days",
        f"{slide_days} days",
    )
    rise = mm.round_mm(mm.exact_difference(last, first))
    return (
        panes.groupBy("point_name", window)
        .agg(F.sum("message_count").alias("message_count"), rise.alias("rise_mm"))
        .filter("message_count >= 2")
        .select(
            "point_name",
            F.to_date("window.start").alias("window_start"),
            "message_count",
            "rise_mm",
        )
        .withColumn("watch", F.col("rise_mm") >= watch_rate)
    )


def reporting_days(messages: DataFrame) -> DataFrame:
    """Return the first and last timestamp and message count per gauge and day. Null values count as activity."""
    return (
        messages.filter("point_name IS NOT NULL AND measured_at IS NOT NULL")
        .groupBy("point_name", F.to_date("measured_at").alias("obs_date"))
        .agg(
            F.min("measured_at").alias("first_at"),
            F.max("measured_at").alias("last_at"),
            F.count("*").alias("message_count"),
            F.count_if(F.isnull("cumulative_settlement")).alias("null_values"),
        )
    )


def reporting_sessions(daily_activity: DataFrame, gap_hours: int = 36) -> DataFrame:
    """Sessionize ``reporting_days`` per gauge, starting a new session after a gap of more than ``gap_hours``.

    Such a gap cannot fall within one day, so the window needs only one row per day regardless of message volume.
    """
    if gap_hours < 24:
        raise ValueError(f"the gap must be at least 24 hours, not {gap_hours}")
    gap = F.col("first_at") - F.lag("last_at").over(point_date_window())
    return (
        daily_activity.withColumn(
            "after_outage", gap > F.make_dt_interval(hours=F.lit(gap_hours))
        )
        .withColumn("outages", F.count_if("after_outage").over(so_far()))
        .groupBy("point_name", "outages")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("message_count").alias("message_count"),
            F.sum("null_values").alias("null_values"),
        )
        .drop("outages")
    )


def survey_agreement(
    readings: DataFrame, messages: DataFrame, lookback_days: int = 3
) -> DataFrame:
    """Compare each manual reading with its gauge's latest message from that day or the previous ``lookback_days``.

    Only a day's last message can match, so this as-of join reduces to an equi-join on point and day.
    """
    complete_messages = messages.filter(_IS_COMPLETE_SQL).withColumn(
        "measured_on", F.to_date("measured_at")
    )
    candidates = (
        keep_last_per_key(
            complete_messages,
            ["point_name", "measured_on"],
            ["measured_at", "reading_id"],
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days))))
        .withColumn("obs_date", F.date_add("measured_on", "age"))
        .selectExpr(
            *READING_KEY,
            "reading_id",
            "measured_at",
            "cumulative_settlement AS gauge_value",
        )
    )
    difference = mm.round_mm(
        mm.exact_difference(F.col("gauge_value"), F.col("cumulative_settlement"))
    )
    matched = keep_last_per_key(
        filter_non_null_settlement(readings).join(candidates, list(READING_KEY)),
        READING_KEY,
        ["measured_at"],
    )
    return matched.select(
        *READING_KEY, "reading_id", "measured_at", difference.alias("difference_mm")
    )
