"""Time series operators over each point's readings.

The readings table has one row per point and day, so each point's window partition is bounded by the
number of days, regardless of the size of the network.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sagwatch.functions import millimetres as mm
from sagwatch.functions import rules
from sagwatch.functions.rules import RATE_FLOOR_MM, WATCH_RATE_MM, Calendar
from sagwatch.operators.joins import salted_join
from sagwatch.operators.ordering import keep_last_per_key
from sagwatch.schemas import READING_COLUMNS, READING_KEY


def point_date_window() -> WindowSpec:
    return Window.partitionBy("point_name").orderBy("obs_date")


def so_far() -> WindowSpec:
    return point_date_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_series_window() -> WindowSpec:
    return point_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def filter_non_null_settlement(readings: DataFrame) -> DataFrame:
    return readings.filter("cumulative_settlement IS NOT NULL")


def filter_non_null_rate(readings: DataFrame) -> DataFrame:
    return readings.filter("settlement_rate IS NOT NULL")


def last_day(readings: DataFrame) -> Column:
    """Return the latest observation date across all readings as a scalar subquery."""
    return readings.agg(F.max("obs_date")).scalar()


def add_series_row_number(readings: DataFrame) -> DataFrame:
    """Return each point's settlement values and rates with a ``row_no`` ordered by date."""
    row_no = F.row_number().over(point_date_window()).alias("row_no")
    return readings.select(
        *READING_KEY, row_no, "cumulative_settlement", "settlement_rate"
    )


def get_point_trend(readings: DataFrame, point_name: str) -> DataFrame:
    """Return one point's readings by date, or no rows for an unknown name. The filter is pushed down to the scan."""
    return add_series_row_number(
        readings.filter(F.col("point_name") == point_name)
    ).orderBy("obs_date")


def get_point_trends(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the full time series for each request. Row numbers are computed once per point, not per request."""
    requested_points = requests.select("request_id", "point_name")
    series = add_series_row_number(
        readings.join(
            requested_points.select("point_name").distinct(), "point_name", "left_semi"
        )
    )
    return salted_join(
        requested_points,
        series,
        ["point_name"],
        "inner",
        spread_by="request_id",
        fans_out=True,
    ).select(
        "request_id",
        "obs_date",
        "point_name",
        "row_no",
        "cumulative_settlement",
        "settlement_rate",
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each point's full latest reading and how many days it lags the latest date in the table."""
    latest = keep_last_per_key(
        readings.select(*READING_COLUMNS), ["point_name"], ["obs_date"]
    )
    return latest.withColumn("days_behind", F.datediff(last_day(readings), "obs_date"))


def flag_rate_alerts(
    readings: DataFrame, watch_rate: float = WATCH_RATE_MM
) -> DataFrame:
    """Assign each reading a normal or watch status based on its unrounded settlement rate."""
    status = rules.rate_status(F.col("settlement_rate"), watch_rate)
    return readings.select(*READING_KEY, "settlement_rate", status.alias("rate_status"))


def compute_running_settlement(
    readings: DataFrame, rate_floor: float = RATE_FLOOR_MM
) -> DataFrame:
    """Compute running sums of the raw and floored rates, and the reported total's ``drift`` from the raw sum."""
    rate = F.col("settlement_rate")
    floored_rate = rules.floored_rate(rate, rate_floor)
    total, floored_total = (
        mm.from_units(F.sum(mm.to_units(rate_col)).over(so_far()))
        for rate_col in (rate, floored_rate)
    )
    return readings.withColumns(
        {"total": total, "floored_total": floored_total}
    ).select(
        *READING_KEY,
        floored_rate.alias("floored_rate"),
        mm.round_mm(F.col("total")).alias("running_total"),
        mm.round_mm(F.col("floored_total")).alias("floored_total"),
        mm.round_mm(
            mm.exact_difference(F.col("cumulative_settlement"), F.col("total"))
        ).alias("drift"),
    )


def build_schedule(points: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Expand each row of ``points`` to one row per ``period``, with the period's ``due_date``."""
    periods = points.withColumn("period", calendar.each_period())
    return periods.withColumn("due_date", calendar.due_date(F.col("period")))


def build_observation_calendar(
    points: DataFrame, readings: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Match each point's scheduled due dates to the nearest reading. Ties go to the earlier reading.

    A reading is assigned to the single period whose due date is at most half a period after it, or less
    than half a period before it.
    """
    half_period = calendar.period_days // 2
    period = (
        F.floor(
            (calendar.days_since_start(F.col("obs_date")) + half_period)
            / calendar.period_days
        )
        + 1
    )
    # Ranks zigzag-encode the offset from the due date: 0 = on time, 1 = a day early, 2 = a day late, ...
    best_ranks = (
        F.expr(f"min(rank) FILTER (WHERE period = {n})")
        for n in range(1, calendar.periods + 1)
    )
    ranks_by_point = (
        readings.withColumn("period", period)
        .withColumn(
            "days_late", F.datediff("obs_date", calendar.due_date(F.col("period")))
        )
        .withColumn("rank", F.expr("2 * abs(days_late) - int(days_late < 0)"))
        .groupBy("point_name")
        .agg(F.array(*best_ranks).alias("best_ranks"))
    )
    return (
        build_schedule(
            points.select("point_name").join(ranks_by_point, "point_name", "left"),
            calendar,
        )
        .withColumn("rank", F.try_element_at("best_ranks", "period"))
        .withColumn(
            "observed_on",
            F.expr("date_add(due_date, int(if(rank % 2 = 0, rank, -rank - 1) / 2))"),
        )
        .select("point_name", "period", "due_date", "observed_on")
    )


def find_survey_gaps(readings: DataFrame, max_gap_days: int = 45) -> DataFrame:
    """Find gaps between readings longer than ``max_gap_days``. A point's last gap ends at the table's latest date."""
    next_date = F.lead("obs_date").over(point_date_window())
    return (
        readings.select(
            "point_name",
            F.col("obs_date").alias("last_date"),
            next_date.alias("next_date"),
        )
        .withColumn(
            "gap_days",
            F.datediff(F.coalesce("next_date", last_day(readings)), "last_date"),
        )
        .filter(F.col("gap_days") > max_gap_days)
    )


def compute_phase_rates(
    readings: DataFrame, construction_periods: int = 6
) -> DataFrame:
    """Compute each point's mean rate during and after construction, and whether settlement has slowed."""
    is_construction = F.col("period") <= construction_periods
    aggregations = []
    for phase, in_phase in (
        ("construction", is_construction),
        ("stable", ~is_construction),
    ):
        rate = F.when(in_phase, F.col("settlement_rate"))
        aggregations += [
            F.count(rate).alias(f"{phase}_count"),
            mm.round_mm(mm.series_mean(rate)).alias(f"{phase}_rate"),
        ]
    return (
        readings.groupBy("point_name")
        .agg(*aggregations)
        .withColumn("slowed", F.expr("stable_rate < construction_rate"))
    )


def find_jumps_and_rebounds(readings: DataFrame, jump_mm: float = 10.0) -> DataFrame:
    """Find readings below the point's previous value (rebounds) or at least ``jump_mm`` above it (jumps)."""
    value = F.col("cumulative_settlement")
    change = F.col("change_mm")
    return (
        filter_non_null_settlement(readings)
        .select(
            *READING_KEY,
            F.lag("obs_date").over(point_date_window()).alias("previous_date"),
            mm.round_mm(
                mm.exact_difference(value, F.lag(value).over(point_date_window()))
            ).alias("change_mm"),
        )
        .withColumn(
            "event_type", F.when(change < 0, "rebound").when(change >= jump_mm, "jump")
        )
        .filter(F.col("event_type").isNotNull())
    )


def find_alert_episodes(
    readings: DataFrame, watch_rate: float = WATCH_RATE_MM
) -> DataFrame:
    """Find runs of consecutive rates at or above ``watch_rate``. Null rates are skipped and do not end a run."""
    rate = F.col("settlement_rate")
    return (
        filter_non_null_rate(readings)
        .withColumn("calm_before", F.count_if(rate < watch_rate).over(so_far()))
        .withColumn("is_last", F.lead("obs_date").over(point_date_window()).isNull())
        .filter(rate >= watch_rate)
        .groupBy("point_name", "calm_before")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("reading_count"),
            F.max(rate).alias("peak_rate"),
            mm.exact_sum(rate).alias("total_mm"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .drop("calm_before")
    )


def resample(readings: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Resample each series by linear interpolation onto the calendar's date grid, extended in both directions.

    Each reading emits the grid dates from its own date until the next reading's, which avoids both
    extrapolation and a join against the grid.
    """
    day = F.col("day")
    value = F.col("cumulative_settlement")
    step = calendar.period_days
    intervals = (
        filter_non_null_settlement(readings)
        .withColumn("day", calendar.days_since_start(F.col("obs_date")))
        .withColumns(
            {
                "next_day": F.lead(day).over(point_date_window()),
                "next_value": F.lead(value).over(point_date_window()),
            }
        )
    )
    start_day = F.ceil(day / step) * step
    end_day = F.coalesce(F.col("next_day") - 1, day).cast("bigint")
    elapsed = F.col("grid_day") - day
    interpolated = value + (F.col("next_value") - value) * elapsed / (
        F.col("next_day") - day
    )
    return intervals.withColumn(
        "grid_day",
        F.explode(
            F.when(start_day <= end_day, F.sequence(start_day, end_day, F.lit(step)))
        ),
    ).select(
        "point_name",
        F.date_add("obs_date", elapsed.cast("int")).alias("grid_date"),
        F.when(elapsed == 0, value).otherwise(interpolated).alias("settlement_mm"),
        (elapsed == 0).alias("measured"),
    )
