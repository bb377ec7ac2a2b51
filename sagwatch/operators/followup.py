"""Schedule follow-up readings by risk level and identify points that have stabilised."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sagwatch.functions.millimetres import round_mm
from sagwatch.functions.rules import RiskRule
from sagwatch.operators.series import last_day, full_series_window, filter_non_null_rate

# Days between readings by risk level. Low risk uses the routine interval; higher risks are read more often.
INTERVAL_DAYS = {"low": 30, "medium": 15, "high": 7}

# Once construction has ended, ground normally moves by at most this many millimetres per period.
STABLE_RATE_MM = 2.0


def followup_schedule(
    points: DataFrame,
    readings: DataFrame,
    interval_days: Mapping[str, int] = INTERVAL_DAYS,
    rule: RiskRule = RiskRule(),
) -> DataFrame:
    """Compute each point's next due date and its days overdue as of the latest date in ``readings``.

    Readings with a null settlement do not reset the due date, and a point with no values is due immediately.
    """
    point_stats = readings.groupBy("point_name").agg(
        round_mm(F.max("cumulative_settlement")).alias("max_settlement"),
        F.expr(
            "max(obs_date) FILTER (WHERE cumulative_settlement IS NOT NULL) AS last_date"
        ),
    )
    interval_by_risk = F.create_map(
        *(F.lit(item) for entry in interval_days.items() for item in entry)
    )
    return (
        points.select("point_name")
        .join(point_stats, "point_name", "left")
        .withColumns(
            {
                "risk_level": rule.level(F.col("max_settlement")),
                "today": last_day(readings),
            }
        )
        .withColumn(
            "due_date",
            F.coalesce(
                F.date_add("last_date", interval_by_risk[F.col("risk_level")]), "today"
            ),
        )
        .withColumn(
            "days_overdue", F.greatest(F.datediff("today", "due_date"), F.lit(0))
        )
        .select("point_name", "risk_level", "last_date", "due_date", "days_overdue")
    )


def classify_stability(
    readings: DataFrame, max_rate: float = STABLE_RATE_MM, min_readings: int = 3
) -> DataFrame:
    """Find each point's current streak of readings with an absolute settlement rate of at most ``max_rate``.

    A point is ``stable`` if the streak has at least ``min_readings`` readings. Null rates neither extend
    nor break the streak.
    """
    last_exceedance = F.max(
        F.when(F.abs("settlement_rate") > max_rate, F.col("obs_date"))
    ).over(full_series_window())
    streak_date = F.expr("if(obs_date <= last_lively, NULL, obs_date)")
    return (
        filter_non_null_rate(readings)
        .withColumn("last_lively", last_exceedance)
        .groupBy("point_name")
        .agg(
            F.max("obs_date").alias("last_date"),
            F.min(streak_date).alias("calm_since"),
            F.count(streak_date).alias("calm_readings"),
        )
        .withColumn("stable", F.col("calm_readings") >= min_readings)
    )
