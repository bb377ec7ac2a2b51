"""Early-warning forecasts based on each point's recent linear trend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sagwatch.operators.series import filter_non_null_settlement


def trend_forecast(
    readings: DataFrame,
    lookback_days: int = 180,
    period_days: int = 30,
    min_readings: int = 3,
) -> DataFrame:
    """Fit a least-squares line to each point's recent values and forecast one period past the latest value."""
    settlement = F.col("cumulative_settlement")
    day_offset = F.datediff("obs_date", "last_date")
    slope_per_period = F.regr_slope(settlement, day_offset) * period_days
    return (
        filter_non_null_settlement(readings)
        .withColumn(
            "last_date", F.max("obs_date").over(Window.partitionBy("point_name"))
        )
        .filter(day_offset >= -lookback_days)
        .groupBy("point_name", "last_date")
        .agg(
            F.count("*").alias("reading_count"),
            slope_per_period.alias("mm_per_period"),
            (F.regr_intercept(settlement, day_offset) + slope_per_period).alias(
                "forecast_mm"
            ),
        )
        .filter(F.col("reading_count") >= min_readings)
    )
