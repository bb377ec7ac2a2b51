"""Prepare chart data and labels. Rendering is left to downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sagwatch.functions.millimetres import format_one_decimal
from sagwatch.operators.ordering import add_global_row_number
from sagwatch.operators.series import full_series_window
from sagwatch.operators.summary import filter_observed

# Label for a curve's last value. In English: "final: 37.6mm".
FINAL_LABEL = "最终: %smm"

# Limits the point names, one per panel, that are collected to the driver for predicate pushdown.
MAX_PANELS = 1_000


def curve_data(points: DataFrame, readings: DataFrame, panels: int = 6) -> DataFrame:
    """Return the time series of the first points by ``id``, one per panel. An unobserved point's panel is empty."""
    if not 1 <= panels <= MAX_PANELS:
        raise ValueError(f"a chart has 1 to {MAX_PANELS} panels, not {panels}")
    panel_points = (
        points.orderBy("id").limit(panels).select("point_name", "chainage").collect()
    )
    names = [name for name, _ in panel_points]
    titles = [
        name if chainage is None else f"{name} ({chainage})"
        for name, chainage in panel_points
    ]
    panel = F.array_position(
        F.lit(names).cast("array<string>"), F.col("point_name")
    ).cast("int")
    label = F.format_string(FINAL_LABEL, format_one_decimal(F.col("final_value")))
    return (
        readings.filter(F.col("point_name").isin(names))
        .select(
            "point_name",
            "obs_date",
            panel.alias("panel"),
            F.element_at(F.lit(titles).cast("array<string>"), panel).alias("title"),
            F.date_format("obs_date", "yyyy-MM").alias("month_label"),
            "cumulative_settlement",
            F.last("cumulative_settlement")
            .over(full_series_window())
            .alias("final_value"),
        )
        .withColumn("final_label", F.when(F.isnotnull("final_value"), label))
    )


def histogram(statistics: DataFrame, bins: int = 10) -> DataFrame:
    """Count the observed points in equal-width bins of maximum settlement.

    All bins but the last exclude their upper edge. If all maxima are equal, the range is padded by 0.5 mm
    on each side. Values are binned in whole hundredths to avoid floating-point errors at bin edges.
    ``statistics`` is scanned twice, so checkpoint it first.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {bins}")
    hundredths = F.rint(F.col("max_settlement") * 100)
    low, high = statistics.agg(F.min(hundredths), F.max(hundredths)).first()
    all_bins = statistics.sparkSession.range(
        0 if low is None else bins, numPartitions=1
    ).selectExpr("id AS bin", "0")
    if low == high:
        low, high = (low or 0) - 50, (high or 0) + 50
    bin_index = F.least(
        F.floor((hundredths - low) * bins / (high - low)), F.lit(bins - 1)
    )
    lower, upper = (
        (low * bins + (F.col("bin") + offset) * (high - low)) / (100 * bins)
        for offset in (0, 1)
    )
    return (
        filter_observed(statistics)
        .select(bin_index.alias("bin"), F.lit(1).alias("points"))
        .union(all_bins)
        .groupBy("bin")
        .agg(F.sum("points").alias("point_count"))
        .select(
            F.expr("int(bin + 1) AS bin_no"),
            lower.alias("lower_mm"),
            upper.alias("upper_mm"),
            "point_count",
        )
    )


def ranking(statistics: DataFrame) -> DataFrame:
    """Return each point's bar label and zero-based rank by ascending maximum settlement, unobserved points last."""
    sort_order = [F.asc_nulls_last("max_settlement"), F.asc("point_name")]
    ranked = add_global_row_number(
        statistics.select("point_name", "max_settlement"),
        sort_order,
        "rank_position",
        start=0,
    )
    return ranked.withColumn("value_label", format_one_decimal(F.col("max_settlement")))
