"""Per-point summary statistics, and the rankings and risk levels derived from them.

Readings are always aggregated before being joined to the points table, so every join here is one-to-one.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sagwatch.functions import millimetres as mm
from sagwatch.functions.rules import WATCH_RATE_MM, RiskRule
from sagwatch.operators.ordering import get_top_n_rows, add_global_row_number

# Range of maximum settlement that covers most points in a healthy network.
TYPICAL_BAND_MM = (35, 42)


def compute_series_statistics(readings: DataFrame) -> DataFrame:
    """Compute the reading count and the mean, max, min and latest cumulative settlement per point.

    Values are rounded to two decimal places, except ``unrounded_max``. The count includes readings with
    a null value, and ``latest_settlement`` is null if the latest reading's value is null.
    """
    settlement = F.col("cumulative_settlement")
    return readings.groupBy("point_name").agg(
        F.count("*").alias("obs_count"),
        mm.round_mm(mm.series_mean(settlement)).alias("avg_settlement"),
        mm.round_mm(F.max(settlement)).alias("max_settlement"),
        mm.round_mm(F.min(settlement)).alias("min_settlement"),
        mm.round_mm(F.max_by(settlement, "obs_date")).alias("latest_settlement"),
        F.max(settlement).alias("unrounded_max"),
    )


def compute_point_statistics(points: DataFrame, readings: DataFrame) -> DataFrame:
    """Left join the points to ``compute_series_statistics``. Points without readings get a count of 0 and nulls.

    This is the input to most analyses. Catalyst prunes any aggregates that an analysis does not use.
    """
    joined = points.join(compute_series_statistics(readings), "point_name", "left")
    return joined.withColumn("obs_count", F.coalesce("obs_count", F.lit(0)))


def summarise(
    statistics: DataFrame, final: Literal["latest", "min"] = "latest"
) -> DataFrame:
    """Build the summary table. ``final_settlement`` is the latest value in exports and the minimum in the analysis."""
    if final not in ("latest", "min"):
        raise ValueError(f"final must be 'latest' or 'min', not {final!r}")
    final_expr = f"{final}_settlement AS final_settlement"
    return statistics.selectExpr(
        "point_name",
        "chainage",
        "obs_count",
        "avg_settlement",
        "max_settlement",
        final_expr,
    )


def max_settlement_desc_order() -> list[Column]:
    return [F.desc_nulls_first("max_settlement"), F.asc("point_name")]


def filter_observed(statistics: DataFrame) -> DataFrame:
    return statistics.filter("max_settlement IS NOT NULL")


def worst_point() -> Column:
    """Return an aggregate expression for the point with the highest ``max_settlement``, breaking ties by name."""
    max_mm = F.col("max_settlement")
    return F.min(F.when(max_mm.isNotNull(), F.struct(-max_mm, "point_name")))[
        "point_name"
    ]


def build_ranked_summary(statistics: DataFrame) -> DataFrame:
    """Build the analysis summary with ``row_no`` assigned by ``max_settlement`` descending, nulls first."""
    return add_global_row_number(
        summarise(statistics, final="min"), max_settlement_desc_order(), "row_no"
    )


def risk_levels(statistics: DataFrame, rule: RiskRule = RiskRule()) -> DataFrame:
    """Return the summary with ``risk_level``. It is based on the rounded maximum, so a rebound never lowers it."""
    return summarise(statistics).withColumn(
        "risk_level", rule.level(F.col("max_settlement"))
    )


def get_top_points(statistics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` observed points by unrounded maximum settlement."""
    maxima = statistics.select(
        "point_name", "chainage", F.col("unrounded_max").alias("max_settlement")
    )
    return get_top_n_rows(
        filter_observed(maxima), max_settlement_desc_order(), limit, "row_no"
    )


def compute_network_statistics(
    statistics: DataFrame, rule: RiskRule = RiskRule()
) -> DataFrame:
    """Aggregate the observed points' maxima into one row: mean, range, threshold shares, and top and bottom three."""
    maxima = filter_observed(statistics).select("point_name", "max_settlement")
    max_mm = F.col("max_settlement")

    def get_first_three_names(sort_key: Column) -> Column:
        top_rows = (
            maxima.select(sort_key.alias("sort_key"), "point_name")
            .orderBy("sort_key", "point_name")
            .limit(3)
        )
        names = F.sort_array(F.collect_list(F.struct("sort_key", "point_name")))[
            "point_name"
        ]
        return top_rows.agg(F.when(F.count("*") > 0, F.array_join(names, ","))).scalar()

    low, high = TYPICAL_BAND_MM
    return maxima.agg(
        F.count("*").alias("point_count"),
        mm.exact_mean(max_mm).alias("mean_mm"),
        F.min(max_mm).alias("min_mm"),
        F.max(max_mm).alias("max_mm"),
        mm.exact_difference(F.max(max_mm), F.min(max_mm)).alias("range_mm"),
        F.try_divide(F.count_if(max_mm.between(low, high)), F.count("*")).alias(
            f"share_{low}_to_{high}"
        ),
        F.try_divide(F.count_if(max_mm > rule.medium_mm), F.count("*")).alias(
            f"share_above_{rule.medium_mm:g}"
        ),
    ).withColumns(
        {
            "top_three": get_first_three_names(-max_mm),
            "bottom_three": get_first_three_names(max_mm),
        }
    )


def compute_monthly_risk_counts(
    points: DataFrame, readings: DataFrame, rule: RiskRule = RiskRule()
) -> DataFrame:
    """Count the points at each risk level at the end of every month in the readings' date range.

    Risk levels never decrease, so only the first month in which a point reached each level is needed.
    This avoids a cross join of points and months. The final window runs over one row per month.
    """
    month = F.trunc("obs_date", "month")
    settlement = F.col("cumulative_settlement")
    conditions = {
        "rated": settlement.isNotNull(),
        "at_risk": rule.at_risk(mm.round_mm(settlement)),
        "high": rule.is_high(mm.round_mm(settlement)),
    }
    monthly_increments = (
        readings.groupBy("point_name")
        .agg(
            *(
                F.min(F.when(condition, month)).alias(level)
                for level, condition in conditions.items()
            )
        )
        .join(points.select("point_name"), "point_name", "left_semi")
        .unpivot([], list(conditions), "level", "obs_month")
        .groupBy("obs_month")
        .agg(
            *(F.count_if(F.col("level") == level).alias(level) for level in conditions)
        )
    )
    bounds = readings.agg(F.min(month).alias("first"), F.max(month).alias("last"))
    months = bounds.select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias(
            "obs_month"
        )
    )
    rated, at_risk, high = (
        F.coalesce(F.sum(level).over(Window.orderBy("obs_month")), F.lit(0))
        for level in conditions
    )
    return (
        months.join(monthly_increments, "obs_month", "left")
        .withColumn("all_points", points.agg(F.count("*")).scalar())
        .select(
            "obs_month",
            (F.col("all_points") - rated).alias("unrated_points"),
            (rated - at_risk).alias("low_points"),
            (at_risk - high).alias("medium_points"),
            high.alias("high_points"),
        )
    )


def compute_rate_rollup(
    points: DataFrame, readings: DataFrame, alert_threshold: float = WATCH_RATE_MM
) -> DataFrame:
    """Compute reading, point and alert counts and mean rate by point type and month, with subtotals and a grand total.

    Readings are pre-aggregated to one row per point and month, which avoids a distinct count. The point
    count is the number of those rows within a month, or the number of ``is_first`` rows across months.
    """
    rate = F.col("settlement_rate")
    point_months = (
        readings.repartition("point_name")
        .groupBy("point_name", F.trunc("obs_date", "month").alias("obs_month"))
        .agg(
            F.count("*").alias("readings"),
            F.count(rate).alias("rates"),
            F.count_if(rate >= alert_threshold).alias("alerts"),
            *(F.sum(term).alias(name) for name, term in mm.summands(rate).items()),
        )
        .withColumn(
            "is_first",
            F.row_number().over(Window.partitionBy("point_name").orderBy("obs_month"))
            == 1,
        )
        .join(points.select("point_name", "point_type"), "point_name")
    )
    return (
        point_months.cube("point_type", "obs_month")
        .agg(
            F.lit(["type_month", "type", "month", "all"])[
                F.grouping_id().cast("int")
            ].alias("grain"),
            F.sum("readings").alias("reading_count"),
            F.when(F.grouping("obs_month") == 0, F.count("*"))
            .otherwise(F.count_if("is_first"))
            .alias("point_count"),
            F.sum("alerts").alias("alert_count"),
            mm.round_mm(
                mm.mean_of_sums(F.sum("units"), F.sum("absurd"), F.sum("rates"))
            ).alias("avg_rate"),
        )
        .select(
            "grain",
            "point_type",
            "obs_month",
            "reading_count",
            "point_count",
            "alert_count",
            "avg_rate",
        )
    )
