"""Analysis report: the points with the highest settlement, with details for the top-ranked point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sagwatch.operators.neighbours import DEFAULT_RADIUS_M, points_near
from sagwatch.operators.ordering import get_top_n_rows, add_global_row_number
from sagwatch.operators.series import add_series_row_number
from sagwatch.operators.summary import (
    filter_observed,
    summarise,
    max_settlement_desc_order,
)
from sagwatch.sources.scratch import checkpoint


def analysis_report(
    statistics: DataFrame,
    readings: DataFrame,
    top_n: int = 10,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Build a report of three blocks, each with rows numbered from 1. It is empty if no point has a value.

    ``top`` summarises the points with the highest maximum settlement, ``trend`` lists the top-ranked
    point's readings and ``nearby`` lists its neighbours. That point's name is collected to the driver
    to enable predicate pushdown.
    """
    top_points = checkpoint(
        get_top_n_rows(
            filter_observed(summarise(statistics, final="min")),
            max_settlement_desc_order(),
            top_n,
            "row_no",
        )
    )
    top_row = top_points.filter("row_no = 1").first()
    name = top_row and top_row.point_name
    trend = add_series_row_number(readings.filter(F.col("point_name") == name))
    nearby = add_global_row_number(
        points_near(statistics, name, radius_m), ["distance_m", "point_name"], "row_no"
    )
    report = (
        top_points.withColumn("report_block", F.lit("top"))
        .unionByName(
            trend.withColumn("report_block", F.lit("trend")), allowMissingColumns=True
        )
        .unionByName(
            nearby.withColumn("report_block", F.lit("nearby")), allowMissingColumns=True
        )
    )
    return report.select(
        "report_block",
        F.col("row_no").cast("int"),
        *report.drop("report_block", "row_no").columns
    )
