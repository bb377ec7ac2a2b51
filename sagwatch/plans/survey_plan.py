"""Plan the survey of a new road: select the road, generate survey points and schedule their readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sagwatch.functions.rules import Calendar
from sagwatch.operators.roads import (
    MAIN_CLASSES,
    LayoutConfig,
    as_features,
    generate_feature_points,
    is_main,
    explode_parts_with_geometry,
)
from sagwatch.operators.series import build_schedule
from sagwatch.plans.exports import export_tables_csv
from sagwatch.schemas import POINT_COLUMNS
from sagwatch.sources.outputs import publish
from sagwatch.sources.scratch import staged

PLAN_SCHEMA = """
    point_name string, period int, obs_date date, road_id bigint, chainage string, x_coord double, y_coord double
"""


class NoMainRoadError(ValueError):
    """Raised when the road layer has no main road to survey."""


def plan_survey(
    roads: DataFrame,
    out_dir: str,
    layout: LayoutConfig = LayoutConfig(),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Generate points along the longest main road, which may be multipart, and return one row per point and period.

    The points and the schedule are written as CSV templates that can be imported once the crew has filled
    in the elevations and readings.
    """
    features = as_features(roads)
    main_parts = explode_parts_with_geometry(features.filter(is_main()), layout.zone)
    lengths = main_parts.groupBy("road_id").agg(F.sum("length_m").alias("length_m"))
    longest_road = lengths.orderBy(F.desc("length_m"), "road_id").first()
    if longest_road is None:
        raise NoMainRoadError(
            f"the layer has no road of class {', '.join(MAIN_CLASSES)}"
        )
    null_str = F.lit(None).cast("string")
    points = staged(
        generate_feature_points(
            features.filter(F.col("road_id") == longest_road.road_id), layout
        )
    )
    schedule = build_schedule(points, calendar).withColumnRenamed(
        "due_date", "obs_date"
    )
    template = schedule.withColumns(
        {
            "settlement_rate": null_str,
            "cumulative_settlement": null_str,
            "remark": null_str,
        }
    )
    export_tables_csv(
        points.withColumn("h_initial", null_str),
        template,
        out_dir,
        for_spreadsheets=True,
    )
    return schedule.select(
        "point_name", "period", "obs_date", "road_id", "chainage", "x_coord", "y_coord"
    )


def export_survey_points(
    features: DataFrame, out_dir: str, layout: LayoutConfig = LayoutConfig()
) -> DataFrame:
    """Generate survey points for every road, write them under ``points`` as CSV crew templates, and return them."""
    points = staged(
        generate_feature_points(as_features(features), layout).withColumnRenamed(
            "road_id", "feature_id"
        )
    )
    template = points.withColumn("h_initial", F.lit(None).cast("string")).select(
        "feature_id", *POINT_COLUMNS
    )
    publish(template, f"{out_dir}/points", "csv", for_spreadsheets=True)
    location_columns = ("part_no", "chainage", "x_coord", "y_coord")
    return points.select(
        "feature_id", "point_name", "part_count", "length_m", *location_columns
    )
