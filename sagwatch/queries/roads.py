"""Queries on the road layer and the survey points along its roads."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sagwatch.operators import roads, snapping
from sagwatch.plans.survey_plan import PLAN_SCHEMA, NoMainRoadError, plan_survey
from sagwatch.queries.common import read_statistics
from sagwatch.sources.inputs import read_points, read_table
from sagwatch.sources.outputs import publish
from sagwatch.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


def assemble_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vertex rows into a road layer, write it, and return a summary of each road."""
    layer = publish(
        roads.assemble_roads(read_table(spark, data_dir, "road_vertices")),
        new_scratch_path(spark, "roads"),
    )
    return roads.summarise_roads(layer.read())


def road_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's length in projected metres, and whether it is a main road and long enough to survey."""
    return roads.compute_road_lengths(read_table(spark, data_dir, "roads"))


def main_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the longest road in the main road classes as the road to survey."""
    return roads.select_main_road(read_table(spark, data_dir, "roads"))


def point_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate evenly spaced survey points, with names and chainages, along every road."""
    return roads.generate_road_points(read_table(spark, data_dir, "roads"))


def layout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's length, point count and actual spacing for planning field work."""
    return roads.summarise_layout(read_table(spark, data_dir, "roads"))


def plan_main_road_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the points and schedule for the longest main road; the result is empty if there is none."""
    try:
        return plan_survey(
            read_table(spark, data_dir, "roads"), new_scratch_path(spark, "survey-plan")
        )
    except NoMainRoadError as error:
        log.error("no survey was planned: %s", error)
        return spark.createDataFrame([], PLAN_SCHEMA)


def snap_points_to_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each point to the nearest road within 100 m; return its offset from and distance along that road."""
    snapped = snapping.snap_points(
        read_points(spark, data_dir), read_table(spark, data_dir, "roads")
    )
    return snapped.select("point_name", "road_id", "offset_m", "along_m")


def road_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and at-risk survey points on each main road."""
    return snapping.compute_road_risk_exposure(
        read_statistics(spark, data_dir), read_table(spark, data_dir, "roads")
    )


def main_road_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group main road sections that share endpoints into corridors (connected components)."""
    return roads.find_main_road_corridors(read_table(spark, data_dir, "roads"))
