"""Road layer operators: assemble roads, compute their lengths and generate survey points along them.

Each road is one row with an array of vertices, so per-road operations need no shuffle.
All operators skip vertices that are null or missing a coordinate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sagwatch.functions import polylines
from sagwatch.functions.chainage import chainage_label, point_label
from sagwatch.functions.polylines import DEFAULT_UTM_ZONE
from sagwatch.operators.components import with_component_totals
from sagwatch.operators.joins import lookup_join
from sagwatch.sources.scratch import checkpoint

# Road classes eligible for surveying.
MAIN_CLASSES = ("motorway", "trunk", "primary", "secondary", "tertiary")
MIN_LENGTH_M = 100

# Point type assigned to generated points: "settlement observation point".
NEW_POINT_TYPE = "沉降观测点"

# A point up to this far past the end of a part (about 0.1 mm) is still assigned to that part.
_END_TOLERANCE_DEGREES = 1e-9


@dataclass(frozen=True)
class LayoutConfig:
    """Point layout settings. ``interval_m`` determines the point count; points are then spaced evenly end to end."""

    interval_m: int = 50
    max_points: int = 50
    start_chainage_m: int = 0
    zone: int = DEFAULT_UTM_ZONE

    def __post_init__(self) -> None:
        if self.interval_m <= 0 or self.max_points < 1:
            raise ValueError(
                "a layout needs a positive interval and at least one point"
            )


def is_main() -> Column:
    return F.coalesce(F.col("fclass").isin(*MAIN_CLASSES), F.lit(False))


def has_line() -> Column:
    return F.size(polylines.degree_path(F.col("vertices"))) > 0


def add_road_geometry(roads: DataFrame, zone: int = DEFAULT_UTM_ZONE) -> DataFrame:
    """Add each road's path in ``degrees`` and in projected ``metres``, and its ``length_m``."""
    return (
        roads.withColumn("degrees", polylines.degree_path(F.col("vertices")))
        .withColumn("metres", polylines.utm_path("degrees", zone))
        .withColumn("length_m", polylines.path_length(F.col("metres")))
    )


def assemble_roads(vertex_rows: DataFrame) -> DataFrame:
    """Aggregate unordered ``road_id, seq, fclass, lon, lat`` rows into one row per road.

    Vertices are deduplicated before they are collected, keeping the smallest position per ``seq`` and the
    alphabetically first class per road. The layer's schema requires one row per road, so a road's
    distinct vertices must fit in one task's memory.
    """
    return (
        vertex_rows.dropna(subset=["lon", "lat"])
        .groupBy("road_id", "seq")
        .agg(
            F.min(F.struct("lon", "lat")).alias("vertex"),
            F.min("fclass").alias("fclass"),
        )
        .groupBy("road_id")
        .agg(
            F.min("fclass").alias("fclass"),
            F.lit(None).cast("string").alias("name"),
            F.sort_array(F.collect_list(F.struct("seq", "vertex")))["vertex"].alias(
                "vertices"
            ),
        )
    )


def summarise_roads(roads: DataFrame, zone: int = DEFAULT_UTM_ZONE) -> DataFrame:
    """Return each road's class, vertex count, endpoints and length."""
    start, end = (F.try_element_at("degrees", F.lit(index)) for index in (1, -1))
    return add_road_geometry(roads, zone).select(
        "road_id",
        "fclass",
        F.size("degrees").alias("vertex_count"),
        start["x"].alias("start_lon"),
        start["y"].alias("start_lat"),
        end["x"].alias("end_lon"),
        end["y"].alias("end_lat"),
        "length_m",
    )


def compute_road_lengths(
    roads: DataFrame, min_length_m: float = MIN_LENGTH_M, zone: int = DEFAULT_UTM_ZONE
) -> DataFrame:
    """Return each road's projected length, degree-based approximate length and survey eligibility flags."""
    return add_road_geometry(roads, zone).select(
        "road_id",
        F.size("degrees").alias("vertex_count"),
        "length_m",
        (
            polylines.path_length(F.col("degrees")) * polylines.APPROX_METRES_PER_DEGREE
        ).alias("rough_length_m"),
        is_main().alias("is_main"),
        F.coalesce(F.col("length_m") > min_length_m, F.lit(False)).alias(
            "meets_min_length"
        ),
    )


def select_main_road(
    roads: DataFrame, min_length_m: float = MIN_LENGTH_M, zone: int = DEFAULT_UTM_ZONE
) -> DataFrame:
    """Return the longest main road, if any, even when below the minimum length. Ties go to the lowest id."""
    longest = F.min_by(
        F.struct("road_id", "name", "fclass", "length_m"),
        F.struct(-F.col("length_m"), "road_id"),
    )
    return (
        add_road_geometry(roads.filter(is_main() & has_line()), zone)
        .agg(longest.alias("road"), F.count("*").alias("candidate_count"))
        .filter(F.col("candidate_count") > 0)
        .select(
            "road.*",
            (F.col("road.length_m") > min_length_m).alias("meets_min_length"),
            "candidate_count",
        )
    )


def summarise_layout(
    roads: DataFrame, layout: LayoutConfig = LayoutConfig()
) -> DataFrame:
    """Return each road's length in whole metres, point count and resulting point spacing."""
    spacing = F.coalesce(
        F.floor(F.try_divide("length_m", F.col("point_count") - 1)), F.lit(0)
    )
    return _with_point_count(roads, layout).select(
        "road_id", "length_m", "point_count", spacing.alias("spacing_m")
    )


def generate_road_points(
    roads: DataFrame, layout: LayoutConfig = LayoutConfig()
) -> DataFrame:
    """Generate evenly spaced points along each road, numbered from ``SP-01`` per road.

    Positions are interpolated in unprojected degrees; chainages use the projected length.
    """

    def interpolate_position(index: Column) -> Column:
        interpolated = polylines.interpolate_along_path(
            F.col("degrees"),
            F.col("steps"),
            _fraction_along_line(index) * F.col("span"),
        )
        return F.when(
            _fraction_along_line(index) == 1, F.element_at("degrees", -1)
        ).otherwise(interpolated)

    positions = F.transform(
        F.sequence(F.lit(0), F.col("point_count") - 1), interpolate_position
    )
    return (
        _with_steps(_with_point_count(roads, layout))
        .select(
            "road_id",
            "length_m",
            "point_count",
            F.posexplode(positions).alias("index", "position"),
        )
        .select("road_id", *_point_columns(layout))
    )


def as_features(roads: DataFrame) -> DataFrame:
    """Convert roads to multipart features, wrapping ``vertices`` as a single part if ``parts`` is absent."""
    return (
        roads
        if "parts" in roads.columns
        else roads.withColumn("parts", F.array("vertices")).drop("vertices")
    )


def explode_parts_with_geometry(
    features: DataFrame, zone: int = DEFAULT_UTM_ZONE
) -> DataFrame:
    """Return one row per non-empty part, with its geometry columns and its index in the feature (``place``)."""
    parts = features.select("road_id", F.posexplode("parts").alias("place", "vertices"))
    return add_road_geometry(parts.filter(has_line()), zone)


def generate_feature_points(
    features: DataFrame, layout: LayoutConfig = LayoutConfig()
) -> DataFrame:
    """Generate points like ``generate_road_points`` for multipart roads, adding the road length and ``part_no``.

    Points are placed along the parts in order. Gaps between parts add no length and contain no points, and a
    point at the end of a part is assigned to that part.
    """
    road_window = Window.partitionBy("road_id")
    ordered_window = road_window.orderBy("place")
    window_columns = {
        "part_no": F.row_number().over(ordered_window),
        "part_count": F.count("*").over(road_window).cast("int"),
        "length_m": F.sum("length_m").over(
            ordered_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
        "end": F.sum("span").over(ordered_window),
    }
    extent_columns = {
        "start": F.lag("end", 1, 0.0).over(ordered_window),
        "whole_span": F.max("end").over(road_window),
    }

    def distance_along_road(index: Column) -> Column:
        return _fraction_along_line(index) * F.col("whole_span")

    def is_on_part(index: Column) -> Column:
        adjusted_distance = distance_along_road(index) - _END_TOLERANCE_DEGREES
        return (adjusted_distance <= F.col("end")) & (
            (F.col("part_no") == 1) | (adjusted_distance > F.col("start"))
        )

    point_distance = distance_along_road(F.col("index"))
    interpolated = polylines.interpolate_along_path(
        F.col("degrees"), F.col("steps"), point_distance - F.col("start")
    )
    return (
        _with_steps(explode_parts_with_geometry(features, layout.zone))
        .withColumns(window_columns)
        .withColumns({**extent_columns, "point_count": _point_count(layout)})
        .withColumn(
            "index",
            F.explode(
                F.filter(F.sequence(F.lit(0), F.col("point_count") - 1), is_on_part)
            ),
        )
        .withColumn(
            "position",
            F.when(
                point_distance >= F.col("end"), F.element_at("degrees", -1)
            ).otherwise(interpolated),
        )
        .select("road_id", "part_count", "length_m", "part_no", *_point_columns(layout))
    )


def find_main_road_corridors(
    roads: DataFrame, zone: int = DEFAULT_UTM_ZONE
) -> DataFrame:
    """Find connected components of main roads that share endpoints, identified by their lowest ``road_id``.

    Each road is linked only to the lowest id at each endpoint, so a high-degree junction yields one edge per
    road rather than one per pair.
    """
    endpoints = F.array(F.element_at("degrees", 1), F.element_at("degrees", -1)).alias(
        "ends"
    )
    main_roads = checkpoint(
        add_road_geometry(roads.filter(is_main() & has_line()), zone).select(
            "road_id", "length_m", endpoints
        )
    )
    road_endpoints = main_roads.select(F.col("road_id").alias("node"), F.inline("ends"))
    junctions = checkpoint(
        road_endpoints.groupBy("x", "y").agg(F.min("node").alias("other"))
    )
    edges = lookup_join(
        road_endpoints, junctions, ["x", "y"], "inner", spread_by="node"
    )
    aggregations = [
        F.min("road_id").alias("corridor_id"),
        F.count("*").alias("corridor_roads"),
        F.sum("length_m").alias("corridor_length_m"),
    ]
    nodes = main_roads.select("road_id", "length_m", F.col("road_id").alias("node"))
    return with_component_totals(nodes, edges, aggregations, spread_by="road_id").drop(
        "length_m"
    )


def _with_point_count(roads: DataFrame, layout: LayoutConfig) -> DataFrame:
    with_geometry = add_road_geometry(roads.filter(has_line()), layout.zone).withColumn(
        "length_m", F.floor("length_m")
    )
    return with_geometry.withColumn("point_count", _point_count(layout))


def _point_count(layout: LayoutConfig) -> Column:
    intervals = F.floor(F.floor("length_m") / layout.interval_m)
    return F.least(F.lit(layout.max_points), F.greatest(F.lit(1), intervals)).cast(
        "int"
    )


def _with_steps(paths: DataFrame) -> DataFrame:
    with_segment_lengths = paths.withColumn(
        "steps", polylines.segment_lengths(F.col("degrees"))
    )
    return with_segment_lengths.withColumn("span", polylines.total(F.col("steps")))


def _fraction_along_line(index: Column) -> Column:
    return index / F.greatest(F.col("point_count") - 1, F.lit(1))


def _point_columns(layout: LayoutConfig) -> list[Column]:
    chainage_m = (
        F.floor(_fraction_along_line(F.col("index")) * F.floor("length_m"))
        + layout.start_chainage_m
    )
    return [
        point_label(F.col("index") + 1).alias("point_name"),
        chainage_label(chainage_m).alias("chainage"),
        F.round("position.x", 6).alias("x_coord"),
        F.round("position.y", 6).alias("y_coord"),
        F.lit(NEW_POINT_TYPE).alias("point_type"),
    ]
