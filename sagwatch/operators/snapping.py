"""Snap survey points to their nearest roads, using projected coordinates in a single UTM zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.functions import geodesy, polylines
from sagwatch.functions.polylines import DEFAULT_UTM_ZONE
from sagwatch.functions.rules import RiskRule
from sagwatch.operators.joins import block_join, find_many_to_many_hot_keys, lookup_join
from sagwatch.operators.roads import is_main, add_road_geometry
from sagwatch.operators.summary import worst_point
from sagwatch.session import run_concurrently
from sagwatch.sources.scratch import checkpoint, staged

DEFAULT_REACH_M = 100.0

# Farther than this from the zone's central meridian, projection distortion is too large to snap a point.
MAX_DEGREES_FROM_MERIDIAN = 30

# Grid cells whose site and segment counts both exceed this are first searched with a smaller radius.
CROWDED_ROWS = 200

_SHORTEST_REACH_M = 2.0
_POSITION = ["x_coord", "y_coord"]
_GEOMETRY = ["x", "y", "dx", "dy"]


def snap_points(
    points: DataFrame,
    roads: DataFrame,
    radius_m: float = DEFAULT_REACH_M,
    zone: int = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Add each point's nearest ``road_id`` within ``radius_m``, with its ``offset_m`` and ``along_m`` on that road.

    Offsets are compared at millimetre precision; ties go to the lower id, then the earlier segment. Positions
    and segments are deduplicated, then joined on the cells of a square grid.
    """
    sites, segments = run_concurrently(
        points.sparkSession,
        lambda: checkpoint(_project_sites(points, zone)),
        lambda: checkpoint(_extract_distinct_segments(roads, zone)),
    )
    return lookup_join(
        points,
        _find_nearest_segments(sites, segments, radius_m),
        _POSITION,
        "left",
        spread_by="point_name",
    )


def compute_road_risk_exposure(
    statistics: DataFrame,
    roads: DataFrame,
    radius_m: float = DEFAULT_REACH_M,
    rule: RiskRule = RiskRule(),
) -> DataFrame:
    """Count the snapped and at-risk points for each main road, and report its peak settlement and worst point.

    Points are snapped to roads of all classes, so a point nearest to a side road counts towards no main road.
    """
    max_settlement = F.col("max_settlement")
    exposure = (
        snap_points(
            statistics.select("point_name", *_POSITION, "max_settlement"),
            roads,
            radius_m,
        )
        .groupBy("road_id")
        .agg(
            F.count("*").alias("point_count"),
            F.count_if(rule.is_medium(max_settlement)).alias("medium_points"),
            F.count_if(rule.is_high(max_settlement)).alias("high_points"),
            F.max(max_settlement).alias("peak_mm"),
            worst_point().alias("worst_point"),
        )
    )
    main_roads = roads.filter(is_main()).select("road_id")
    return main_roads.join(exposure, "road_id", "left").fillna(
        0, ["point_count", "medium_points", "high_points"]
    )


def _find_nearest_segments(
    sites: DataFrame, segments: DataFrame, radius_m: float
) -> DataFrame:
    """Return the checkpointed ``road_id``, ``offset_m`` and ``along_m`` of each site with a segment within ``radius_m``.

    Where sites and segments are both dense, most sites have a segment very close by. Those are matched on
    a finer grid, and only the remaining sites are joined to all segments in their cell.
    """
    cell_size = 2 * max(radius_m, _SHORTEST_REACH_M)
    site_cells = sites.withColumn(
        "cell",
        F.expr(f"xxhash64(floor(east / {cell_size}D), floor(north / {cell_size}D))"),
    )
    segment_cells = _explode_to_cells(segments, radius_m, cell_size)
    hot_cells = find_many_to_many_hot_keys(
        site_cells, segment_cells, "cell", CROWDED_ROWS
    )
    if radius_m <= _SHORTEST_REACH_M or hot_cells.isEmpty():
        return _find_nearest_in_cell(site_cells, segment_cells, radius_m)

    hot_cells = staged(hot_cells)
    dense_sites = lookup_join(
        site_cells, hot_cells, ["cell"], "left_semi", spread_by="east"
    ).drop("cell")
    dense_segments = lookup_join(
        segment_cells, hot_cells, ["cell"], "left_semi", spread_by="road_id"
    ).drop("cell")
    matched_sites = _find_nearest_segments(
        staged(dense_sites), staged(dense_segments.distinct()), radius_m / 8
    )
    # Within 1 mm of the smaller radius, a segment just outside it could still tie and win the tie-break.
    matched_sites = matched_sites.filter(F.col("offset_m") < radius_m / 8 - 0.001)
    unmatched_sites = site_cells.join(matched_sites, _POSITION, "left_anti")
    return matched_sites.unionByName(
        _find_nearest_in_cell(unmatched_sites, segment_cells, radius_m)
    )


def _find_nearest_in_cell(
    sites: DataFrame, segments: DataFrame, radius_m: float
) -> DataFrame:
    # Position of the closest point on the segment, as a fraction of its length.
    fraction_expr = "least(1D, greatest(0D, try_divide((east - x) * dx + (north - y) * dy, dx * dx + dy * dy)))"
    return checkpoint(
        block_join(sites, segments, "cell")
        .withColumn("foot", F.expr(fraction_expr))
        .withColumn("offset_m", _norm("east - x - foot * dx", "north - y - foot * dy"))
        .filter(F.col("offset_m") <= radius_m)
        .withColumn("along_m", F.col("start_m") + F.col("foot") * _norm("dx", "dy"))
        .groupBy(_POSITION)
        .agg(
            F.min(
                F.struct(
                    F.round("offset_m", 3),
                    "road_id",
                    "segment_no",
                    "offset_m",
                    "along_m",
                )
            ).alias("best")
        )
        .select(*_POSITION, "best.road_id", "best.offset_m", "best.along_m")
    )


def _project_sites(points: DataFrame, zone: int) -> DataFrame:
    """Project the distinct valid positions within range of the zone to ``east`` and ``north`` in metres."""
    in_zone = (
        F.abs(F.col("x_coord") - polylines.central_meridian(zone))
        <= MAX_DEGREES_FROM_MERIDIAN
    )
    return (
        points.filter(geodesy.is_valid_coordinate(*_POSITION) & in_zone)
        .select(_POSITION)
        .distinct()
        .withColumn("degrees", F.expr("array(struct(x_coord AS x, y_coord AS y))"))
        .select(
            *_POSITION,
            F.inline(polylines.utm_path("degrees", zone)).alias("east", "north"),
        )
    )


def _extract_distinct_segments(roads: DataFrame, zone: int) -> DataFrame:
    """Return segments with their distance along the road (``start_m``), keeping the first of any duplicates."""

    def finite_length(segment: Column) -> Column:
        """Return the segment length, or null where the projection is infinite (90 degrees from the meridian)."""
        length = F.sqrt(segment["dx"] * segment["dx"] + segment["dy"] * segment["dy"])
        return F.when(length < float("inf"), length)

    lengths = F.transform(
        "segment", lambda segment: F.coalesce(finite_length(segment), F.lit(0.0))
    )
    return (
        add_road_geometry(roads, zone)
        .select("road_id", polylines.segments(F.col("metres")).alias("segment"))
        .withColumn("start_m", polylines.exclusive_prefix_sums(lengths))
        .select(
            "road_id",
            F.posexplode(F.arrays_zip("segment", "start_m")).alias(
                "segment_no", "placed"
            ),
        )
        .filter(finite_length(F.col("placed.segment")).isNotNull())
        .select("road_id", "segment_no", "placed.start_m", "placed.segment.*")
        .groupBy(_GEOMETRY)
        .agg(F.min(F.struct("road_id", "segment_no", "start_m")).alias("first"))
        .select(*_GEOMETRY, "first.*")
    )


def _explode_to_cells(
    segments: DataFrame, radius_m: float, cell_size: float
) -> DataFrame:
    """Explode each segment to every grid ``cell`` within ``radius_m`` of it. The output may contain duplicates.

    Segments are split into pieces first, so the cell count grows with length rather than bounding box area.
    """
    num_pieces = F.greatest(F.ceil(_norm("dx", "dy") / cell_size), F.lit(1))
    exploded = segments.withColumn("pieces", num_pieces).withColumn(
        "piece", F.explode(F.sequence(F.lit(1), "pieces"))
    )
    for axis in "xy":
        midpoint = f"{axis} + d{axis} * (piece - 0.5D) / pieces"
        margin = f"(abs(d{axis}) / (2 * pieces) + {radius_m + 1e-6}D)"
        cells = f"sequence(floor(({midpoint} - {margin}) / {cell_size}D), floor(({midpoint} + {margin}) / {cell_size}D))"
        exploded = exploded.withColumn(f"cell_{axis}", F.explode(F.expr(cells)))
    return exploded.select(
        *segments.columns, F.xxhash64("cell_x", "cell_y").alias("cell")
    )


def _norm(dx: str, dy: str) -> Column:
    return F.expr(f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))")
