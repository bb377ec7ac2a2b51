"""Distance joins on the ellipsoid, implemented as equi-joins on a 3D grid.

Space is divided into cubic cells in Earth-centred (ECEF) coordinates. Each target belongs to one cell,
and each anchor is replicated to every cell that its search sphere overlaps. A chord is never longer
than its geodesic, so no pair is missed, and each pair is produced once. In the result, anchor columns
keep their names and target columns are prefixed with ``near_``.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.functions import geodesy
from sagwatch.functions.geodesy import AXES
from sagwatch.operators.joins import block_join, lookup_join
from sagwatch.sources.scratch import checkpoint, staged

# ``join_neighbour_groups`` pre-aggregates a cell with more sites than this into its 64 sub-cells.
CROWDED_SITES = 1_000

_SMALLEST_SIDE_M = 4.0**-3

# Tolerance for rounding error in the coordinates, which is about a nanometre.
_SLACK_M = 1e-6


def add_cartesian_coordinates(points: DataFrame) -> DataFrame:
    """Drop points with invalid coordinates and add the ECEF position as ``x``, ``y`` and ``z``."""
    valid_points = points.filter(geodesy.is_valid_coordinate("x_coord", "y_coord"))
    return valid_points.withColumns(geodesy.to_ecef("x_coord", "y_coord"))


def filter_by_distance(
    pairs: DataFrame, radius: Column, max_radius_m: float
) -> DataFrame:
    """Keep pairs at most ``radius`` apart and add ``distance_m``. ``radius`` must not exceed ``max_radius_m``."""
    return (
        pairs.filter(geodesy.chord_m() <= radius)
        .withColumn("distance_m", geodesy.geodesic_m(max_radius_m))
        .filter(F.col("distance_m") <= radius)
    )


def join_within_radius(
    anchors: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Join each anchor to every target at most ``radius_m`` away."""
    radius = F.lit(float(radius_m))
    cell_size = F.lit(_cell_size_for_radius(radius_m))
    candidates = block_join(
        _explode_overlapping_cells(anchors, radius, cell_size),
        _add_near_prefix(targets.withColumn("cell", _cell_key(cell_size))),
        "cell",
    )
    return filter_by_distance(candidates, radius, radius_m).drop("cell")


def join_within_anchor_radius(anchors: DataFrame, targets: DataFrame) -> DataFrame:
    """Join like ``join_within_radius``, but read the radius from each anchor's ``radius_m`` column.

    Each anchor uses the grid whose cell size is its radius rounded up to a power of four, so one wide
    search does not slow down the narrow ones. Targets are replicated to each grid in use, 17 at most.
    """
    radius = F.least(F.col("radius_m"), F.lit(geodesy.HALF_MERIDIAN_M))
    cell_size = F.pow(
        4.0, F.ceil(F.log2(F.greatest(radius, F.lit(_SMALLEST_SIDE_M))) / 2)
    )
    anchors = checkpoint(anchors).filter("radius_m >= 0").withColumn("side", cell_size)
    cell_sizes, max_radius_m = anchors.agg(F.collect_set("side"), F.max(radius)).first()
    replicated_targets = targets.withColumn(
        "side", F.explode(F.lit(sorted(cell_sizes)).cast("array<double>"))
    )
    candidates = block_join(
        _explode_overlapping_cells(anchors, radius, F.col("side")).drop("side"),
        _add_near_prefix(
            replicated_targets.withColumn("cell", _cell_key(F.col("side"))).drop("side")
        ),
        "cell",
    )
    return filter_by_distance(candidates, radius, max_radius_m or 0.0).drop("cell")


def join_neighbour_groups(
    sites: DataFrame, radius_m: float, measures: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Join each site to pre-aggregated groups that cover every site within the radius once, including itself.

    Intended for callers that aggregate over neighbours. ``sites`` must have one row per position, and each
    group has the ``measures`` columns aggregated by their functions. In sparse areas, a group is one site.
    Dense cells are subdivided, and a sub-cell entirely within the radius forms one group. Only sub-cells on
    the search boundary are expanded, which avoids generating all pairs in a dense cluster.
    """
    bounding_radius = F.col("near_spread")
    is_contained = geodesy.chord_m() + bounding_radius <= geodesy.safe_chord_threshold(
        radius_m
    )
    is_on_boundary = ~is_contained & (geodesy.chord_m() - bounding_radius <= radius_m)

    cell_size = _cell_size_for_radius(radius_m)
    members = sites.select(
        *AXES,
        *measures,
        _cell_key(F.lit(cell_size)).alias("cell"),
        F.expr("double(NULL) AS spread"),
    )
    probes = [
        _explode_overlapping_cells(sites, F.lit(float(radius_m)), F.lit(cell_size))
    ]
    groups = []
    dense_cells = _find_dense_cells(members)
    while cell_size > _SMALLEST_SIDE_M and not dense_cells.isEmpty():
        dense_cells = staged(dense_cells)
        cell_size = cell_size / 4
        groups.append(
            lookup_join(members, dense_cells, ["cell"], "left_anti", spread_by="x")
        )
        members = staged(
            lookup_join(members, dense_cells, ["cell"], "left_semi", spread_by="x")
        )
        sub_cells = staged(_summarise_sub_cubes(members, cell_size, measures))
        groups.append(sub_cells.drop("sub_cell"))

        boundary_pairs = block_join(
            probes[-1], _add_near_prefix(sub_cells), "cell"
        ).filter(is_on_boundary)
        probes.append(
            staged(boundary_pairs.selectExpr(*sites.columns, "near_sub_cell AS cell"))
        )
        members = members.withColumn("cell", _cell_key(F.lit(cell_size)))
        dense_cells = _find_dense_cells(members).join(
            probes[-1].select("cell").distinct(), "cell"
        )

    candidates = block_join(
        _union_all(probes), _add_near_prefix(_union_all([*groups, members])), "cell"
    )
    is_in_radius = F.when(
        bounding_radius.isNull(), geodesy.geodesic_m(radius_m) <= radius_m
    ).otherwise(is_contained)
    return candidates.filter((geodesy.chord_m() <= radius_m) & is_in_radius).drop(
        "cell", "near_spread"
    )


def clique_cell_indexes(radius_m: float) -> dict[str, Column]:
    """Return index columns for cells whose sites are all within the radius of each other. No group spans two cells."""
    if radius_m < _SMALLEST_SIDE_M:
        raise ValueError(f"the radius must be at least {_SMALLEST_SIDE_M} m")
    return {
        f"cube_{axis}": F.floor(F.col(axis) / (_cell_size_for_radius(radius_m) / 4))
        for axis in AXES
    }


def _find_dense_cells(members: DataFrame) -> DataFrame:
    return (
        members.groupBy("cell")
        .count()
        .filter(F.col("count") > CROWDED_SITES)
        .select("cell")
    )


def _summarise_sub_cubes(
    members: DataFrame,
    cell_size: float,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate each non-empty sub-cell into its measures and a bounding sphere (centre and radius ``spread``)."""
    half_x, half_y, half_z = ((F.max(axis) - F.min(axis)) / 2 for axis in AXES)
    return members.groupBy("cell", _cell_key(F.lit(cell_size)).alias("sub_cell")).agg(
        (F.hypot(F.hypot(half_x, half_y), half_z) + _SLACK_M).alias("spread"),
        *(((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in AXES),
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items()),
    )


def _cell_size_for_radius(radius_m: float) -> float:
    """Return a cell size matching the search diameter, so that each anchor overlaps eight cells."""
    return max(2.0 * radius_m, _SMALLEST_SIDE_M)


def _cell_key(cell_size: Column) -> Column:
    """Return the join key of the row's grid cell. It includes the cell size, so multiple grids can share a join."""
    return F.xxhash64(cell_size, *(F.floor(F.col(axis) / cell_size) for axis in AXES))


def _explode_overlapping_cells(
    anchors: DataFrame, radius: Column, cell_size: Column
) -> DataFrame:
    """Explode each anchor into one row per ``cell`` that overlaps the bounding box of its search sphere."""
    exploded = anchors
    for axis in AXES:
        first, last = (
            F.floor((F.col(axis) + sign * (radius + _SLACK_M)) / cell_size)
            for sign in (-1, 1)
        )
        exploded = exploded.withColumn(f"_{axis}", F.explode(F.sequence(first, last)))
    return exploded.select(
        *anchors.columns,
        F.xxhash64(cell_size, *(f"_{axis}" for axis in AXES)).alias("cell"),
    )


def _add_near_prefix(targets: DataFrame) -> DataFrame:
    return targets.toDF(
        *(name if name == "cell" else f"near_{name}" for name in targets.columns)
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
