"""Interpolate a continuous settlement surface and its uncertainty by kriging on a grid.

Points are first averaged per grid cell. This bounds the input to each tile regardless of point density,
so each tile is a small Gaussian-process regression that a single task solves independently. The output
consists of whole tiles: those around the observations and those along the sections between them.
"""

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.functions import geodesy
from sagwatch.functions.geodesy import AXES
from sagwatch.functions.rules import RiskRule
from sagwatch.operators.ground import grid_cell_index
from sagwatch.operators.ordering import add_global_row_number
from sagwatch.operators.proximity import add_cartesian_coordinates
from sagwatch.operators.sections import on_sections
from sagwatch.operators.summary import filter_observed
from sagwatch.session import get_shuffle_partitions
from sagwatch.sources.scratch import checkpoint

# Tile side length (must divide 360) and the minimum margin mapped around each observation, both in cells.
_TILE_CELLS = 24
_MARGIN_CELLS = 3

# Observed cells within _NEAR_CELLS of a tile's edge are used individually. More distant cells are averaged into
# square blocks, which keeps the kriging system small even when the correlation range is long.
_NEAR_CELLS = 6
_BLOCK_CELLS = 6

_TILE_KEY = ["tile_x", "tile_y"]


@dataclass(frozen=True)
class Variogram:
    """Exponential variogram model of the spatial variation in settlement.

    The surface has variance ``sill`` around ``mean_mm``, and its correlation decays by a factor of e every
    ``range_m``. Individual points deviate from the surface with variance ``nugget``.
    """

    mean_mm: float
    sill: float
    range_m: float
    nugget: float


def settlement_surface(
    statistics: DataFrame,
    cells_per_degree: int = 200,
    rule: RiskRule = RiskRule(),
    halo_ranges: float = 3.0,
    max_gap_m: float = 100_000.0,
) -> DataFrame:
    """Estimate the maximum settlement and its standard error for the cells around and between the points.

    Each tile uses all observations within ``halo_ranges`` times the fitted range, beyond which correlation is
    negligible. Cells between consecutive points of a section are also included, unless the points are more
    than ``max_gap_m`` apart, which indicates a mistyped coordinate.

    ``needs_point`` flags empty cells whose estimate is within one standard error of the medium-risk
    threshold, so their risk level is uncertain.
    """
    cells = checkpoint(observed_cells(statistics, cells_per_degree))
    variogram = fit_variogram(cells, cells_per_degree)
    target_cells = cells.select("cell_x", "cell_y")
    if not cells.isEmpty():
        target_cells = target_cells.union(
            _interpolate_section_cells(statistics, cells_per_degree, max_gap_m)
        )
    tiles = (
        _replicate_to_tiles(target_cells, _MARGIN_CELLS, cells_per_degree)
        .select(_TILE_KEY)
        .distinct()
    )
    halo_cells = max(
        _NEAR_CELLS,
        math.ceil(halo_ranges * variogram.range_m / _cell_size_m(cells_per_degree)),
    )
    estimates = (
        tiles.join(
            _aggregate_tile_inputs(
                _replicate_to_tiles(cells, halo_cells, cells_per_degree)
            ),
            _TILE_KEY,
            "left",
        )
        # Tiles are small but CPU-intensive, so repartition explicitly to stop AQE from coalescing partitions.
        .repartition(get_shuffle_partitions(cells.sparkSession), *_TILE_KEY)
        .groupBy(_TILE_KEY)
        .applyInPandas(
            _make_tile_solver(variogram, cells_per_degree),
            "cell_x int, cell_y int, point_count bigint, estimate_mm double, std_error_mm double",
        )
    )
    is_risk_uncertain = F.abs(F.col("estimate_mm") - rule.medium_mm) < F.col(
        "std_error_mm"
    )
    return (
        _with_centres(estimates, cells_per_degree)
        .select(
            "cell_x",
            "cell_y",
            "lon",
            "lat",
            "point_count",
            "estimate_mm",
            "std_error_mm",
        )
        .withColumn("needs_point", (F.col("point_count") == 0) & is_risk_uncertain)
    )


def observed_cells(statistics: DataFrame, cells_per_degree: int) -> DataFrame:
    """Aggregate ``max_settlement`` per cell: count, mean and sum of squared deviations (``scatter``)."""
    cell_x = _wrap_cell_x(
        grid_cell_index("x_coord", cells_per_degree), cells_per_degree
    )
    cell_y = F.least(
        grid_cell_index("y_coord", cells_per_degree), F.lit(90 * cells_per_degree - 1)
    )
    observed_points = add_cartesian_coordinates(filter_observed(statistics))
    return observed_points.groupBy(cell_x.alias("cell_x"), cell_y.alias("cell_y")).agg(
        F.count("*").alias("point_count"),
        F.avg("max_settlement").alias("mean_mm"),
        (F.var_pop("max_settlement") * F.count("*")).alias("scatter"),
    )


def fit_variogram(cells: DataFrame, cells_per_degree: int) -> Variogram:
    """Fit the variogram to the within-cell variance and the semivariances between nearby cells."""
    pooled_variance = F.try_divide(F.sum("scatter"), F.sum(F.col("point_count") - 1))
    moments = cells.agg(F.avg("mean_mm"), F.var_pop("mean_mm"), pooled_variance).first()
    mean, between_cell_variance, nugget = (value or 0.0 for value in moments)
    # Floor the nugget at the squared reading resolution (0.01 mm). This also keeps the kriging system non-singular.
    nugget = max(nugget, 1e-4)
    lags = sorted(_semivariances(cells, nugget, cells_per_degree).collect())
    pair_counts, distances, semivariances = np.array(lags).reshape(-1, 3).T

    cell_size_m = _cell_size_m(cells_per_degree)
    if not len(pair_counts):
        return Variogram(
            mean, max(between_cell_variance, nugget), float(cell_size_m), nugget
        )
    ranges = cell_size_m * np.geomspace(0.25, 4 * _NEAR_CELLS, 64)
    unit_models = 1 - np.exp(-distances / ranges[:, None])
    sills = np.maximum(
        (pair_counts * unit_models)
        @ semivariances
        / (pair_counts * unit_models**2).sum(axis=1),
        1e-4,
    )
    best_index = np.argmin(
        (sills[:, None] * unit_models - semivariances) ** 2 @ pair_counts
    )
    return Variogram(mean, float(sills[best_index]), float(ranges[best_index]), nugget)


def _semivariances(cells: DataFrame, nugget: float, cells_per_degree: int) -> DataFrame:
    """Compute the pair count, mean distance and empirical semivariance for each of 24 cell offsets."""
    directions = ((1, 0), (0, 1), (1, 1), (1, -1))
    offsets = F.lit(
        [
            [east * n, north * n]
            for east, north in directions
            for n in range(1, _NEAR_CELLS + 1)
        ]
    )
    ecef_cells = _with_centres(cells, cells_per_degree).withColumns(
        geodesy.to_ecef("lon", "lat")
    )
    neighbour_columns = (
        f"{name} AS near_{name}" for name in (*AXES, "mean_mm", "point_count")
    )
    noise = nugget / F.col("point_count") + nugget / F.col("near_point_count")
    return (
        ecef_cells.withColumn("step", F.explode(offsets))
        .withColumn(
            "cell_x", _wrap_cell_x(F.expr("cell_x + step[0]"), cells_per_degree)
        )
        .withColumn("cell_y", F.expr("cell_y + step[1]"))
        .join(
            ecef_cells.selectExpr("cell_x", "cell_y", *neighbour_columns),
            ["cell_x", "cell_y"],
        )
        .groupBy("step")
        .agg(
            F.count("*"),
            F.avg(geodesy.chord_m()),
            F.avg((F.expr("pow(mean_mm - near_mean_mm, 2)") - noise) / 2),
        )
        .drop("step")
    )


def _interpolate_section_cells(
    statistics: DataFrame, cells_per_degree: int, max_gap_m: float
) -> DataFrame:
    """Linearly interpolate cells between consecutive points of a section, at most ``_MARGIN_CELLS`` apart."""
    points = on_sections(add_cartesian_coordinates(statistics)).select(
        "section_code", "metres", "point_name", "x_coord", "y_coord", *AXES
    )
    ordered_points = add_global_row_number(
        points, ["section_code", "metres", "point_name"], "place"
    )
    next_points = ordered_points.selectExpr(
        "section_code",
        "place - 1 AS place",
        *(f"{name} AS near_{name}" for name in ("x_coord", "y_coord", *AXES)),
    )
    dlon = F.expr("pmod(near_x_coord - x_coord + 180, 360) - 180")
    dlat = F.expr("near_y_coord - y_coord")
    num_steps = F.floor(F.hypot(dlon, dlat) * cells_per_degree / _MARGIN_CELLS) + 1
    segments = ordered_points.join(next_points, ["section_code", "place"]).filter(
        geodesy.chord_m() <= max_gap_m
    )
    coords = (
        F.col(name) + delta * F.col("step") / num_steps
        for name, delta in (("x_coord", dlon), ("y_coord", dlat))
    )
    samples = segments.withColumn("step", F.explode(F.sequence(F.lit(0), num_steps)))
    return samples.select(
        *(F.floor(degrees * cells_per_degree).cast("int") for degrees in coords)
    )


def _replicate_to_tiles(
    cells: DataFrame, halo_cells: int, cells_per_degree: int
) -> DataFrame:
    """Replicate each cell to all tiles within ``halo_cells``, with ``east``/``north`` offsets from the tile origin."""
    for axis, offset_name in (("x", "east"), ("y", "north")):
        first, last = (
            F.floor((F.col(f"cell_{axis}") + shift) / _TILE_CELLS)
            for shift in (-halo_cells, halo_cells)
        )
        origin = F.col("tile") * _TILE_CELLS
        cells = cells.withColumn("tile", F.explode(F.sequence(first, last)))
        cells = cells.withColumns(
            {f"tile_{axis}": origin, offset_name: F.col(f"cell_{axis}") - origin}
        )
    return cells.withColumn("tile_x", _wrap_cell_x(F.col("tile_x"), cells_per_degree))


def _aggregate_tile_inputs(tiled_cells: DataFrame) -> DataFrame:
    """Keep each tile's nearby cells and average distant ones into blocks. ``noise`` is a fraction of the nugget."""
    is_near = F.expr(
        f"least(east, north) >= -{_NEAR_CELLS} AND greatest(east, north) < {_TILE_CELLS + _NEAR_CELLS}"
    )
    block_size = F.when(is_near, 1).otherwise(_BLOCK_CELLS)
    block_key = (
        (F.floor(F.col(name) / block_size) * block_size).alias(f"block_{name}")
        for name in ("east", "north")
    )
    return tiled_cells.groupBy(*_TILE_KEY, *block_key).agg(
        *(F.avg(name).alias(name) for name in ("east", "north", "mean_mm")),
        F.sum("point_count").alias("point_count"),
        F.expr("avg(1 / point_count) / count(*) AS noise"),
    )


def _make_tile_solver(
    variogram: Variogram, cells_per_degree: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that runs simple kriging on one tile, in the local tangent plane at the tile's centre."""
    mean, sill, range_m, nugget = astuple(variogram)
    cell_size_m = _cell_size_m(cells_per_degree)
    cells_per_180 = 180 * cells_per_degree

    def solve_tile(observations: pd.DataFrame) -> pd.DataFrame:
        origin_x = observations["tile_x"].iloc[0]
        origin_y = observations["tile_y"].iloc[0]
        observations = observations.dropna().sort_values(["east", "north"])
        scale = cell_size_m * np.array(
            [
                abs(
                    np.cos(np.radians((origin_y + _TILE_CELLS / 2) / cells_per_degree))
                ),
                1.0,
            ]
        )
        sources = observations[["east", "north"]].to_numpy()
        counts = observations["point_count"].to_numpy(np.int64)
        targets = np.indices((_TILE_CELLS, _TILE_CELLS)).reshape(2, -1).T
        targets = targets[np.abs(origin_y + targets[:, 1] + 0.5) < cells_per_180 / 2]

        def covariance(cells: np.ndarray) -> np.ndarray:
            east, north = (sources * scale).T[:, :, None] - (cells * scale).T[:, None]
            return sill * np.exp(-np.sqrt(east**2 + north**2) / range_m)

        cross_cov = covariance(targets)
        weights = np.linalg.solve(
            covariance(sources) + np.diag(nugget * observations["noise"].to_numpy()),
            cross_cov,
        )
        return pd.DataFrame(
            {
                "cell_x": (origin_x + targets[:, 0] + cells_per_180)
                % (2 * cells_per_180)
                - cells_per_180,
                "cell_y": origin_y + targets[:, 1],
                "point_count": (targets[:, None] == sources).all(axis=2) @ counts,
                "estimate_mm": mean
                + (observations["mean_mm"].to_numpy() - mean) @ weights,
                "std_error_mm": np.sqrt(
                    np.maximum(sill - (weights * cross_cov).sum(axis=0), 0)
                ),
            }
        )

    return solve_tile


def _cell_size_m(cells_per_degree: int) -> float:
    return math.radians(1 / cells_per_degree) * geodesy.EQUATORIAL_RADIUS_M


def _with_centres(cells: DataFrame, cells_per_degree: int) -> DataFrame:
    lon, lat = ((F.col(name) + 0.5) / cells_per_degree for name in ("cell_x", "cell_y"))
    return cells.withColumns({"lon": lon, "lat": lat})


def _wrap_cell_x(cell_x: Column, cells_per_degree: int) -> Column:
    """Wrap ``cell_x`` at the antimeridian so that its longitude is in [-180, 180)."""
    cells_per_180 = 180 * cells_per_degree
    return F.pmod(cell_x + cells_per_180, 2 * cells_per_180) - cells_per_180
