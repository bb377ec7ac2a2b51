"""Projection, length and interpolation functions for polylines stored as vertex arrays.

A *path* is an ``array<struct<x, y>>`` of planar coordinates, in projected metres or unprojected degrees.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sagwatch.functions.geodesy import (
    ECCENTRICITY_SQUARED,
    EQUATORIAL_RADIUS_M,
    FLATTENING,
)

DEFAULT_UTM_ZONE = 48

# Approximate conversion factor for lengths in unprojected coordinates.
APPROX_METRES_PER_DEGREE = 111_000

# Krueger's series to the fourth order, from Karney, "Transverse Mercator with an accuracy of a few
# nanometers" (2011), with the UTM scale factor and false easting.
_N = FLATTENING / (2 - FLATTENING)
_SCALED_RADIUS_M = (
    0.9996 * EQUATORIAL_RADIUS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)
_FALSE_EASTING_M = 500_000
_KRUGER_COEFFICIENTS = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)


def central_meridian(zone: int) -> int:
    if not 1 <= zone <= 60:
        raise ValueError(f"UTM zones run from 1 to 60, not {zone}")
    return 6 * zone - 183


def degree_path(vertices: Column) -> Column:
    """Convert an ``array<struct<lon, lat>>`` to a path, dropping vertices with nulls. Null input gives an empty path."""
    valid_vertices = F.filter(
        vertices, lambda vertex: vertex["lon"].isNotNull() & vertex["lat"].isNotNull()
    )
    path = F.transform(
        valid_vertices,
        lambda vertex: F.struct(vertex["lon"].alias("x"), vertex["lat"].alias("y")),
    )
    return F.coalesce(path, F.array())


def utm_path(path_col: str, zone: int = DEFAULT_UTM_ZONE) -> Column:
    """Project the path in ``path_col`` from degrees to eastings and northings in a northern UTM zone."""
    eccentricity = f"{math.sqrt(ECCENTRICITY_SQUARED)!r}D"
    conformal = f"""transform({path_col}, v -> struct(
        radians(v.x - ({central_meridian(zone)})) AS lon,
        sinh(asinh(tan(radians(abs(v.y)))) - {eccentricity} * atanh({eccentricity} * sin(radians(abs(v.y)))))
            * sign(v.y) AS tan_lat))"""
    spherical = f"""transform({conformal}, c -> struct(
        atan2(c.tan_lat, cos(c.lon)) AS xi, atanh(sin(c.lon) / sqrt(1 + c.tan_lat * c.tan_lat)) AS eta))"""
    terms = [
        (f"{coefficient!r}D", 2 * order)
        for order, coefficient in enumerate(_KRUGER_COEFFICIENTS, start=1)
    ]
    easting_series = " + ".join(
        f"{coefficient} * cos({k} * s.xi) * sinh({k} * s.eta)"
        for coefficient, k in terms
    )
    northing_series = " + ".join(
        f"{coefficient} * sin({k} * s.xi) * cosh({k} * s.eta)"
        for coefficient, k in terms
    )
    return F.expr(f"""transform({spherical}, s -> struct(
        {_FALSE_EASTING_M} + {_SCALED_RADIUS_M!r}D * (s.eta + {easting_series}) AS x,
        {_SCALED_RADIUS_M!r}D * (s.xi + {northing_series}) AS y))""")


def segments(path: Column) -> Column:
    """Return the segments between consecutive vertices, each as a start point ``x, y`` and an offset ``dx, dy``."""
    num_segments = F.greatest(F.size(path) - 1, F.lit(0))
    return F.zip_with(
        F.slice(path, 1, num_segments),
        F.slice(path, 2, num_segments),
        lambda start, end: F.struct(
            start["x"].alias("x"),
            start["y"].alias("y"),
            (end["x"] - start["x"]).alias("dx"),
            (end["y"] - start["y"]).alias("dy"),
        ),
    )


def segment_lengths(path: Column) -> Column:
    return F.transform(
        segments(path), lambda segment: F.hypot(segment["dx"], segment["dy"])
    )


def total(lengths: Column) -> Column:
    """Sum an array in ascending order, so that reversing a path gives an identical floating-point result."""
    return F.aggregate(
        F.sort_array(lengths), F.lit(0.0), lambda acc, length: acc + length
    )


def exclusive_prefix_sums(lengths: Column) -> Column:
    """Return the sum of all preceding elements for each element of ``lengths``.

    Appending to an array copies it, so this uses a Hillis-Steele scan with O(log n) steps instead.
    """

    def apply_scan_step(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: F.when(i < offset, x).otherwise(x + sums[i - offset])
        )

    shifted_lengths = F.slice(F.array_prepend(lengths, 0.0), 1, F.size(lengths))
    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(lengths) + 1).cast("int")),
        shifted_lengths,
        apply_scan_step,
    )


def path_length(path: Column) -> Column:
    """Return the total path length: 0.0 for a single vertex, null for an empty path."""
    return F.when(F.size(path) > 0, total(segment_lengths(path)))


def interpolate_along_path(path: Column, lengths: Column, distance: Column) -> Column:
    """Return the point at ``distance`` along a path, given its ``segment_lengths``, clamped to the last vertex."""

    def advance(state: Column, length: Column) -> Column:
        should_advance = ~state["arrived"] & (state["rest"] >= length)
        next_state = _traversal_state(
            state["vertex"] + 1, state["rest"] - length, False
        )
        return F.when(should_advance, next_state).otherwise(
            _traversal_state(state["vertex"], state["rest"], True)
        )

    def interpolate(state: Column) -> Column:
        start = F.get(path, state["vertex"])
        end = F.get(path, state["vertex"] + 1)
        fraction = state["rest"] / F.get(lengths, state["vertex"])
        interpolated = F.struct(
            *(
                (start[axis] + fraction * (end[axis] - start[axis])).alias(axis)
                for axis in "xy"
            )
        )
        return F.when(state["arrived"], interpolated).otherwise(start)

    return F.aggregate(
        lengths, _traversal_state(F.lit(0), distance, False), advance, interpolate
    )


def _traversal_state(
    vertex_index: Column, remaining_distance: Column, is_done: bool
) -> Column:
    return F.struct(
        vertex_index.alias("vertex"),
        remaining_distance.alias("rest"),
        F.lit(is_done).alias("arrived"),
    )
