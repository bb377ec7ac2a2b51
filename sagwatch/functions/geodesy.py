"""Distances in metres on the WGS84 ellipsoid.

Positions are converted once to Earth-centred, Earth-fixed (ECEF) columns ``x``, ``y`` and ``z``. This avoids
per-pair trigonometry for chords and short geodesics, and special cases for the poles and the antimeridian.
The distance functions measure from ``x, y, z`` to ``near_x, near_y, near_z`` in the same row.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_M = EQUATORIAL_RADIUS_M * (1 - FLATTENING)
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
SMALLEST_CURVATURE_RADIUS_M = EQUATORIAL_RADIUS_M * (1 - ECCENTRICITY_SQUARED)

# Upper bound on the geodesic distance between any two points.
HALF_MERIDIAN_M = 20_003_932.0

# Up to this distance, the circular-arc approximation using local curvature is accurate to 0.1 mm.
SHORT_LINE_M = 200_000.0

AXES = ("x", "y", "z")

_A, _B, _F, _E2 = (
    f"{value!r}D"
    for value in (EQUATORIAL_RADIUS_M, POLAR_RADIUS_M, FLATTENING, ECCENTRICITY_SQUARED)
)
_SECOND_E2 = f"{ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED)!r}D"
_CHORD_SQUARED = (
    "("
    + " + ".join(f"({axis} - near_{axis}) * ({axis} - near_{axis})" for axis in AXES)
    + ")"
)
_BISECTIONS = 80


def is_valid_coordinate(lon_col: str, lat_col: str) -> Column:
    """Check that longitude and latitude, in degrees, are in range. Nulls follow SQL three-valued logic."""
    return F.expr(
        f"{lon_col} >= -180 AND {lon_col} <= 180 AND {lat_col} >= -90 AND {lat_col} <= 90"
    )


def to_ecef(lon_col: str, lat_col: str, prefix: str = "") -> dict[str, Column]:
    """Convert longitude and latitude, in degrees, to ECEF columns ``x``, ``y`` and ``z``.

    Equivalent positions (longitude 180 and -180, any longitude at a pole) map to identical coordinates.
    """
    lon_rad = f"radians(CASE WHEN abs({lat_col}) = 90 THEN 0 WHEN {lon_col} = -180 THEN 180 ELSE {lon_col} END)"
    sin_lat = f"sin(radians({lat_col}))"
    cos_lat = f"cos(radians({lat_col}))"
    prime_vertical_radius = f"{_A} / sqrt(1 - {_E2} * {sin_lat} * {sin_lat})"
    return {
        f"{prefix}x": F.expr(f"{prime_vertical_radius} * {cos_lat} * cos({lon_rad})"),
        f"{prefix}y": F.expr(f"{prime_vertical_radius} * {cos_lat} * sin({lon_rad})"),
        f"{prefix}z": F.expr(f"{prime_vertical_radius} * (1 - {_E2}) * {sin_lat}"),
    }


def chord_m() -> Column:
    """Return the chord length (3D Euclidean distance), a lower bound on the geodesic distance."""
    return F.expr(f"sqrt({_CHORD_SQUARED})")


def safe_chord_threshold(distance_m: float) -> float:
    """Return a chord length up to which the geodesic distance is guaranteed to be at most ``distance_m``."""
    diameter = 2 * SMALLEST_CURVATURE_RADIUS_M
    return diameter * math.sin(min(distance_m / diameter, 1.0)) - 1e-6


def geodesic_m(max_distance_m: float = HALF_MERIDIAN_M) -> Column:
    """Return the geodesic distance: the length of the shortest path on the ellipsoid.

    Set ``max_distance_m`` to the largest distance of interest. If it is at most ``SHORT_LINE_M``, the
    expression is plain arithmetic and stays within whole-stage code generation.
    """
    if max_distance_m <= SHORT_LINE_M:
        return F.expr(_short_geodesic_sql())
    return F.when(chord_m() > SHORT_LINE_M, F.expr(_long_geodesic_sql())).otherwise(
        F.expr(_short_geodesic_sql())
    )


def _short_geodesic_sql() -> str:
    """Build SQL for a circular-arc approximation, using the ellipsoid's curvature along the chord at its midpoint."""
    scaled_chord_sq = f"({_CHORD_SQUARED} + {_SECOND_E2} * (z - near_z) * (z - near_z))"
    latitude_factor = (
        f"(1 + {_SECOND_E2} * (z + near_z) * (z + near_z) / (4 * {_B} * {_B}))"
    )
    angle_sq = f"({scaled_chord_sq} * {scaled_chord_sq} / ({_A} * {_A} * {latitude_factor} * ({_CHORD_SQUARED} + 1e-30D)))"
    return (
        f"sqrt({_CHORD_SQUARED}) * (1 + {angle_sq} * (1D / 24 + {angle_sq} * 3 / 640))"
    )


def _long_geodesic_sql() -> str:
    """Build SQL that solves the inverse geodesic problem by bisection on the initial azimuth.

    With the endpoints ordered and reflected as in Karney, "Algorithms for geodesics" (2013), the longitude
    difference increases monotonically with the azimuth, so the search also converges for antipodal points.
    The longitude and distance series are from Vincenty (1975). ``turn`` is the azimuth minus 90 degrees.
    """
    endpoints = {
        "sin1": f"-greatest(abs(z) / {_B}, abs(near_z) / {_B}, 1e-12D)",
        "cos1": f"least(hypot(x, y), hypot(near_x, near_y)) / {_A}",
        "sin2": f"-sign(z * near_z) * least(abs(z), abs(near_z)) / {_B}",
        "lon": "abs(atan2(x * near_y - y * near_x, x * near_x + y * near_y))",
    }
    vincenty_c = f"({_F} / 16 * g.tilt * (4 + {_F} * (4 - 3 * g.tilt)))"
    delta_lon = f"""
        g.sphere_lon - (1 - {vincenty_c}) * {_F} * h.east
        * (g.arc + {vincenty_c} * sin(g.arc) * (g.mid + {vincenty_c} * cos(g.arc) * (2 * g.mid * g.mid - 1)))"""
    coefficients = {
        "scale": "1 + u.k / 16384 * (4096 + u.k * (-768 + u.k * (320 - 175 * u.k)))",
        "wave": "u.k / 1024 * (256 + u.k * (-128 + u.k * (74 - 47 * u.k)))",
    }
    distance = _bind_struct(
        "u",
        {"k": f"g.tilt * {_SECOND_E2}"},
        _bind_struct(
            "s",
            coefficients,
            f"""
        {_B} * s.scale * (g.arc - s.wave * sin(g.arc) * (g.mid + s.wave / 4 * (
            cos(g.arc) * (2 * g.mid * g.mid - 1)
            - s.wave / 6 * g.mid * (4 * sin(g.arc) * sin(g.arc) - 3) * (4 * g.mid * g.mid - 3))))""",
        ),
    )
    return _bind_struct(
        "e",
        endpoints,
        f"""
        aggregate(
            sequence(2, {_BISECTIONS}), 0D,
            (turn, step) -> turn + IF({_evaluate_on_geodesic(delta_lon)} < e.lon, pi(), -pi()) / pow(2, step),
            turn -> {_evaluate_on_geodesic(distance)})""",
    )


def _evaluate_on_geodesic(body_sql: str) -> str:
    """Build SQL that evaluates ``body_sql`` for the geodesic ``g`` from the first endpoint of ``e`` with heading ``h``."""
    heading = {
        "east": "cos(turn) * e.cos1",
        "north1": "-sin(turn) * e.cos1",
        "north2": "sqrt(pow(sin(turn) * e.cos1, 2) + (e.sin1 - e.sin2) * (e.sin1 + e.sin2))",
    }
    geodesic = {
        "arc": "atan2(e.sin2, h.north2) - atan2(e.sin1, h.north1)",
        "mid": "cos(atan2(e.sin2, h.north2) + atan2(e.sin1, h.north1))",
        "sphere_lon": "atan2(h.east * e.sin2, h.north2) - atan2(h.east * e.sin1, h.north1)",
        "tilt": "1 - h.east * h.east",
    }
    return _bind_struct("h", heading, _bind_struct("g", geodesic, body_sql))


def _bind_struct(name: str, fields: dict[str, str], body_sql: str) -> str:
    """Build SQL that evaluates ``fields`` once and binds them as the struct ``name`` within ``body_sql``."""
    fields_sql = ", ".join(f"{value} AS {field}" for field, value in fields.items())
    return f"transform(array(struct({fields_sql})), {name} -> {body_sql})[0]"
