"""Radius and nearest-neighbour searches. Points with null or out-of-range coordinates are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sagwatch.functions.geodesy import AXES, SMALLEST_CURVATURE_RADIUS_M
from sagwatch.operators.joins import lookup_join
from sagwatch.operators.proximity import (
    filter_by_distance,
    add_cartesian_coordinates,
    join_within_radius,
    join_within_anchor_radius,
)
from sagwatch.sources.scratch import checkpoint

DEFAULT_RADIUS_M = 500.0


def points_near(
    points: DataFrame, point_name: str, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Return the other points within the radius of a point, nearest first, or no rows for an unknown name.

    Filtering uses the exact distance; ``distance_m`` is rounded to centimetres afterwards.
    """
    located = add_cartesian_coordinates(points)
    anchor = located.filter(F.col("point_name") == point_name).select(
        *AXES
    ).first() or dict.fromkeys(AXES)
    pairs = located.filter(F.col("point_name") != point_name).withColumns(
        {f"near_{axis}": F.lit(anchor[axis]).cast("double") for axis in AXES}
    )
    neighbours = filter_by_distance(pairs, F.lit(radius_m), radius_m)
    return neighbours.select(
        "point_name", "chainage", _rounded_distance_m().alias("distance_m")
    ).orderBy("distance_m", "point_name")


def answer_radius_requests(
    requests: DataFrame, points: DataFrame, default_radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Run the ``points_near`` search for a table of requests, each with a point and an optional ``radius_m``."""
    located = add_cartesian_coordinates(points).select("point_name", "chainage", *AXES)
    queries = requests.select("request_id", "point_name", "radius_m").fillna(
        default_radius_m, "radius_m"
    )
    anchors = lookup_join(
        queries,
        located.drop("chainage"),
        ["point_name"],
        "inner",
        spread_by="request_id",
    )
    return (
        join_within_anchor_radius(anchors, located)
        .filter(F.col("point_name") != F.col("near_point_name"))
        .select("request_id", "near_point_name", "near_chainage", _rounded_distance_m())
        .toDF("request_id", "point_name", "chainage", "distance_m")
    )


def nearby_pairs(points: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Return every pair of distinct points within the radius, in both directions."""
    located = add_cartesian_coordinates(points).select("point_name", *AXES)
    return (
        join_within_radius(located, located, radius_m)
        .filter(F.col("point_name") != F.col("near_point_name"))
        .select(
            "point_name", F.col("near_point_name").alias("nearby_point"), "distance_m"
        )
    )


def nearest_points(
    points: DataFrame, k: int = 3, max_radius_m: float = 50_000.0
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours, ranked by distance in centimetres and then by name.

    The search runs once per position, within a radius known to contain enough points. Among co-located
    points only the first ``k + 1`` by name can be selected, so the rest are pruned from the candidates.
    """
    located = add_cartesian_coordinates(points).select("point_name", *AXES)
    max_rank = k + 1
    name_window = Window.partitionBy(*AXES).orderBy("point_name")
    targets = checkpoint(
        located.withColumn("place", F.row_number().over(name_window)).filter(
            F.col("place") <= max_rank
        )
    )
    sites = _with_search_radius(
        targets.filter(F.col("place") == 1).select(*AXES), k, max_radius_m
    )

    distance_window = Window.partitionBy(*AXES).orderBy(
        _rounded_distance_m(), "near_point_name"
    )
    candidates = checkpoint(
        join_within_anchor_radius(sites, targets.drop("place"))
        .withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= max_rank)
        .groupBy(*AXES)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "near_point_name", "distance_m"))
            ).alias("shortlist")
        )
    )
    neighbours = F.slice(
        F.filter(
            "shortlist", lambda entry: entry["near_point_name"] != F.col("point_name")
        ),
        1,
        k,
    )
    return (
        lookup_join(located, candidates, AXES, "inner", spread_by="point_name")
        .select("point_name", F.posexplode(neighbours).alias("index", "entry"))
        .select(
            "point_name",
            F.col("index") + 1,
            "entry.near_point_name",
            "entry.distance_m",
        )
        .toDF("point_name", "neighbour_no", "nearby_point", "distance_m")
    )


def _with_search_radius(sites: DataFrame, k: int, max_radius_m: float) -> DataFrame:
    """Add a ``radius_m`` large enough to contain ``k`` other sites, capped at ``max_radius_m``.

    The distances to any ``k`` other sites give an upper bound. Adjacent sites along a space-filling curve
    give a tight one in both dense and sparse regions, regardless of the partition boundaries.
    """
    curve_window = Window.partitionBy("piece").orderBy("curve", *AXES)
    offsets = [offset for offset in range(-2 * k, 2 * k + 1) if offset]
    adjacent_sites = {
        f"site_{n}": F.lag("site", offset).over(curve_window)
        for n, offset in enumerate(offsets)
    }
    squared_chords = (
        " + ".join(f"pow({site}.{axis} - {axis}, 2)" for axis in AXES)
        for site in adjacent_sites
    )
    chord = F.sqrt(F.get(F.array_sort(F.array(*map(F.expr, squared_chords))), k - 1))
    diameter = 2 * SMALLEST_CURVATURE_RADIUS_M
    # The extra centimetre includes every site whose rounded distance ties with the k-th site's.
    radius_bound = diameter * F.asin(chord / diameter) + 0.011
    return (
        sites.withColumn("curve", _z_order())
        .repartitionByRange("curve", *AXES)
        .withColumns({"piece": F.spark_partition_id(), "site": F.struct(*AXES)})
        .withColumns(adjacent_sites)
        .select(
            *AXES, F.least(radius_bound, F.lit(float(max_radius_m))).alias("radius_m")
        )
    )


def _z_order() -> Column:
    """Interleave longitude and latitude at 31 bits each. Parsing binary digits as base 4 spaces out the bits."""
    angles = (F.atan2("y", "x"), F.atan2("z", F.hypot("x", "y")))
    lon_bits, lat_bits = (
        F.conv(F.bin(F.floor((angle + 4) * 2**28)), 4, 10).cast("bigint")
        for angle in angles
    )
    return 2 * lon_bits + lat_bits


def _rounded_distance_m() -> Column:
    return F.round("distance_m", 2)
