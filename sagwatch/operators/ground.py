"""Spatial settlement analysis: neighbourhood comparison, interpolation and clustering.

Inputs come from ``compute_point_statistics``. Co-located points are merged into one site before any
distance join, so duplicate positions add no join cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.functions import millimetres as mm
from sagwatch.functions.geodesy import AXES
from sagwatch.functions.rules import RiskRule
from sagwatch.operators.components import with_component_totals
from sagwatch.operators.joins import lookup_join
from sagwatch.operators.neighbours import DEFAULT_RADIUS_M
from sagwatch.operators.proximity import (
    clique_cell_indexes,
    add_cartesian_coordinates,
    join_within_radius,
    join_neighbour_groups,
)
from sagwatch.operators.summary import filter_observed
from sagwatch.sources.scratch import checkpoint


def neighbourhood_contrast(
    statistics: DataFrame,
    radius_m: float = DEFAULT_RADIUS_M,
    rule: RiskRule = RiskRule(),
) -> DataFrame:
    """Compare each observed point's maximum with the mean of the other observed points within the radius.

    A large ``excess_mm`` indicates a local fault; a high mean indicates area-wide subsidence.
    """
    maximum = F.col("max_settlement")
    metrics = {
        "points": F.lit(1),
        "high": rule.is_high(maximum).cast("int"),
        **mm.summands(maximum),
    }
    located = checkpoint(
        add_cartesian_coordinates(filter_observed(statistics)).select(
            "point_name", "max_settlement", *AXES
        )
    )
    sites = checkpoint(
        located.groupBy(*AXES).agg(
            *(F.sum(expr).alias(name) for name, expr in metrics.items())
        )
    )
    neighbourhood_totals = checkpoint(
        join_neighbour_groups(sites, radius_m, dict.fromkeys(metrics, F.sum))
        .groupBy(*AXES)
        .agg(*(F.sum(f"near_{name}").alias(name) for name in metrics))
    )
    count, high_count, unit_sum, out_of_range = (
        F.col(name) - expr for name, expr in metrics.items()
    )
    return (
        lookup_join(
            located, neighbourhood_totals, AXES, "inner", spread_by="point_name"
        )
        .select(
            "point_name",
            "max_settlement",
            count.alias("neighbour_count"),
            high_count.alias("high_neighbours"),
            mm.round_mm(mm.mean_of_sums(unit_sum, out_of_range, count)).alias(
                "neighbour_mean"
            ),
        )
        .withColumn("excess_mm", mm.exact_difference(maximum, F.col("neighbour_mean")))
    )


def estimate_unobserved(
    statistics: DataFrame, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Estimate each unobserved point from the maxima within the radius, weighted by inverse squared distance.

    Distances are clamped to at least one metre, so a co-located point does not get an infinite weight.
    """
    located = checkpoint(
        add_cartesian_coordinates(statistics).selectExpr(
            "point_name", "unrounded_max AS value", *AXES
        )
    )
    unobserved = located.filter("value IS NULL")
    observed_sites = (
        located.filter("value IS NOT NULL")
        .groupBy(*AXES)
        .agg(
            *(
                F.expr(f"{agg_name}(value) AS {agg_name}")
                for agg_name in ("count", "sum", "min", "max")
            )
        )
    )
    weight = "pow(greatest(distance_m, 1), -2)"
    weighted_mean = F.expr(f"sum(near_sum * {weight}) / sum(near_count * {weight})")
    # Clamp to the input range, since rounding error could push the mean of equal values just outside it.
    estimate = F.greatest(F.min("near_min"), F.least(F.max("near_max"), weighted_mean))
    estimates = checkpoint(
        join_within_radius(
            unobserved.select(*AXES).distinct(), observed_sites, radius_m
        )
        .groupBy(*AXES)
        .agg(F.sum("near_count").alias("source_count"), estimate.alias("estimated_mm"))
    )
    estimated = lookup_join(unobserved, estimates, AXES, "left", spread_by="point_name")
    return estimated.select("point_name", "source_count", "estimated_mm").fillna(
        0, "source_count"
    )


def grid_cell_index(coord_col: str, cells_per_degree: int) -> Column:
    """Return ``floor(coord_col * cells_per_degree)`` with decimal semantics: 32.05 maps to 3205, not 3204."""
    nearest_edge = f"rint({coord_col} * {cells_per_degree})"
    return F.expr(
        f"int({nearest_edge}) - int({coord_col} < {nearest_edge} / {cells_per_degree})"
    )


def settlement_grid(
    statistics: DataFrame, cells_per_degree: int = 100, rule: RiskRule = RiskRule()
) -> DataFrame:
    """Aggregate point counts, risk and settlement per non-empty grid cell for a heat map."""
    maximum = F.col("max_settlement")
    return (
        add_cartesian_coordinates(statistics)
        .groupBy(
            *(
                grid_cell_index(f"{axis}_coord", cells_per_degree).alias(f"cell_{axis}")
                for axis in "xy"
            )
        )
        .agg(
            F.count("*").alias("point_count"),
            F.count(maximum).alias("observed_points"),
            F.count_if(rule.at_risk(maximum)).alias("at_risk_points"),
            mm.round_mm(mm.exact_mean(maximum)).alias("mean_mm"),
            F.max(maximum).alias("peak_mm"),
        )
    )


def subsidence_zones(
    statistics: DataFrame,
    radius_m: float = DEFAULT_RADIUS_M,
    rule: RiskRule = RiskRule(),
) -> DataFrame:
    """Cluster medium- and high-risk points into connected components, linking points within ``radius_m``.

    All points in a small enough cell are connected, so the graph uses cells as nodes. This limits each node
    to a few dozen edges regardless of point density. A zone is named after its smallest point name.
    """
    cell_cols = clique_cell_indexes(radius_m)
    near_cell_cols = [f"near_{name}" for name in cell_cols]
    src_node = F.concat_ws(" ", *cell_cols).alias("node")
    dst_node = F.concat_ws(" ", *near_cell_cols).alias("other")

    at_risk = add_cartesian_coordinates(
        statistics.filter(rule.at_risk(F.col("max_settlement")))
    )
    at_risk = checkpoint(
        at_risk.select("point_name", "max_settlement", *AXES).withColumns(cell_cols)
    )
    sites = checkpoint(at_risk.select(*AXES, *cell_cols).distinct())
    edges = (
        join_neighbour_groups(sites, radius_m, dict.fromkeys(cell_cols, F.min))
        .select(*cell_cols, *near_cell_cols)
        .distinct()
    )
    zone_aggs = [
        F.min("point_name").alias("zone_name"),
        F.count("*").alias("zone_points"),
        F.max("max_settlement").alias("zone_peak_mm"),
    ]
    members = at_risk.select("point_name", "max_settlement", src_node)
    return with_component_totals(
        members, edges.select(src_node, dst_node), zone_aggs, "point_name"
    ).drop("max_settlement")
