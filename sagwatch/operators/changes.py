"""Change detection for merging an incoming delivery into the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.functions import geodesy
from sagwatch.functions.millimetres import round_mm
from sagwatch.functions.rules import RiskRule
from sagwatch.operators.cleaning import POINT_FEED
from sagwatch.operators.screening import registered, unregistered
from sagwatch.schemas import POINT_VALUES, READING_KEY, READING_VALUES, WGS84_SRID

# Upsert outcomes for an incoming reading.
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def point_geometry() -> Column:
    """Return the point's position as ``struct<lon, lat, srid>``, or null if either coordinate is null."""
    geometry_sql = f"struct(x_coord AS lon, y_coord AS lat, {WGS84_SRID} AS srid)"
    return F.expr(
        f"CASE WHEN x_coord IS NOT NULL AND y_coord IS NOT NULL THEN {geometry_sql} END"
    )


def compare_readings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add the matching ``stored`` row (as a struct) and the upsert ``outcome`` to each incoming reading."""
    non_key_columns = [name for name in stored.columns if name not in READING_KEY]
    stored_by_key = stored.select(
        *READING_KEY, F.struct(*non_key_columns).alias("stored")
    )
    is_unchanged = F.expr(
        " AND ".join(f"{name} <=> stored.{name}" for name in READING_VALUES)
    )
    outcome = (
        F.when(F.isnull("stored"), INSERTED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )
    return incoming.join(stored_by_key, list(READING_KEY), "left").withColumn(
        "outcome", outcome
    )


def risk_changes(
    stored: DataFrame,
    incoming: DataFrame,
    points: DataFrame,
    rule: RiskRule = RiskRule(),
) -> DataFrame:
    """Return the registered points whose risk level an upsert would change.

    An incoming null overwrites the stored value, so it can also lower the level.
    """
    old = stored.selectExpr(*READING_KEY, "cumulative_settlement AS old")
    new = incoming.selectExpr(
        *READING_KEY, "cumulative_settlement AS new", "true AS delivered"
    )
    maxima = (
        old.join(new, list(READING_KEY), "full")
        .groupBy("point_name")
        .agg(
            round_mm(F.max("old")).alias("old_max"),
            round_mm(F.expr("max(if(delivered, new, old))")).alias("new_max"),
        )
    )
    risk_levels = {
        "old_risk": rule.level(F.col("old_max")),
        "new_risk": rule.level(F.col("new_max")),
    }
    return registered(
        maxima.withColumns(risk_levels).filter("old_risk != new_risk"), points
    )


def register_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the points that a cleaned delivery adds, removes or changes, and how far each changed point moved."""
    old = stored.select("point_name", F.struct(*POINT_VALUES).alias("old"))
    new = incoming.select("point_name", F.struct(*POINT_VALUES).alias("new"))
    old_coords = ("old.x_coord", "old.y_coord")
    new_coords = ("new.x_coord", "new.y_coord")
    is_matched = F.expr("old IS NOT NULL AND new IS NOT NULL")
    changed_columns = [
        F.when(F.expr(f"old.{name} IS DISTINCT FROM new.{name}"), name)
        for name in POINT_VALUES
    ]
    return (
        old.join(new, "point_name", "full")
        .filter("old IS DISTINCT FROM new")
        .withColumns(
            geodesy.to_ecef(*old_coords) | geodesy.to_ecef(*new_coords, prefix="near_")
        )
        .select(
            "point_name",
            F.when(is_matched, "changed")
            .when(F.isnull("old"), "added")
            .otherwise("removed")
            .alias("change_type"),
            F.when(is_matched, F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            F.when(
                geodesy.is_valid_coordinate(*old_coords)
                & geodesy.is_valid_coordinate(*new_coords),
                geodesy.geodesic_m(),
            ).alias("moved_m"),
        )
    )


def flag_listed_points(
    df: DataFrame, point_names: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true if the row's ``point_name`` appears in ``point_names``."""
    lookup = (
        point_names.select("point_name").distinct().withColumn(flag_column, F.lit(True))
    )
    return df.join(lookup, "point_name", "left").withColumn(
        flag_column, F.isnotnull(flag_column)
    )


def find_orphaned_series(
    readings: DataFrame, points: DataFrame, point_lines: DataFrame
) -> DataFrame:
    """Return the series whose point is no longer registered.

    ``had_feed_line`` distinguishes points dropped during cleaning from points missing from the delivery.
    """
    series = readings.groupBy("point_name").agg(
        F.count("*").alias("reading_count"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    incoming_names = point_lines.select(
        POINT_FEED.read("point_name").alias("point_name")
    )
    return flag_listed_points(
        unregistered(series, points), incoming_names, "had_feed_line"
    )
