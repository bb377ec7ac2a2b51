"""Road layer readers."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sagwatch.operators.roads import as_features, assemble_roads
from sagwatch.schemas import ROADS_SCHEMA

ROAD_FORMATS = ("parquet", "json", "geojson")


def read_road_layer(
    spark: SparkSession,
    path: str,
    file_format: Literal["parquet", "json", "geojson"] = "parquet",
    id_property: str = "osm_id",
) -> DataFrame:
    """Read one row per road, with ``road_id``, ``fclass``, ``name`` and ``vertices`` in WGS84 degrees.

    ``parquet`` may hold polylines or one row per vertex, and ``json`` holds polylines. ``geojson`` is newline-delimited
    GeoJSON, which GIS tools can export from a shapefile; multipart features are exploded to one row per part.
    """
    if file_format == "parquet":
        layer_df = spark.read.parquet(path)
        return layer_df if "vertices" in layer_df.columns else assemble_roads(layer_df)
    if file_format == "json":
        return spark.read.json(path, ROADS_SCHEMA, mode="FAILFAST")
    if file_format != "geojson":
        raise ValueError(
            f"unknown road format {file_format!r}; choose from {', '.join(ROAD_FORMATS)}"
        )
    features_df = read_road_features(spark, path, file_format, id_property)
    return features_df.withColumn("vertices", F.explode_outer("parts")).drop("parts")


def read_road_features(
    spark: SparkSession,
    path: str,
    file_format: Literal["parquet", "json", "geojson"] = "geojson",
    id_property: str = "osm_id",
) -> DataFrame:
    """Like ``read_road_layer``, but return one row per feature, with its polylines in ``parts``.

    GeoJSON may mix LineString and MultiLineString. ``parts`` is null for any other geometry type.
    """
    if file_format != "geojson":
        return as_features(read_road_layer(spark, path, file_format))
    lines_sql = """from_json(
        CASE geometry.type WHEN 'LineString' THEN concat('[', geometry.coordinates, ']')
                           WHEN 'MultiLineString' THEN geometry.coordinates END,
        'array<array<array<double>>>', map('mode', 'FAILFAST'))"""
    vertices_sql = "transform(line, xy -> struct(get(xy, 0) AS lon, get(xy, 1) AS lat))"
    schema = "properties map<string, string>, geometry struct<type: string, coordinates: string>"
    properties = F.col("properties")
    return spark.read.json(path, schema, mode="FAILFAST").select(
        properties[id_property].cast("bigint").alias("road_id"),
        properties["fclass"].alias("fclass"),
        properties["name"].alias("name"),
        F.expr(f"transform({lines_sql}, line -> {vertices_sql}) AS parts"),
    )
