"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<name>.parquet``.

A warehouse can also be used as the data directory for the points and readings tables.
"""

from pyspark.sql import DataFrame, SparkSession

from sagwatch.schemas import INPUT_TABLES
from sagwatch.sources.warehouse import Warehouse

# Feeds may have missing or extra columns, so their schema is inferred on read and validated during cleaning.
_FEEDS = ("point_feed", "observation_feed")


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``INPUT_TABLES`` by name."""
    return spark.read.load(
        table_path(data_dir, name),
        "parquet",
        None if name in _FEEDS else INPUT_TABLES[name],
    )


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the survey points: one row per point, with a unique ``point_name``."""
    if Warehouse.exists(spark, data_dir):
        return Warehouse(spark, data_dir).points.read()
    return read_table(spark, data_dir, "survey_points")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored readings: one row per point and day."""
    if Warehouse.exists(spark, data_dir):
        return Warehouse(spark, data_dir).readings.read()
    return read_table(spark, data_dir, "settlement_observations")
