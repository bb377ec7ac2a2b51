"""Shared helpers for reading job inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sagwatch.operators.summary import compute_point_statistics
from sagwatch.plans.imports import Delivery
from sagwatch.sources.inputs import read_points, read_readings, read_table, table_path
from sagwatch.sources.scratch import new_scratch_path
from sagwatch.sources.warehouse import Warehouse


def read_stored_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the points and readings tables."""
    return read_points(spark, data_dir), read_readings(spark, data_dir)


def read_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point with summary statistics for its readings."""
    return compute_point_statistics(*read_stored_tables(spark, data_dir))


def read_delivery(spark: SparkSession, data_dir: str, table_name: str) -> Delivery:
    return Delivery(
        read_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the stored tables in ``data_dir``."""
    return Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        *read_stored_tables(spark, data_dir)
    )
