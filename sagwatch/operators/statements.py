"""Run user-supplied SQL against the points and readings tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def run_statement(
    points: DataFrame,
    readings: DataFrame,
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a parameterised Spark SQL statement against ``survey_points`` and ``settlement_observations``.

    Both are registered as session-scoped temporary views. Each ``:name`` parameter is bound as a typed
    value after parsing, which prevents SQL injection through parameters.
    """
    points.createOrReplaceTempView("survey_points")
    readings.createOrReplaceTempView("settlement_observations")
    return points.sparkSession.sql(statement, args=dict(parameters or {}))
