"""Outlier detection for settlement rates, based on each period's interquartile range (IQR) across all points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sagwatch.functions.millimetres import to_units
from sagwatch.operators.joins import lookup_join
from sagwatch.operators.ordering import running_total
from sagwatch.sources.scratch import checkpoint


def compute_period_quartiles(readings: DataFrame) -> DataFrame:
    """Compute the exact quartiles ``q1`` and ``q3`` of each period's rates, at ranks ceil(n/4) and ceil(3n/4).

    A period holds a large share of the table, too much for Spark's exact ``percentile``. Instead, rows
    are counted per distinct rate, and the cumulative counts are computed in parallel.
    """
    rates = readings.filter("period IS NOT NULL AND settlement_rate IS NOT NULL")
    rate_counts = checkpoint(
        rates.groupBy("period", "settlement_rate").agg(F.count("*").alias("readings"))
    )
    period_counts = checkpoint(
        rate_counts.groupBy("period").agg(F.sum("readings").alias("size"))
    )
    ranked = running_total(
        rate_counts, ["period"], ["settlement_rate"], "readings", "last_place"
    )
    return (
        lookup_join(
            ranked, period_counts, ["period"], "inner", spread_by="settlement_rate"
        )
        .groupBy("period")
        .agg(
            F.expr("min(settlement_rate) FILTER (WHERE 4 * last_place >= size) AS q1"),
            F.expr(
                "min(settlement_rate) FILTER (WHERE 4 * last_place >= 3 * size) AS q3"
            ),
        )
    )


def split_outliers(
    readings: DataFrame, iqr_multiplier: float = 3.0
) -> tuple[DataFrame, DataFrame]:
    """Split readings into outliers, with their period's quartiles, and all other readings.

    An outlier's rate is more than ``iqr_multiplier`` IQRs below ``q1`` or above ``q3``. A reading with
    a null period or rate is never an outlier.
    """
    joined = lookup_join(
        readings,
        checkpoint(compute_period_quartiles(readings)),
        ["period"],
        "left",
        spread_by="point_name",
    )
    rate, q1, q3 = (to_units(F.col(name)) for name in ("settlement_rate", "q1", "q3"))
    is_outlier = F.coalesce(
        ~rate.between(q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)),
        F.lit(False),
    )
    return joined.filter(is_outlier).select(
        *readings.columns, "q1", "q3"
    ), joined.filter(~is_outlier).select(readings.columns)
