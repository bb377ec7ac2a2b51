"""Fixed-point arithmetic on millimetre values.

Readings are decimals stored as doubles, and their means often fall exactly on a rounding tie such as
32.845. A floating-point sum could round either way depending on row order. Values are therefore summed
as integer multiples of 10^-9 mm in a 38-digit decimal, which is exact regardless of row count or
partitioning. Out-of-range values are summed separately as doubles so that overflow cannot fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_MM = 1e9

# 1,000 km.
_MAX_FIXED_POINT_MM = 1e9


def to_units(value: Column) -> Column:
    return F.rint(value * UNITS_PER_MM)


def from_units(units: Column) -> Column:
    return units / UNITS_PER_MM


def summands(value: Column) -> dict[str, Column]:
    """Split a value for multi-stage sums: fixed-point ``units``, or the raw value in ``absurd`` if out of range."""
    is_out_of_range = F.abs(value) >= _MAX_FIXED_POINT_MM
    units = (
        F.when(is_out_of_range, 0.0)
        .otherwise(to_units(value))
        .cast("bigint")
        .cast("decimal(38, 0)")
    )
    return {"units": units, "absurd": F.when(is_out_of_range, value).otherwise(0.0)}


def mean_of_sums(units_sum: Column, out_of_range_sum: Column, count: Column) -> Column:
    """Return the mean in millimetres, or null if the count is 0. Truncating toward zero never crosses a rounding tie."""
    count = F.nullif(count, F.lit(0))
    return (
        from_units(F.call_function("div", units_sum, count)) + out_of_range_sum / count
    )


def exact_sum(value: Column) -> Column:
    """Aggregate function: return the sum of the non-null values."""
    units_sum, out_of_range_sum = map(F.sum, summands(value).values())
    return from_units(units_sum.cast("double")) + out_of_range_sum


def exact_mean(value: Column) -> Column:
    """Aggregate function: return the mean of the non-null values."""
    return mean_of_sums(*map(F.sum, summands(value).values()), F.count(value))


def series_mean(value: Column) -> Column:
    """Compute a cheaper ``exact_mean`` for one point's readings, exact while their sum is below nine million mm."""
    return F.try_divide(F.sum(to_units(value)), F.count(value) * UNITS_PER_MM)


def exact_difference(value: Column, other: Column) -> Column:
    return from_units(to_units(value) - to_units(other))


def round_mm(value: Column) -> Column:
    """Round the double's decimal representation to two places, half away from zero."""
    return F.round(value, 2)


def format_one_decimal(value: Column) -> Column:
    """Format to one decimal place, e.g. ``37.65`` as ``37.7``. Never produces ``-0.0``."""
    return F.when(value.isNotNull(), F.format_string("%.1f", F.round(value, 1)))


def format_trimmed_decimal(value: Column) -> Column:
    """Format to two decimal places and strip at most one trailing zero: ``27.26``, ``27.6``, ``45.0``."""
    return F.when(
        value.isNotNull(), F.regexp_replace(F.format_string("%.2f", value), "0$", "")
    )
