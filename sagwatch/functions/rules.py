"""Monitoring rules: risk levels, the rate alert threshold and the reading schedule."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rates are in millimetres per period.
WATCH_RATE_MM = 5.0
RATE_FLOOR_MM = 0.1

# Survey status labels for rates below the alert threshold ("normal") and at or above it ("needs attention").
RATE_NORMAL = "正常"
RATE_WATCH = "需关注"


@dataclass(frozen=True)
class RiskRule:
    """Inclusive cumulative settlement thresholds for classifying a point as medium or high risk."""

    medium_mm: float = 45
    high_mm: float = 50

    def __post_init__(self) -> None:
        if self.medium_mm > self.high_mm:
            raise ValueError(
                f"medium threshold {self.medium_mm} lies above high threshold {self.high_mm}"
            )

    def level(self, settlement: Column) -> Column:
        """Classify settlement as ``high``, ``medium`` or ``low`` risk. Null maps to ``low``."""
        return (
            F.when(self.is_high(settlement), "high")
            .when(self.at_risk(settlement), "medium")
            .otherwise("low")
        )

    def at_risk(self, settlement: Column) -> Column:
        return settlement >= self.medium_mm

    def is_medium(self, settlement: Column) -> Column:
        return self.at_risk(settlement) & ~self.is_high(settlement)

    def is_high(self, settlement: Column) -> Column:
        return settlement >= self.high_mm


@dataclass(frozen=True)
class Calendar:
    """Reading schedule with ``periods`` due dates spaced ``period_days`` days apart (not calendar months)."""

    start: dt.date = dt.date(2024, 1, 1)
    periods: int = 12
    period_days: int = 30

    def __post_init__(self) -> None:
        if self.periods < 1 or self.period_days < 1:
            raise ValueError("a calendar needs at least one period of at least one day")

    def each_period(self) -> Column:
        """Explode into one row per period, numbered from 1."""
        return F.explode(F.sequence(F.lit(1), F.lit(self.periods)))

    def due_date(self, period: Column) -> Column:
        return F.date_add(
            F.lit(self.start), ((period - 1) * self.period_days).cast("int")
        )

    def days_since_start(self, date: Column) -> Column:
        return F.datediff(date, F.lit(self.start))


def rate_status(rate: Column, threshold: float = WATCH_RATE_MM) -> Column:
    """Return the status label for a rate, or null if the rate is null."""
    return F.when(rate < threshold, RATE_NORMAL).when(rate >= threshold, RATE_WATCH)


def floored_rate(rate: Column, floor: float = RATE_FLOOR_MM) -> Column:
    """Clamp the rate to a minimum of ``floor``. Unlike ``greatest``, this preserves nulls."""
    return F.when(rate < floor, floor).otherwise(rate)
