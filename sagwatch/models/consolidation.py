"""Predict each point's ultimate settlement by fitting ``ultimate - remaining * exp(-days / tau)``."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sagwatch.operators.series import filter_non_null_settlement

_CURVE_COLUMNS = ("ultimate_mm", "remaining_mm", "tau_days", "rmse_mm")
_FIT_SCHEMA = "point_name string, reading_count bigint, " + ", ".join(
    f"{name} double" for name in _CURVE_COLUMNS
)
_GRID_STEPS = 48
_BISECTIONS = 24


def ultimate_settlement(
    readings: DataFrame,
    min_readings: int = 6,
    min_tau_days: float = 30.0,
    max_tau_days: float = 3000.0,
) -> DataFrame:
    """Fit a least-squares curve for each point with at least ``min_readings`` non-null readings.

    Days are counted from the point's first non-null reading. A series has at most one value per day,
    so it is small enough to collect into a single row.
    """
    reading = F.struct(F.unix_date("obs_date").alias("day"), "cumulative_settlement")
    series = (
        filter_non_null_settlement(readings)
        .groupBy("point_name")
        .agg(F.sort_array(F.collect_list(reading)).alias("series"))
        .filter(F.size("series") >= min_readings)
        .select(
            "point_name",
            F.col("series.day").alias("days"),
            F.col("series.cumulative_settlement").alias("values"),
        )
    )
    return series.mapInArrow(
        _make_curve_fitter(min_tau_days, max_tau_days), _FIT_SCHEMA
    )


def _make_curve_fitter(
    min_tau: float, max_tau: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a vectorised ``mapInArrow`` function that fits all series in a batch at once.

    For a fixed tau, linear regression gives the other two parameters, so only tau is searched:
    first on a geometric grid, then by repeatedly bisecting the step around the best value.
    """

    def fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = batch["days"].value_lengths().to_numpy().astype(np.int64)
        offsets = np.cumsum(counts) - counts
        days, values = (
            batch[name].flatten().to_numpy().astype(float)
            for name in ("days", "values")
        )
        days -= np.repeat(days[offsets], counts)

        def mean_per_series(terms: np.ndarray) -> np.ndarray:
            return np.add.reduceat(terms, offsets) / counts

        mean_value = mean_per_series(values)
        deviation = values - np.repeat(mean_value, counts)

        def fit_for_tau(tau: np.ndarray) -> np.ndarray:
            decay = np.exp(-days / np.repeat(tau, counts))
            mean_decay = mean_per_series(decay)
            decay -= np.repeat(mean_decay, counts)
            remaining = -mean_per_series(decay * deviation) / mean_per_series(
                decay * decay
            )
            rmse = np.sqrt(
                mean_per_series((deviation + np.repeat(remaining, counts) * decay) ** 2)
            )
            return np.stack([mean_value + remaining * mean_decay, remaining, tau, rmse])

        def select_better_fit(current_fit: np.ndarray, tau: np.ndarray) -> np.ndarray:
            candidate_fit = fit_for_tau(np.clip(tau, min_tau, max_tau))
            return np.where(
                candidate_fit[3] < current_fit[3], candidate_fit, current_fit
            )

        step = (max_tau / min_tau) ** (1 / _GRID_STEPS)
        best_fit = fit_for_tau(np.full(len(counts), min_tau))
        for grid_index in range(1, _GRID_STEPS + 1):
            best_fit = select_better_fit(
                best_fit, np.full(len(counts), min_tau * step**grid_index)
            )
        for _ in range(_BISECTIONS):
            step, best_tau = step**0.5, best_fit[2]
            best_fit = select_better_fit(
                select_better_fit(best_fit, best_tau / step), best_tau * step
            )
        return pa.record_batch(
            [batch["point_name"], counts, *best_fit],
            names=["point_name", "reading_count", *_CURVE_COLUMNS],
        )

    return lambda batches: (fit_batch(batch) for batch in batches if batch.num_rows)
