"""Export jobs for the analysis report, chart data, training sets and plain tables.

Each output is written to its own directory under ``out_dir``, overwriting the previous run's output.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from sagwatch.functions.rules import RiskRule
from sagwatch.operators import charts, samples
from sagwatch.operators.analysis import analysis_report
from sagwatch.operators.outliers import split_outliers
from sagwatch.operators.summary import compute_point_statistics
from sagwatch.schemas import POINT_COLUMNS, READING_COLUMNS
from sagwatch.session import run_concurrently
from sagwatch.sources.outputs import PublishedOutput, publish
from sagwatch.sources.scratch import checkpoint


def write_analysis(
    statistics: DataFrame, readings: DataFrame, out_dir: str
) -> PublishedOutput:
    return publish(analysis_report(statistics, readings), f"{out_dir}/analysis")


def chart_folders(out_dir: str) -> dict[str, str]:
    return {
        chart: f"{out_dir}/charts/{chart}"
        for chart in ("curves", "histogram", "ranking")
    }


def write_curves(
    points: DataFrame, readings: DataFrame, out_dir: str
) -> PublishedOutput:
    return publish(
        charts.curve_data(points, readings), chart_folders(out_dir)["curves"]
    )


def write_distribution(
    statistics: DataFrame, out_dir: str
) -> dict[str, PublishedOutput]:
    """Write the ``histogram`` and ``ranking`` chart data. Both read ``statistics``, so checkpoint it first."""
    folders = chart_folders(out_dir)
    histogram, ranking = run_concurrently(
        statistics.sparkSession,
        lambda: publish(charts.histogram(statistics), folders["histogram"]),
        lambda: publish(charts.ranking(statistics), folders["ranking"]),
    )
    return {"histogram": histogram, "ranking": ranking}


def write_training_sets(
    statistics: DataFrame,
    out_dir: str,
    dataset_tag: str = samples.DEFAULT_DATASET_TAG,
    figure_paths: Sequence[str] = (),
    rule: RiskRule = RiskRule(),
    run_at: dt.datetime | None = None,
    sets: Sequence[str] = ("sft", "eval"),
) -> dict[str, PublishedOutput]:
    """Write the fine-tuning set ``sft`` and the evaluation set ``eval`` as JSON Lines."""
    labelled = samples.build_labelled_samples(
        statistics, run_at or dt.datetime.now(), dataset_tag, figure_paths, rule
    )
    datasets = {"sft": samples.as_fine_tuning_set(labelled), "eval": labelled}
    return _publish_all(
        {name: datasets[name] for name in sets}, f"{out_dir}/training", "json"
    )


def export_training_sets(
    points: DataFrame,
    readings: DataFrame,
    out_dir: str,
    limit: int | None = None,
    **options,
) -> dict[str, PublishedOutput]:
    """Compute statistics for all points, or the first ``limit`` by name, and pass them to ``write_training_sets``."""
    selected = samples.limit_points_by_name(
        points.select("point_name", "chainage"), limit
    )
    if limit:
        readings = readings.join(selected, "point_name", "left_semi")
    return write_training_sets(
        checkpoint(compute_point_statistics(selected, readings)), out_dir, **options
    )


def export_tables_csv(
    points: DataFrame, readings: DataFrame, out_dir: str, **options
) -> dict[str, PublishedOutput]:
    """Write both tables' business columns as CSV that can be re-imported. ``options`` are passed to ``publish``."""
    tables = {
        "survey_points": points.select(*POINT_COLUMNS),
        "settlement_observations": readings.select(*READING_COLUMNS),
    }
    return _publish_all(tables, f"{out_dir}/csv", "csv", **options)


def filter_outliers(
    readings: DataFrame, out_dir: str, fence_multiplier: float = 3.0
) -> dict[str, PublishedOutput]:
    """Write the ``outliers`` and the ``remaining`` readings as two tables."""
    outliers, remaining = split_outliers(readings, fence_multiplier)
    return _publish_all(
        {"outliers": outliers, "remaining": remaining},
        f"{out_dir}/screened_readings",
        "parquet",
    )


def _publish_all(
    tables: Mapping[str, DataFrame], folder: str, file_format: str, **options
) -> dict[str, PublishedOutput]:
    write_tasks = [
        partial(publish, df, f"{folder}/{name}", file_format, **options)
        for name, df in tables.items()
    ]
    return dict(
        zip(
            tables,
            run_concurrently(next(iter(tables.values())).sparkSession, *write_tasks),
        )
    )
