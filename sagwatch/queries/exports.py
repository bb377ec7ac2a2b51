"""Export jobs. Each writes its output files and reads the result back as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from sagwatch.operators.ordering import get_top_n_rows
from sagwatch.plans import exports
from sagwatch.queries.common import read_statistics, read_stored_tables
from sagwatch.sources.scratch import checkpoint, new_scratch_path

_META_STATISTICS = (
    "meta.chainage",
    "meta.obs_count",
    "meta.avg_settlement_mm",
    "meta.max_settlement_mm",
    "meta.final_settlement_mm",
)


def curve_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export time series chart values and labels for the first six points."""
    return exports.write_curves(
        *read_stored_tables(spark, data_dir), new_scratch_path(spark, "export")
    ).read()


def distribution_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a ten-bin histogram and a full ranking of maximum settlement per point; return the histogram."""
    maxima = checkpoint(
        read_statistics(spark, data_dir).select("point_name", "max_settlement")
    )
    return exports.write_distribution(maxima, new_scratch_path(spark, "export"))[
        "histogram"
    ].read()


def export_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fine-tuning and evaluation sets; return each point's fine-tuning sample."""
    out_dir = new_scratch_path(spark, "export")
    figure_paths = list(exports.chart_folders(out_dir).values())
    outputs = exports.export_training_sets(
        *read_stored_tables(spark, data_dir), out_dir, figure_paths=figure_paths
    )
    samples = outputs["sft"].read()
    return samples.select(
        "meta.point_name",
        "instruction",
        "input",
        "output",
        *_META_STATISTICS,
        "meta.risk_rule.*",
        "meta.generated_at"
    )


def export_eval_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a question about each point's statistics, with the answer and label derived from the risk rule."""
    outputs = exports.write_training_sets(
        read_statistics(spark, data_dir),
        new_scratch_path(spark, "export"),
        sets=["eval"],
    )
    return (
        outputs["eval"]
        .read()
        .select(
            "meta.point_name", "question", "answer", "label_risk", *_META_STATISTICS
        )
    )


def export_first_points(
    spark: SparkSession, data_dir: str, limit: int | None = 50
) -> DataFrame:
    """Export the first ``limit`` points by name, without figure paths; return their evaluation samples."""
    outputs = exports.export_training_sets(
        *read_stored_tables(spark, data_dir),
        new_scratch_path(spark, "export"),
        limit=limit
    )
    samples = (
        outputs["eval"]
        .read()
        .select("meta.point_name", "question", "answer", "label_risk")
    )
    numbered_samples = get_top_n_rows(
        samples, ["point_name"], limit or samples.count(), "sample_no"
    )
    return numbered_samples.select(
        "point_name", "sample_no", "question", "answer", "label_risk"
    )


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip both stored tables through CSV; return the readings left-joined to their points."""
    outputs = exports.export_tables_csv(
        *read_stored_tables(spark, data_dir), new_scratch_path(spark, "export")
    )
    return (
        outputs["settlement_observations"]
        .read()
        .join(outputs["survey_points"].read(), "point_name", "left")
    )
