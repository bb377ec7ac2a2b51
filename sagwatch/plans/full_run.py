"""End-to-end pipeline: import, analysis, chart data and training sets."""

import logging
from collections.abc import Sequence

from sagwatch.functions.rules import RiskRule
from sagwatch.operators.summary import compute_point_statistics
from sagwatch.plans import exports
from sagwatch.plans.imports import Delivery, import_from_scratch
from sagwatch.session import run_concurrently
from sagwatch.sources.outputs import PublishedOutput
from sagwatch.sources.scratch import checkpoint
from sagwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("import", "analysis", "charts", "training")


class ReportingStages:
    """Post-import stages. They share one snapshot of the tables and one aggregation of the readings."""

    def __init__(self, warehouse: Warehouse, rule: RiskRule):
        self.rule = rule
        self.points = warehouse.points.read()
        self.readings = warehouse.readings.read()
        self.out_dir = warehouse.path("output")
        point_locations = self.points.select(
            "point_name", "chainage", "x_coord", "y_coord"
        )
        self.statistics = checkpoint(
            compute_point_statistics(point_locations, self.readings)
        )

    def analysis(self) -> dict[str, PublishedOutput]:
        return {
            "analysis": exports.write_analysis(
                self.statistics, self.readings, self.out_dir
            )
        }

    def charts(self) -> dict[str, PublishedOutput]:
        curves, distribution = run_concurrently(
            self.points.sparkSession,
            lambda: exports.write_curves(self.points, self.readings, self.out_dir),
            lambda: exports.write_distribution(self.statistics, self.out_dir),
        )
        return {"curves": curves, **distribution}

    def training(self) -> dict[str, PublishedOutput]:
        figure_paths = list(exports.chart_folders(self.out_dir).values())
        return exports.write_training_sets(
            self.statistics, self.out_dir, figure_paths=figure_paths, rule=self.rule
        )


def run_pipeline(
    warehouse: Warehouse,
    points: Delivery | None = None,
    readings: Delivery | None = None,
    stages: Sequence[str] = STAGES,
    rule: RiskRule = RiskRule(),
) -> dict[str, PublishedOutput]:
    """Run the selected stages and return their outputs by name. A failed import raises before any later stage runs."""
    unknown_stages = sorted(set(stages) - set(STAGES))
    if unknown_stages:
        raise ValueError(
            f"unknown stages {', '.join(unknown_stages)}; choose from {', '.join(STAGES)}"
        )
    if "import" in stages:
        if points is None or readings is None:
            raise ValueError(
                "the import stage needs a delivery of points and one of readings"
            )
        for table_name, row_count in import_from_scratch(
            warehouse, points, readings
        ).collect():
            log.info("%s holds %d rows", table_name, row_count)
    if set(stages) <= {"import"}:
        return {}

    reporting = ReportingStages(warehouse, rule)
    stage_fns = {
        "analysis": reporting.analysis,
        "charts": reporting.charts,
        "training": reporting.training,
    }
    results = run_concurrently(
        warehouse.spark, *(stage for name, stage in stage_fns.items() if name in stages)
    )
    return {name: output for outputs in results for name, output in outputs.items()}
