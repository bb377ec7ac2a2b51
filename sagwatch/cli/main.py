"""CLI entry point: runs a command and prints its result."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sagwatch.cli.options import build_parser
from sagwatch.plans.daily import StageFailedError
from sagwatch.session import create_session
from sagwatch.sources.outputs import PublishedOutput, publish
from sagwatch.sources.warehouse import Warehouse

log = logging.getLogger("sagwatch")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 if the job rejected its input or failed."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or create_session(options.master)
    try:
        if options.needs_register and not Warehouse.exists(spark, options.folder):
            raise FileNotFoundError(
                f"{options.folder} holds no register; import points first"
            )
        result = options.job(Warehouse(spark, options.folder), options)
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        StageFailedError,
    ) as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    if isinstance(result, DataFrame) and options.save_to:
        result = {"result": publish(result, options.save_to)}
    if isinstance(result, DataFrame):
        result.show(options.show, truncate=False)
    else:
        for name, output in result.items():
            print(
                f"{name}: {output.path if isinstance(output, PublishedOutput) else output}"
            )
    return 0
