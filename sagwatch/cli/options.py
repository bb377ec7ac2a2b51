"""Argument parser definitions for the CLI subcommands."""

import datetime as dt
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable

from sagwatch.cli import commands
from sagwatch.functions.rules import Calendar, RiskRule
from sagwatch.operators.neighbours import DEFAULT_RADIUS_M
from sagwatch.operators.roads import LayoutConfig
from sagwatch.operators.samples import DEFAULT_DATASET_TAG
from sagwatch.plans.full_run import STAGES
from sagwatch.queries.catalog import QUERIES
from sagwatch.sources.road_layers import ROAD_FORMATS

_parse_date = dt.date.fromisoformat

_PARAMETER_TYPES = {"text": str, "int": int, "number": float, "date": _parse_date}
_MODELS = ("early-risk", "next-rate")

# Registers a subcommand given its name, its handler and the names of its input path arguments.
_AddCommand = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "sagwatch", description="Ground-settlement monitoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *input_args: str, needs_register: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(job=handler, needs_register=needs_register)
        subparser.add_argument(
            "folder", help="the warehouse: the folder of the stored tables and outputs"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="ROWS",
            help="how many rows of a result to print",
        )
        subparser.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write the whole result as Parquet instead of printing it",
        )
        for input_arg in input_args:
            subparser.add_argument(
                input_arg, help="CSV files, or a feed table whose path ends in .parquet"
            )
        return subparser

    _add_load_commands(add_command)
    _add_analysis_commands(add_command)
    _add_export_commands(add_command)
    return parser


def _add_load_commands(add_command: _AddCommand) -> None:
    subparser = add_command(
        "run", commands.run, "--points", "--readings", needs_register=False
    )
    subparser.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    _add_threshold_arguments(subparser)

    subparser = add_command("daily", commands.daily, "readings")
    subparser.add_argument("date", type=_parse_date, help="the run date")
    subparser.add_argument("--retries", type=int, default=1)
    subparser.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")
    _add_threshold_arguments(subparser)

    add_command(
        "import", commands.import_all, "points", "readings", needs_register=False
    )

    subparser = add_command(
        "import-points", commands.import_points, "points", needs_register=False
    )
    subparser.add_argument(
        "--cascade", action="store_true", help="empty the stored readings as well"
    )

    subparser = add_command("import-readings", commands.import_readings, "readings")
    subparser.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad lines aside instead of refusing their file",
    )

    subparser = add_command("import-uploads", commands.import_uploads)
    subparser.add_argument("uploads", help="the uploaded CSV files")

    subparser = add_command("import-gauges", commands.import_gauges)
    subparser.add_argument("messages", help="the gauge messages as Parquet")

    subparser = add_command("backfill", commands.backfill, "readings")
    subparser.add_argument("first_day", type=_parse_date)
    subparser.add_argument("last_day", type=_parse_date)

    subparser = add_command("watch", commands.watch)
    subparser.add_argument(
        "--whole-files",
        action="store_true",
        help="refuse a file for a bad line; for small sheets",
    )
    _add_streaming_arguments(subparser)

    subparser = add_command("stream", commands.stream)
    subparser.add_argument("name", choices=commands.STREAM_FACTORIES)
    _add_streaming_arguments(subparser)

    add_command("superseded", commands.superseded)


def _add_analysis_commands(add_command: _AddCommand) -> None:
    add_command("analyse", commands.analyse)
    add_command("drift", commands.drift)

    subparser = add_command("trend", commands.trend)
    subparser.add_argument("point")

    subparser = add_command("nearby", commands.nearby)
    subparser.add_argument("point")
    subparser.add_argument(
        "--radius", type=float, default=DEFAULT_RADIUS_M, metavar="METRES"
    )

    subparser = add_command("sql", commands.sql)
    subparser.add_argument("statement")
    subparser.add_argument(
        "--param",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME[:TYPE]=VALUE",
    )

    subparser = add_command("query", commands.query, needs_register=False)
    subparser.add_argument("name", nargs="?", choices=QUERIES, metavar="NAME")

    subparser = add_command("train", commands.train)
    subparser.add_argument("model", choices=_MODELS)

    subparser = add_command("predict", commands.predict)
    subparser.add_argument("model", choices=_MODELS)
    subparser.add_argument(
        "--date",
        type=_parse_date,
        default=dt.date.today(),
        help="the day whose rate is predicted",
    )


def _add_export_commands(add_command: _AddCommand) -> None:
    subparser = add_command("export-training", commands.export_training)
    subparser.add_argument("--out", metavar="FOLDER")
    subparser.add_argument("--limit", type=int, help="only the first points by name")
    subparser.add_argument(
        "--tag",
        default=DEFAULT_DATASET_TAG,
        help="the dataset tag in each sample's meta",
    )
    subparser.add_argument(
        "--figure",
        action="append",
        default=[],
        metavar="PATH",
        help="for meta, instead of the charts",
    )
    subparser.add_argument(
        "--no-figures", action="store_true", help="leave the figure paths out of meta"
    )
    _add_threshold_arguments(subparser)

    subparser = add_command("export-csv", commands.export_csv)
    subparser.add_argument("--out", metavar="FOLDER")

    subparser = add_command("plan-survey", commands.plan, needs_register=False)
    subparser.add_argument("roads", help="the road layer")
    subparser.add_argument("--format", choices=ROAD_FORMATS, default="parquet")
    subparser.add_argument(
        "--all-roads",
        action="store_true",
        help="set out every road, without a schedule",
    )
    subparser.add_argument(
        "--interval", type=int, default=LayoutConfig.interval_m, metavar="METRES"
    )
    subparser.add_argument("--max-points", type=int, default=LayoutConfig.max_points)
    subparser.add_argument(
        "--start-chainage",
        type=int,
        default=LayoutConfig.start_chainage_m,
        metavar="METRES",
    )
    subparser.add_argument(
        "--zone",
        type=int,
        default=LayoutConfig.zone,
        help="the UTM zone in which lengths are measured",
    )
    subparser.add_argument("--start", type=_parse_date, default=Calendar.start)
    subparser.add_argument("--periods", type=int, default=Calendar.periods)


def _add_streaming_arguments(subparser: ArgumentParser) -> None:
    subparser.add_argument("inbox", help="the folder in which the files arrive")
    subparser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; by default stop when caught up",
    )


def _add_threshold_arguments(subparser: ArgumentParser) -> None:
    subparser.add_argument(
        "--medium-mm",
        type=float,
        default=RiskRule.medium_mm,
        help="where medium risk begins",
    )
    subparser.add_argument(
        "--high-mm", type=float, default=RiskRule.high_mm, help="where high risk begins"
    )


def _parse_parameter(text: str) -> tuple[str, object]:
    declaration, separator, value = text.partition("=")
    name, _, type_name = declaration.partition(":")
    if not separator or (type_name or "text") not in _PARAMETER_TYPES:
        raise ArgumentTypeError(f"expected NAME[:{'|'.join(_PARAMETER_TYPES)}]=VALUE")
    return name, _PARAMETER_TYPES[type_name or "text"](value)
