"""Data quality reports: row counts, missing values, duplicates and the rows removed by cleaning.

A feed's report is aggregated from partial counts: rows of additive counters that a job computes per key,
per file or from existing intermediate results, so reporting on a load needs no extra scan of its input.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sagwatch.functions.cells import quoted
from sagwatch.operators.cleaning import (
    BLANK_NAME,
    REJECT_REASON,
    READING_FEED,
    Feed,
    cell_columns,
    parse_lines,
)

REPORT_SCHEMA = """
    dataset string, report_date date, generated_at string, input_path string, primary_key array<string>,
    metrics struct<total_rows: bigint, duplicate_rows: bigint, missing_cells: bigint,
                   missing_rate: double, duplicate_rate: double>,
    column_missing map<string, bigint>, notes map<string, bigint>, run string
"""

# Each input line has a blank key, is otherwise invalid, is rejected by the target table, is kept, or is deduplicated.
_LINE_COUNTERS = (
    "line_count",
    "blank_key_rows",
    "faulty_rows",
    "refused_rows",
    "total_rows",
)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def build_table_report(
    df: DataFrame,
    dataset: str,
    input_path: str,
    run_at: dt.datetime,
    primary_key: Sequence[str] | None = None,
    notes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build a single-row quality report for any table. Without a primary key, duplicates are matched on all columns."""
    counters = _missing_counter_names(df.columns)
    float_columns = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    value_exprs = [
        f"nanvl({quoted(name)}, NULL)" if name in float_columns else quoted(name)
        for name in df.columns
    ]
    key_counts = df.groupBy(F.struct(*map(quoted, primary_key or df.columns))).agg(
        F.expr("count(*) AS total_rows"),
        F.expr("count(*) - 1 AS duplicate_rows"),
        *(
            F.expr(f"count_if({value} IS NULL) AS {counter}")
            for value, counter in zip(value_exprs, counters)
        ),
    )
    totals = key_counts.agg(*_sum_counters(["total_rows", "duplicate_rows", *counters]))
    literal_notes = {name: F.lit(count) for name, count in (notes or {}).items()}
    return totals.select(
        _report_columns(
            dataset, input_path, run_at, primary_key, df.columns, literal_notes
        )
    )


def build_cleaning_report(
    lines: DataFrame, feed: Feed, input_path: str, run_at: dt.datetime
) -> DataFrame:
    """Build the quality report for a feed after cleaning."""
    return build_report_from_counts(
        [_compute_cleaning_counts(lines, feed)],
        feed,
        cell_columns(lines, feed),
        input_path,
        run_at,
    )


def build_daily_cleaning_reports(
    lines: DataFrame, feed: Feed, input_path: str, run_at: dt.datetime
) -> DataFrame:
    """Build one report per arrival date, cleaning each day independently. ``run`` is set to the date."""
    partial_counts = _compute_cleaning_counts(
        lines, feed, F.to_date("received_at").alias("run")
    )
    reports = build_report_from_counts(
        [partial_counts],
        feed,
        cell_columns(lines, feed),
        input_path,
        run_at,
        per=["run"],
    )
    return reports.withColumns(
        {"report_date": F.col("run"), "run": F.col("run").cast("string")}
    )


def count_input_lines(lines: DataFrame) -> DataFrame:
    """Count the input lines."""
    return lines.agg(F.count("*").alias("line_count"))


def count_invalid_lines(
    lines: DataFrame, feed: Feed, reason_col: str = REJECT_REASON
) -> DataFrame:
    """Count the lines with a rejection reason in ``reason_col``, by category."""
    return lines.agg(*_invalid_line_counts(feed, reason_col))


def count_kept_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the kept rows and their null values per column."""
    column_counters = zip(columns, _missing_counter_names(columns))
    return df.selectExpr(
        "count(*) AS total_rows",
        *(
            f"count_if({quoted(name)} IS NULL) AS {counter}"
            for name, counter in column_counters
        ),
    )


def count_lines_from_verdicts(verdicts: DataFrame) -> DataFrame:
    """Derive the input, dropped and rejected line counts from per-file validation results."""
    rejected_expr = (
        "if(accepted, 0, line_count - blank_key_rows - faulty_rows) AS refused_rows"
    )
    return verdicts.selectExpr(
        "line_count", "blank_key_rows", "faulty_rows", rejected_expr
    )


def build_report_from_counts(
    partial_counts: Sequence[DataFrame],
    feed: Feed,
    columns: Sequence[str],
    input_path: str,
    run_at: dt.datetime,
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate partial counts for the data ``columns`` into one report, or one for each ``per`` group."""
    all_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_counts
    )
    totals = all_counts.groupBy(*per).agg(
        *_sum_counters([*_LINE_COUNTERS, *_missing_counter_names(columns)]),
        F.expr("0L AS duplicate_rows"),
    )
    notes = {
        # Lines without a point name are not considered readings, so they do not count as dropped readings.
        "dropped_rows": F.expr(
            "faulty_rows" if feed is READING_FEED else "faulty_rows + blank_key_rows"
        ),
        "deduped_rows": F.expr(" - ".join(_LINE_COUNTERS)),
        "blank_key_rows": F.expr("blank_key_rows"),
        "refused_rows": F.expr("refused_rows"),
    }
    return totals.select(
        *per,
        *_report_columns(feed.dataset, input_path, run_at, feed.key, columns, notes),
    )


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten each report's main metrics into top-level columns."""
    return reports.select(
        "dataset",
        F.array_join("primary_key", ",").alias("primary_key"),
        "metrics.*",
        "notes.dropped_rows",
        "notes.deduped_rows",
        "run",
    )


def compute_quality_drift(history: DataFrame) -> DataFrame:
    """Return each report's metrics with the missing rate of the dataset's previous report, from any job.

    The window holds only one small row per report.
    """
    dataset_window = Window.partitionBy("dataset").orderBy(
        "report_date", "generated_at", "run"
    )
    return history.select(
        "dataset",
        "run",
        "report_date",
        "metrics.total_rows",
        "metrics.missing_cells",
        "metrics.missing_rate",
        "notes.dropped_rows",
        "notes.deduped_rows",
        F.lag("metrics.missing_rate")
        .over(dataset_window)
        .alias("previous_missing_rate"),
    )


def _compute_cleaning_counts(
    lines: DataFrame, feed: Feed, *group_columns: Column
) -> DataFrame:
    """Compute all counters in one pass, cleaning each ``group_columns`` group independently.

    A key's kept row is missing a value if its latest valid line with a null in that column is also its latest
    valid line overall. Aggregating only line ids, never strings, keeps this a hash aggregation with a small shuffle.
    """
    columns = cell_columns(lines, feed)
    latest_id = f"max(line_id) FILTER (WHERE {REJECT_REASON} IS NULL)"
    latest_null_ids = [
        f"max(line_id) FILTER (WHERE {REJECT_REASON} IS NULL AND {quoted(name)} IS NULL)"
        for name in columns
    ]
    id_counter_pairs = zip(latest_null_ids, _missing_counter_names(columns))
    return (
        parse_lines(lines, feed)
        .groupBy(*group_columns, *feed.key)
        .agg(
            F.expr("count(*) AS line_count"),
            *_invalid_line_counts(feed, REJECT_REASON),
            F.expr(f"int({latest_id} IS NOT NULL) AS total_rows"),
            *(
                F.expr(f"int({line_id} = {latest_id}) AS {counter}")
                for line_id, counter in id_counter_pairs
            ),
        )
    )


def _invalid_line_counts(feed: Feed, reason_col: str) -> list[Column]:
    return [
        F.expr(f"count_if({reason_col} = '{BLANK_NAME}') AS blank_key_rows"),
        F.expr(f"count_if({reason_col} = '{feed.drop_reason}') AS faulty_rows"),
        F.expr(
            f"count_if({reason_col} NOT IN ('{BLANK_NAME}', '{feed.drop_reason}')) AS refused_rows"
        ),
    ]


def _report_columns(
    dataset: str,
    input_path: str,
    run_at: dt.datetime,
    primary_key: Sequence[str] | None,
    columns: Sequence[str],
    notes: Mapping[str, Column],
) -> list[Column]:
    """Build the report columns from ``total_rows``, ``duplicate_rows`` and the missing-value counters."""
    counters = _missing_counter_names(columns)
    missing_cells = F.expr(" + ".join(counters))
    return [
        F.lit(dataset).alias("dataset"),
        F.lit(run_at.date().isoformat()).cast("date").alias("report_date"),
        F.lit(run_at.isoformat(timespec="seconds")).alias("generated_at"),
        F.lit(input_path).alias("input_path"),
        F.lit(list(primary_key) if primary_key else None)
        .cast("array<string>")
        .alias("primary_key"),
        F.struct(
            "total_rows",
            "duplicate_rows",
            missing_cells.alias("missing_cells"),
            share(missing_cells, F.expr(f"total_rows * {len(columns)}")).alias(
                "missing_rate"
            ),
            share("duplicate_rows", "total_rows").alias("duplicate_rate"),
        ).alias("metrics"),
        _count_map(dict(zip(columns, counters))).alias("column_missing"),
        _count_map(notes).alias("notes"),
    ]


def _count_map(counts: Mapping[str, Column | str]) -> Column:
    entries = [item for name, count in counts.items() for item in (F.lit(name), count)]
    return F.create_map(*entries).cast("map<string, bigint>")


def _missing_counter_names(columns: Sequence[str]) -> list[str]:
    """Name the missing-value counters by column index, since CSV headers can contain arbitrary text."""
    return [f"missing_{index}" for index in range(len(columns))]


def _sum_counters(counters: Sequence[str]) -> list[Column]:
    return [F.expr(f"coalesce(sum({counter}), 0) AS {counter}") for counter in counters]
