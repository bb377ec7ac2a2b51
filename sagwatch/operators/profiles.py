"""Data quality profiles of a raw feed: missing values, duplicates, constraint violations and cleaning outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.functions import cells
from sagwatch.operators.cleaning import (
    BLANK_NAME,
    REJECT_REASON,
    Feed,
    cell_columns,
    exceeds_max_length,
    parse_lines,
    drop_rejected_lines,
)
from sagwatch.operators.ordering import keep_last_per_key
from sagwatch.operators.reports import share

# Constraints of the stored tables, as a mapping from column name to rule name.
_NOT_NULL_RULES = {"point_name": "name_missing", "obs_date": "date_missing"}
_LENGTH_RULES = {
    "point_name": "name_too_long",
    "chainage": "chainage_too_long",
    "point_type": "type_too_long",
    "remark": "remark_too_long",
}


def column_profile(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count missing and unparseable values per column, in one pass without shuffling the input rows."""

    def build_counts_struct(name: str) -> Column:
        parser = feed.parsers.get(name, cells.read_text)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(cells.read_text(name)).alias("filled"),
            F.count(parser(name)).alias("readable"),
        )

    column_counts = F.array(*map(build_counts_struct, cell_columns(lines, feed)))
    return (
        lines.agg(F.count("*").alias("total_rows"), column_counts.alias("columns"))
        .select(F.lit(feed.name).alias("feed"), "total_rows", F.inline("columns"))
        .withColumn("missing_cells", F.expr("total_rows - filled"))
        .select(
            "feed",
            "column_name",
            "total_rows",
            "missing_cells",
            share("missing_cells", "total_rows").alias("missing_rate"),
            F.expr("filled - readable AS unreadable_cells"),
        )
    )


def duplicate_profile(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count duplicates by raw key and by full raw line. All missing values compare as equal."""
    text_cols = [
        cells.read_text(name).alias(name) for name in cell_columns(lines, feed)
    ]
    return (
        lines.groupBy(*text_cols)
        .agg(F.count("*").alias("_lines"))
        .groupBy(*feed.key)
        .agg(F.sum("_lines").alias("_lines"), F.count("*").alias("_variants"))
        .selectExpr(
            "sum(_lines) AS total_rows",
            "sum(_lines - 1) AS key",
            "sum(_lines - _variants) AS row",
        )
        .fillna(0)
        .unpivot("total_rows", ["key", "row"], "basis", "duplicate_rows")
        .select(
            F.lit(feed.name).alias("feed"),
            "basis",
            "total_rows",
            "duplicate_rows",
            share("duplicate_rows", "total_rows").alias("duplicate_rate"),
        )
    )


def constraint_audit(lines: DataFrame, feed: Feed) -> DataFrame:
    """Report the violation count and first violating line for each not-null, length and uniqueness rule."""
    rules = {
        rule: F.isnull(name)
        for name, rule in _NOT_NULL_RULES.items()
        if name in feed.columns
    }
    rules |= {
        rule: exceeds_max_length(name)
        for name, rule in _LENGTH_RULES.items()
        if name in feed.columns
    }
    is_duplicate_sql = " AND ".join(
        ["count(*) > 1", *(f"{name} IS NOT NULL" for name in feed.key)]
    )
    line_id = F.col("line_id")
    violations_by_key = (
        parse_lines(lines, feed)
        .groupBy(*feed.key)
        .agg(
            F.expr(f"if({is_duplicate_sql}, count(*) - 1, 0) AS key_repeated"),
            F.expr(f"if({is_duplicate_sql}, min(line_id), NULL) AS key_repeated_first"),
            *(
                F.count_if(is_violated).alias(rule)
                for rule, is_violated in rules.items()
            ),
            *(
                F.min(F.when(is_violated, line_id)).alias(f"{rule}_first")
                for rule, is_violated in rules.items()
            ),
        )
    )
    findings = [
        F.expr(
            f"struct('{feed.name}', '{rule}', coalesce(sum({rule}), 0), min({rule}_first))"
        )
        for rule in (*rules, "key_repeated")
    ]
    return (
        violations_by_key.agg(F.array(*findings).alias("findings"))
        .select(F.inline("findings"))
        .toDF("feed", "rule_name", "violating_lines", "first_line_id")
    )


def cleaning_counters(lines: DataFrame, feed: Feed, by: str = "crew") -> DataFrame:
    """Count cleaning outcomes, grouped by each line's own ``by`` value. The four outcomes sum to ``input_rows``."""
    parsed = parse_lines(lines, feed)
    deduplicated = keep_last_per_key(
        drop_rejected_lines(parsed), feed.key, ["line_id"]
    ).selectExpr(by, "true AS kept")
    return (
        parsed.selectExpr(by, REJECT_REASON, "false AS kept")
        .unionByName(deduplicated, allowMissingColumns=True)
        .groupBy(F.lit(feed.name).alias("feed"), by)
        .agg(
            F.expr("count_if(NOT kept) AS input_rows"),
            F.expr(f"count_if({REJECT_REASON} = '{BLANK_NAME}') AS blank_key_rows"),
            F.expr(f"count_if({REJECT_REASON} = '{feed.drop_reason}') AS dropped_rows"),
            F.expr(
                f"count_if(NOT kept AND {REJECT_REASON} IS NULL) - count_if(kept) AS deduped_rows"
            ),
            F.expr("count_if(kept) AS kept_rows"),
        )
    )
