"""Parse manually uploaded CSV files. Each input row holds one file with its own column layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.functions import csv_text
from sagwatch.functions.cells import read_text
from sagwatch.schemas import READING_COLUMNS

# Reason codes for unreadable files.
NO_TEXT = "no_text"
UNCLOSED_QUOTE = "unclosed_quote"
MISSING_COLUMNS = "missing_columns"
TOO_MANY_FIELDS = "too_many_fields"


def check_headers(uploads: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns from its first line. Matching is case- and whitespace-sensitive."""
    header_columns = F.coalesce(csv_text.split_fields(F.col("first_line")), F.array())
    extra_columns = F.filter("names", lambda name: ~name.isin(*READING_COLUMNS))
    return (
        uploads.select(
            "upload_id", csv_text.first_line(F.col("csv_text")).alias("first_line")
        )
        .select("upload_id", header_columns.alias("names"))
        .select(
            "upload_id",
            F.array_join(_missing_header_columns(F.col("names")), ",").alias(
                "missing_columns"
            ),
            F.array_join(extra_columns, ",").alias("extra_columns"),
            (F.size(_missing_header_columns(F.col("names"))) == 0).alias("passed"),
        )
    )


def find_unreadable_uploads(uploads: DataFrame) -> DataFrame:
    """Return the files that ``scan_uploads`` skips, with a ``reason`` and any ``missing_columns``."""
    missing = F.when(
        F.col("reason") == MISSING_COLUMNS,
        F.array_join(_missing_header_columns(F.col("header")), ","),
    )
    # Avoid filtering on reason: predicate pushdown would repeat the parsing for every record.
    errors = F.when(
        F.col("reason").isNotNull(),
        F.array(F.struct("reason", missing.alias("missing_columns"))),
    )
    return _parse_uploads(uploads).select("upload_id", F.inline(errors))


def scan_uploads(uploads: DataFrame) -> DataFrame:
    """Return the data records of all readable files as untrimmed strings, mapped to columns by each file's header."""
    data_rows = F.when(
        F.col("reason").isNull(), F.slice("records", 2, F.size("records"))
    )
    records = _parse_uploads(uploads).select(
        "upload_id", "header", F.posexplode(data_rows).alias("place", "fields")
    )
    mapped_records = records.select(
        "upload_id",
        F.expr("place + 1 AS record_no"),
        *(
            csv_text.get_field_by_name("fields", "header", name).alias(name)
            for name in READING_COLUMNS
        ),
    )
    return mapped_records.withColumns(
        {name: read_text(name) for name in READING_COLUMNS}
    )


def _parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each file into a ``header`` and ``records`` (arrays of fields), with a ``reason`` if it is malformed."""
    reason = (
        F.when(F.col("header").isNull(), NO_TEXT)
        .when(F.col("cut_off"), UNCLOSED_QUOTE)
        .when(F.size(_missing_header_columns(F.col("header"))) > 0, MISSING_COLUMNS)
        .when(
            F.exists("records", lambda fields: F.size(fields) > F.size("header")),
            TOO_MANY_FIELDS,
        )
    )
    return (
        uploads.select(
            "upload_id", csv_text.split_records(F.col("csv_text")).alias("raw")
        )
        .select(
            "upload_id",
            csv_text.has_unclosed_quote(F.try_element_at("raw", F.lit(-1))).alias(
                "cut_off"
            ),
            F.transform("raw", csv_text.split_fields).alias("records"),
        )
        .withColumn("header", F.get("records", 0))
        .withColumn("reason", reason)
    )


def _missing_header_columns(header: Column) -> Column:
    return F.array_except(F.lit(list(READING_COLUMNS)), header)
