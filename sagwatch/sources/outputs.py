"""Versioned outputs in Parquet, JSON Lines or CSV, where each run supersedes the previous one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sagwatch.sources.versions import VersionedFolder

# Escape quotes by doubling them. Without the second option, the reader also treats NUL as an escape character.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_CSV_DIALECT = {
    **CSV_QUOTING,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": _CSV_DIALECT,
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {**_CSV_DIALECT, "multiLine": True, "mode": "FAILFAST"},
}


@dataclass(frozen=True)
class PublishedOutput:
    """A handle to the part files written by one run."""

    spark: SparkSession
    path: str
    file_format: str
    schema: StructType | str | None = None

    def read(self) -> DataFrame:
        return self.spark.read.load(
            self.path, self.file_format, self.schema, **_READ_OPTIONS[self.file_format]
        )


def publish(
    rows: DataFrame,
    folder: str,
    file_format: str = "parquet",
    for_spreadsheets: bool = False,
    rows_per_file: int | None = None,
) -> PublishedOutput:
    """Write ``rows`` as a new version of ``folder``. If the write fails, the previous version stays current.

    JSON keeps nulls explicit and non-ASCII text unescaped. CSV preserves surrounding whitespace, quotes and
    line breaks, and writes null as an empty field. With ``for_spreadsheets``, every CSV file starts with a
    byte order mark (BOM), which spreadsheet applications need to detect UTF-8. A task with more than
    ``rows_per_file`` rows writes multiple files.
    """
    output_df = (
        rows.toDF(f"\ufeff{rows.columns[0]}", *rows.columns[1:])
        if for_spreadsheets
        else rows
    )
    size_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    writer = output_df.write.format(file_format).options(
        **_WRITE_OPTIONS[file_format], **size_options
    )
    path = VersionedFolder(rows.sparkSession, folder).write(writer)
    return PublishedOutput(rows.sparkSession, path, file_format, rows.schema)


def get_latest_output(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> PublishedOutput:
    """Return the output that the latest successful run published to ``folder``."""
    path = VersionedFolder(spark, folder).current()
    if path is None:
        raise FileNotFoundError(f"nothing has been published to {folder}")
    return PublishedOutput(spark, path, file_format, schema)
