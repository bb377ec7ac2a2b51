"""Atomic replacement of a directory's contents.

Overwriting a path deletes the old files before the new ones exist, so a failed job loses the data.
Instead, every write goes to a new numbered subdirectory and is committed once Spark writes its
``_SUCCESS`` marker. Nothing is ever deleted. Each directory supports only one writer at a time.
"""

import re

from pyspark.sql import DataFrameWriter, SparkSession

from sagwatch.sources import files

SUCCESS_MARKER = "_SUCCESS"


class VersionedFolder:
    """A directory of versions such as ``v0000000007``. Tracks the last allocated one to avoid directory listings."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def begin(self) -> str:
        """Allocate the next version and return its path."""
        version = _format_version(self._last_number() + 1)
        files.write_json_value(self.spark, f"{self.folder}/_last", version)
        return f"{self.folder}/{version}"

    def write(self, writer: DataFrameWriter, path: str | None = None) -> str:
        """Write to the version already allocated at ``path``, or to a new one, and return its path."""
        path = path or self.begin()
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            path, mode="append"
        )
        return path

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        paths = (
            f"{self.folder}/{_format_version(number)}"
            for number in range(self._last_number(), 0, -1)
        )
        return next(
            (
                path
                for path in paths
                if files.exists(self.spark, f"{path}/{SUCCESS_MARKER}")
            ),
            None,
        )

    def all(self) -> list[str]:
        """Return the paths of all versions, committed or not, oldest first."""
        names = files.names_in(self.spark, self.folder)
        return [
            f"{self.folder}/{name}" for name in names if re.fullmatch(r"v\d{10}", name)
        ]

    def _last_number(self) -> int:
        last_version = files.read_json_value(self.spark, f"{self.folder}/_last") or max(
            self.all(), default=_format_version(0)
        )
        return int(last_version[-10:])


def _format_version(number: int) -> str:
    return f"v{number:010d}"
