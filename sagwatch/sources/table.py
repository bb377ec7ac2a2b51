"""A keyed Parquet table with atomic overwrite and upsert.

Plain Parquet has no ``MERGE``. Jobs access their tables only through this class, so it is the only place
to change when migrating to a table format that supports it.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sagwatch.sources import files
from sagwatch.sources.scratch import staged
from sagwatch.sources.versions import SUCCESS_MARKER, VersionedFolder

_PARTITION_COLUMN = "part"
_PREVIOUS_PARTITIONS = "_earlier_parts"


class KeyedTable:
    """A table with a unique, non-null ``key``, stored under ``folder`` and optionally partitioned, e.g. by month.

    ``filed_by`` is the SQL partition expression: a date or number that must never change for a given key. Upserts
    are copy-on-write: they rewrite the affected partitions and track the others in a manifest, so a read is
    always a plain scan. ``initial`` is seed data, served until the first write copies it into the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        filed_by: str | None = None,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, folder)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._filed_by = filed_by
        self._part = f"coalesce(string({filed_by or 0}), 'none')"
        self._initial = initial

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the returned DataFrame."""
        if self._is_initial():
            seed_df = self._conform(self._initial)
            return (
                seed_df
                if partitions is None
                else seed_df.filter(F.expr(self._part).isin(list(partitions)))
            )
        paths = [
            path
            for partition, path in self.folders().items()
            if partitions is None or partition in partitions
        ]
        return self.spark.read.schema(self.schema).parquet(*map(files.literal, paths))

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return rows.selectExpr(f"collect_set({self._part})").first()[0]

    def replace(self, rows: DataFrame) -> None:
        self._write(rows, self.versions.begin())

    def replace_parts(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``. Other partitions keep their existing files."""
        previous_versions = self._version_of_parts()
        path = self.versions.begin()
        files.write_json_value(
            self.spark, f"{path}/{_PREVIOUS_PARTITIONS}", previous_versions
        )
        self._write(rows, path)

    def clear(self) -> None:
        files.create_marker(self.spark, f"{self.versions.begin()}/{SUCCESS_MARKER}")

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing stored rows with the same key. Keys must be unique within ``rows``."""
        if not self._is_initial() and not self.folders():
            self.replace(rows)
            return
        rows = staged(self._conform(rows))
        partitions = None if self._is_initial() else self.parts_of(rows)
        if partitions != []:
            self.replace_parts(
                rows.unionByName(
                    self.read(partitions).join(
                        rows.select(self.key), self.key, "left_anti"
                    )
                )
            )

    def highest(self, column: str) -> int:
        """Return the maximum of a counter column, with a lower bound of 0.

        The most recently written partition is scanned first, so that Parquet statistics can skip most of the others.
        """
        max_value, versions = 0, self._version_of_parts()
        latest_partition = max(
            versions,
            key=lambda partition: (versions[partition], partition),
            default=None,
        )
        for partitions in ([latest_partition], None) if len(versions) > 1 else (None,):
            max_row = (
                self.read(partitions)
                .select(column)
                .filter(F.col(column) > max_value)
                .orderBy(F.desc(column))
                .first()
            )
            max_value = max_row[0] if max_row else max_value
        return max_value

    def folders(self) -> dict[str, str]:
        """Map each partition to its current path."""
        versions = self._version_of_parts()
        return {
            partition: f"{self.versions.folder}/{version}/{_PARTITION_COLUMN}={partition}"
            for partition, version in versions.items()
        }

    def superseded(self) -> list[str]:
        """List older versions that the current snapshot no longer references. A retention job may delete them."""
        current = self.versions.current() or ""
        in_use = tuple(self._version_of_parts().values())
        return [
            path
            for path in self.versions.all()
            if path < current and not path.endswith(in_use)
        ]

    def _version_of_parts(self) -> dict[str, str]:
        if (path := self.versions.current()) is None:
            return {}
        written_partitions = [
            name.partition("=")[2]
            for name in files.names_in(self.spark, path)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        previous_versions = (
            files.read_json_value(
                self.spark, f"{path}/{_PREVIOUS_PARTITIONS}", strict=True
            )
            or {}
        )
        return previous_versions | dict.fromkeys(
            written_partitions, path.rpartition("/")[2]
        )

    def _is_initial(self) -> bool:
        return self._initial is not None and self.versions.current() is None

    def _write(self, rows: DataFrame, path: str) -> None:
        output_df = self._conform(rows).withColumn(
            _PARTITION_COLUMN, F.expr(self._part)
        )
        if self._filed_by:
            # Rebalancing splits a large partition across several tasks and coalesces small ones.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        writer = (
            output_df.sortWithinPartitions(_PARTITION_COLUMN, *self.key)
            .write.format("parquet")
            .partitionBy(_PARTITION_COLUMN)
        )
        self.versions.write(writer, path)

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Cast ``rows`` to the table schema, dropping extra columns and filling missing ones with null."""
        quoted_columns = {name: f"`{name}`" for name in rows.columns}
        column_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        return rows.selectExpr(
            *(
                f"CAST({quoted_columns.get(name, 'NULL')} AS {column_types[name]}) AS `{name}`"
                for name in column_types
            )
        )
