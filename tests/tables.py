"""Helpers for building small test tables from Python values."""

import datetime as dt
import os
import time
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sagwatch.schemas import INPUT_TABLES, POINT_COLUMNS, READING_COLUMNS

POINT_HEADER = ",".join(POINT_COLUMNS)
READING_HEADER = ",".join(READING_COLUMNS)
BOM = chr(0xFEFF)

START_DATE = dt.date(2024, 1, 1)
LOADED_AT = dt.datetime(2023, 12, 1, 8)
RECEIVED_AT = dt.datetime(2025, 4, 1, 9)


def day(offset: int) -> dt.date:
    return START_DATE + dt.timedelta(days=offset)


def create_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table, padding short rows with nulls. ``schema`` is a table name or DDL string."""
    arrow_schema = to_arrow_schema(_fields(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(schema: str, rows: list[tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        create_arrow_table(schema, rows), _fields(schema)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by all selected columns with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def points(*point_specs: tuple | str) -> DataFrame:
    """Create a survey points DataFrame from names or ``(name, lon, lat)`` tuples."""
    point_specs = [
        (spec, 108.5, 36.4) if isinstance(spec, str) else spec for spec in point_specs
    ]
    rows = [
        (n, name, "K0+000", lon, lat, 100.0, "plate", LOADED_AT)
        for n, (name, lon, lat) in enumerate(point_specs, 1)
    ]
    return create_df("survey_points", rows)


def readings(**values_by_point: list[float | None]) -> DataFrame:
    """Create an observations DataFrame from each point's cumulative settlement values, 30 days apart."""
    rows = [
        (name, day(30 * n), n + 1, 1.0, value, None)
        for name in values_by_point
        for n, value in enumerate(values_by_point[name])
    ]
    return create_df(
        "settlement_observations",
        [(n, *row, LOADED_AT) for n, row in enumerate(rows, 1)],
    )


def line(
    line_id: int,
    point_name: str | None,
    obs_date: str,
    settlement: str | None,
    file_id: int = 1,
    remark: str = "",
) -> tuple:
    """Build an observation feed row. File 1 is received on 1 April 2025, file 2 a day later, and so on."""
    return (
        line_id,
        file_id,
        RECEIVED_AT + dt.timedelta(days=file_id - 1),
        point_name,
        obs_date,
        "1",
        "1.0",
        settlement,
        remark,
        "a",
    )


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_text(path: Path, text: str, age_s: int = 0) -> str:
    """Write ``text`` verbatim, set the modification time to ``age_s`` seconds ago, and return the path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (time.time() - age_s,) * 2)
    return str(path)


def read_output_lines(folder: str) -> list[str]:
    """Read the lines of all part files under ``folder``."""
    return [
        text
        for part_file in sorted(Path(folder).rglob("part-*"))
        for text in part_file.read_text("utf-8").splitlines()
    ]


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(False).head().totalShuffleWrite()


def run_duckdb_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _fields(schema: str) -> StructType:
    return StructType.fromDDL(INPUT_TABLES.get(schema, schema))
