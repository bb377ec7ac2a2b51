"""Tests for keyed tables, published outputs and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sagwatch.sources import files, scratch
from sagwatch.sources.outputs import get_latest_output, publish
from sagwatch.sources.table import KeyedTable
from tests.compare import get_query_plan
from tests.tables import create_df, collect_sorted_rows

SCHEMA = "key int, value string"


def create_key_value_df(*rows):
    return create_df(SCHEMA, list(rows))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], filed_by="key % 3")


@pytest.fixture
def failing_rows(spark):
    return spark.range(4).selectExpr(
        "int(id) AS key", "if(id = 3, raise_error('lost'), 'new') AS value"
    )


def test_upsert_keeps_latest_value_per_key(table):
    assert table.read().isEmpty()
    table.upsert(create_key_value_df((1, "a"), (2, "b")))
    table.upsert(create_key_value_df((2, "c"), (9, "d")))
    table.upsert(create_key_value_df((2, None)))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, None), (9, "d")]
    assert table.highest("key") == 9


def test_read_is_plain_scan_and_unchanged_partitions_are_not_rewritten(
    table, as_if_large
):
    table.replace(create_key_value_df((0, "kept"), (1, "old"), (4, "beside")))
    snapshot_df, (unchanged_file,) = table.read(), table.read(["0"]).inputFiles()
    for value in "abc":
        table.upsert(create_key_value_df((1, value), (2, value)))
    assert collect_sorted_rows(table.read()) == [
        (0, "kept"),
        (1, "c"),
        (2, "c"),
        (4, "beside"),
    ]
    assert "Exchange" not in get_query_plan(
        table.read()
    ) and "Join" not in get_query_plan(table.read())
    assert unchanged_file in table.read().inputFiles()
    assert collect_sorted_rows(snapshot_df) == [(0, "kept"), (1, "old"), (4, "beside")]
    assert table.superseded() == table.versions.all()[1:3]


def test_upsert_and_read_do_not_list_versions_directory(table, monkeypatch):
    table.replace(create_key_value_df((1, "a")))
    listed_dirs = []
    original_names_in = files.names_in
    monkeypatch.setattr(
        files,
        "names_in",
        lambda spark, folder: listed_dirs.append(folder)
        or original_names_in(spark, folder),
    )
    table.upsert(create_key_value_df((1, "b")))
    assert (
        collect_sorted_rows(table.read()) == [(1, "b")]
        and table.versions.folder not in listed_dirs
    )


def test_truncated_version_pointer_causes_no_data_loss(table):
    table.replace(create_key_value_df((1, "a")))
    for name in ("_last", "._last.crc"):
        Path(table.versions.folder, name).write_bytes(b"")
    table.upsert(create_key_value_df((2, "b")))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_first_upsert_persists_initial_rows(spark, tmp_path):
    KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        initial=create_key_value_df((1, "a"), (2, "b")),
    ).upsert(create_key_value_df((2, "c")))
    assert collect_sorted_rows(
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).read()
    ) == [(1, "a"), (2, "c")]


@pytest.mark.parametrize("write", [KeyedTable.replace, KeyedTable.upsert])
def test_failed_write_leaves_table_unchanged(table, failing_rows, write):
    table.replace(create_key_value_df((1, "old")))
    with pytest.raises(PySparkException, match="lost"):
        write(table, failing_rows)
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    write(table, create_key_value_df((1, "retried")))
    assert collect_sorted_rows(table.read()) == [(1, "retried")]


def test_latest_output_comes_from_last_successful_run(spark, tmp_path, failing_rows):
    with pytest.raises(FileNotFoundError):
        get_latest_output(spark, str(tmp_path))
    publish(create_key_value_df((1, "first"), (2, "first")), str(tmp_path))
    publish(create_key_value_df((1, "second")), str(tmp_path))
    with pytest.raises(PySparkException):
        publish(failing_rows, str(tmp_path))
    assert collect_sorted_rows(get_latest_output(spark, str(tmp_path)).read()) == [
        (1, "second")
    ]


def test_checkpoints_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = scratch.checkpoint(spark.range(5).select(F.rand()))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 5
    assert Path(scratch.new_scratch_path(spark, "test")).parent == checkpoint_dir


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(cluster_session)
