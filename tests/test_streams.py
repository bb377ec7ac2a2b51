"""Streaming results must match batch results regardless of micro-batch boundaries, restarts and replays."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from sagwatch.queries.common import read_stored_tables
from sagwatch.streaming import gauges
from tests.tables import create_df, points, write_tables, write_text

NUM_BATCHES = 3


def fail_before_commit(job, stream_df):
    """Write the next micro-batch, then fail before Spark commits it so that it is replayed on restart."""

    def write_and_fail(batch_df, batch_id):
        type(job).write_batch(job, batch_df, batch_id)
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        monkeypatch.setattr(job, "write_batch", write_and_fail)
        job.catch_up(stream_df)


def follow(job, source, message_log=None):
    """Restart the job for each input batch, force a replay of the second, and return the result as an Arrow table."""
    for batch_index in source:
        if message_log:
            message_log.catch_up(source.stream())
        stream_df = (message_log.messages if message_log else source).stream()
        if batch_index == 1:
            fail_before_commit(job, stream_df)
        job.catch_up(stream_df)
    return job.result().toArrow()


@pytest.fixture
def register(spark, awkward_dir):
    return read_stored_tables(spark, awkward_dir)[0]


def test_message_log_failure_stops_downstream_query(spark, tmp_path):
    write_text(
        tmp_path / "gateway" / "broken.parquet", "made up for the test, and not Parquet"
    )
    with pytest.raises(StreamingQueryException):
        gauges.DailyReadingsAggregate(spark, f"{tmp_path}/job").follow(
            f"{tmp_path}/gateway", every="1 second"
        )
    assert not spark.streams.active
