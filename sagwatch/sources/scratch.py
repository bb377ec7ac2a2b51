"""Checkpointing and staging of intermediate results on shared storage, so that jobs survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the context if needed. Only local mode may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sagwatch-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitioning."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Stage ``df`` as Parquet on shared storage, with at most ``rows_per_file`` rows per file, and read it back.

    A checkpoint inherits the optimizer's size estimate, whereas a staged table has a known size. Iterative
    jobs use staging because the estimate multiplies with every join and would grow without bound.
    """
    staging_path = new_scratch_path(df.sparkSession, "staged")
    size_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    df.write.options(**size_options).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)
