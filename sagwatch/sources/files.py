"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import json
import re
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob characters in a path. Spark's readers would otherwise treat ``sheet[1].csv`` as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file unless it exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_json_value(spark: SparkSession, path: str, value: object) -> None:
    """Write a small value to a JSON file, overwriting any existing content."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(json.dumps(value).encode())


def read_json_value(spark: SparkSession, path: str, strict: bool = False) -> Any:
    """Read a value written by ``write_json_value``, or return None if the file does not exist.

    An empty file left by an interrupted write also returns None, or raises if ``strict`` is set.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())
    except (ValueError, Py4JJavaError):
        if strict or file_system.getFileStatus(hadoop_path).getLen():
            raise
        return None


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
